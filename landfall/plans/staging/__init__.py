"""Jobs that inspect and maintain a staging area."""
