"""Jobs that safely handle ingestion shutdowns, failures, replays and restarts."""
