"""Tables and ledgers with idempotent writes that are safe to retry after a failure."""
