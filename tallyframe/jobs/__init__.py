"""End-to-end batch jobs. Each is idempotent and can be rerun after an interruption."""
