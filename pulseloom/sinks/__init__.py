"""Output sinks. All writes are idempotent."""
