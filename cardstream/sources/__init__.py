"""Readers and writers: stored tables, message-log feeds and the idempotent table store."""
