"""Readers and writers: input tables, the versioned inventory, the audit log, the listing."""
