"""Data sources and sinks: archives, the counts store, snapshots and external services."""
