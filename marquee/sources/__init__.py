"""Readers and writers: table folders, feed pages, topic messages, snapshots,
the warehouse table and the vector table."""
