"""The reading topic: encode snapshots to messages, decode them, and archive the stream."""
