"""Input schemas, readers and output sinks."""
