"""Tables that are updated incrementally with Structured Streaming."""
