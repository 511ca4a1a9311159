"""Change merges driven by Structured Streaming."""
