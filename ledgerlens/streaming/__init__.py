"""Change-feed jobs on Structured Streaming."""
