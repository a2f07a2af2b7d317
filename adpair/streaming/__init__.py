"""The live jobs on Structured Streaming."""
