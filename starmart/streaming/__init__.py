"""The load and its reports as Structured Streaming queries."""
