"""Structured Streaming forms of page flattening and landing-file loading."""
