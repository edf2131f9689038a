"""Jobs that follow landed data as it arrives (Structured Streaming)."""
