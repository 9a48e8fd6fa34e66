"""Structured Streaming jobs. Each stores checkpoints alongside its tables and resumes from them on restart."""
