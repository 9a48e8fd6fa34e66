"""Per-image helpers that run inside Spark tasks: decoders, preprocessing and model adapters."""
