"""Caption large image collections on Spark, and analyse captioning runs, uploads and machine metrics."""

__version__ = "0.1.0"
