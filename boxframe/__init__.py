"""Build object-detection datasets and evaluate training runs on Spark."""

__version__ = "0.1.0"
