"""Predict which promotional offers customers will view, using Spark."""

__version__ = "0.1.0"
