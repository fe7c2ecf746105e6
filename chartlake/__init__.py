"""A Bronze, Silver and Gold lakehouse for patient records, built on PySpark."""

__version__ = "0.1.0"
