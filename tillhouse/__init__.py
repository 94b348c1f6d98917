"""A PySpark payments lakehouse that loads uploads and event streams into a USD star schema."""

__version__ = "0.2.0"
