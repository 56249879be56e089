"""An incremental lakehouse for marketplace order data, written in PySpark."""

__version__ = "0.1.0"
