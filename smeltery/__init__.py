"""Bronze, Silver and Gold tables for an online shop, built on vanilla Apache Spark and Parquet."""

__version__ = "0.1.0"
