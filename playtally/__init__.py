"""Song-play analytics on Spark: live trending, a Parquet lake, and the reports built on both."""

__version__ = "0.1.0"
