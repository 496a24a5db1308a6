"""Models over the trade history, with Spark MLlib."""
