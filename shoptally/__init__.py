"""PySpark pipelines that build rankings, funnels and keyed tables from e-commerce clickstream events."""

__version__ = "0.1.0"
