"""trendlens: per-country trending-video analytics on Spark.

Reads raw trending-list snapshots and per-country category documents, types
and cleans them, and computes engagement, category and tag tables, per-country
rankings, search, country summaries and data-quality reports.
"""

__version__ = "0.1.0"
