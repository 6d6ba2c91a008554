"""Column-level functions: built-in Spark expressions only, so they stay in codegen."""

from trendlens.functions.dates import trending_day, trending_year, upload_time, upload_year
from trendlens.functions.numbers import engagement_ratio, round_to_int, to_number
from trendlens.functions.text import (
    clean_tags,
    format_rate,
    match_normalized,
    match_pattern,
    normalize_query,
    normalize_tag,
    result_label,
    search_key,
    split_tags,
    valid_tag,
)

__all__ = [
    "clean_tags",
    "engagement_ratio",
    "format_rate",
    "match_normalized",
    "match_pattern",
    "normalize_query",
    "normalize_tag",
    "result_label",
    "round_to_int",
    "search_key",
    "split_tags",
    "to_number",
    "trending_day",
    "trending_year",
    "upload_time",
    "upload_year",
    "valid_tag",
]
