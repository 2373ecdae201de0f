"""Column builders: pure Spark SQL expressions, no Python UDFs."""

from stormlens.functions.labels import class_name, keyword_label
from stormlens.functions.text import device_name, stop_words, word_tokens
from stormlens.functions.timestamps import (
    hour_of_day,
    hour_start,
    parse_created_at,
    utc_date,
)

__all__ = [
    "class_name", "keyword_label", "device_name", "stop_words",
    "word_tokens", "hour_of_day", "hour_start", "parse_created_at", "utc_date",
]
