"""Cleaning: a projection of raw posts onto the columns and nested fields that jobs use.

What is kept is declared as a tree of field names.  Columns outside that tree pass through
unless they are listed as dropped.  A null struct stays null, so "has a retweeted status"
keeps its meaning.  Nothing is shuffled, and the scan reads only the fields that remain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.config import DROPPED_RAW_COLUMNS, KEPT_RETWEET_FIELDS, KEPT_USER_FIELDS

# Field names to keep within each struct column; None keeps a field as it is.
KEPT_FIELDS: Mapping[str, Mapping] = {
    "entities": {
        "user_mentions": dict.fromkeys(("id", "name", "screen_name")),
        "hashtags": dict.fromkeys(("text",)),
        "symbols": None,
    },
    "user": dict.fromkeys(KEPT_USER_FIELDS),
    "retweeted_status": dict.fromkeys(KEPT_RETWEET_FIELDS),
}


def _projected(value: Column, kind: T.DataType, kept: Mapping | None) -> Column:
    """``value`` with only the kept fields that its type has, at every level."""
    if isinstance(kind, T.ArrayType) and kept is not None:
        return F.transform(value, lambda item: _projected(item, kind.elementType, kept))
    if not isinstance(kind, T.StructType) or kept is None:
        return value
    types = {f.name: f.dataType for f in kind}
    fields = [_projected(value[n], types[n], inner).alias(n) for n, inner in kept.items() if n in types]
    return F.when(value.isNotNull(), F.struct(*fields))


def clean_posts(df: DataFrame, kept: Mapping[str, Mapping] = KEPT_FIELDS,
                dropped: tuple[str, ...] = DROPPED_RAW_COLUMNS) -> DataFrame:
    """Raw posts without the dropped columns and with trimmed structs.

    Works on declared and inferred schemas alike: absent fields are skipped, and a struct
    of which no kept field exists goes altogether.
    """
    columns = []
    for field in df.schema:
        names = set(field.dataType.fieldNames()) if isinstance(field.dataType, T.StructType) else set()
        if field.name in dropped or field.name in kept and not names & set(kept[field.name]):
            continue
        column = F.col(f"`{field.name}`")
        columns.append(_projected(column, field.dataType, kept.get(field.name)).alias(field.name))
    return df.select(*columns)
