"""Every field that raw lines contain, declared or not."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.schema import raw_post_schema

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def declared_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Paths of all fields and list elements within a type."""
    if isinstance(kind, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind]
    elif isinstance(kind, T.ArrayType):
        inner = [(f"{path}[]", kind.elementType)]
    else:
        return set()
    return {p for p, _ in inner}.union(*[declared_paths(k, p) for p, k in inner])


def line_fields(line: str) -> set[tuple[str, str]]:
    """Path and kind of every value in a line; nothing unless it is one valid JSON object."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    try:
        # Numbers need no value; objects stay lists of members, as a name may repeat.
        post = json.loads(line.strip(), object_pairs_hook=lambda members: dict(enumerate(members)),
                          parse_int=float, parse_float=float, parse_constant=refuse)
    except (ValueError, RecursionError, OverflowError):
        return set()
    found: set[tuple[str, str]] = set()
    todo = [("", post)] if isinstance(post, dict) else []
    while todo:
        path, value = todo.pop()
        if path:
            found.add((path, _KINDS.get(type(value), "number")))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}" if path else name, v) for name, v in value.values()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", v) for v in value]
    return found


def raw_field_inventory(lines: DataFrame) -> DataFrame:
    """``path``, ``kind``, number of ``lines`` and whether it is ``declared``, for each field of the lines.

    Member names are joined by dots, and ``[]`` stands for the elements of a list.  Lines that
    are not one valid JSON object are left out; wrongly typed fields are not.  Each task counts
    the fields of a batch, so only few rows are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = Counter(f for line in batch["line"] for f in line_fields(line.as_py() or ""))
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([p for p, _ in fields], pa.string()), "kind": pa.array([k for _, k in fields], pa.string()),
                "lines": pa.array(fields.values(), pa.int64())})

    counts = (lines.select("line").mapInArrow(count, "path string, kind string, lines long")
              .groupBy("path", "kind").agg(F.sum("lines").alias("lines")))
    return counts.withColumn("declared", F.col("path").isin(sorted(declared_paths(raw_post_schema()))))
