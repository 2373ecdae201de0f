"""Raw JSON lines: parsing with a declared schema, statuses and quarantine.

Each line gets a status: ``blank`` (empty or white space), ``corrupt`` (not one JSON
object, or a declared field of the wrong type) or ``ok``.  Fields that are not declared may
hold anything; cleaned posts carry them as JSON.  Notices that are valid objects but not
posts (delete, limit) are ``ok`` with null fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.schema import CORRUPT_COLUMN, raw_post_schema

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _as_written(kind: T.DataType) -> T.DataType:
    """The type with variants for texts: Spark's parser turns any value into text, a variant
    still tells what the line has."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_written(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_written(f.dataType)) for f in kind])
    return kind


def _not_text(value: Column, kind: T.DataType) -> Column:
    """Whether any text within a parsed value is something else in the line."""
    if isinstance(kind, T.StringType):
        found = ~F.schema_of_variant(value).isin("STRING", "VOID")
    elif isinstance(kind, T.ArrayType):
        found = F.exists(value, lambda item: _not_text(item, kind.elementType))
    elif isinstance(kind, T.StructType):
        found = F.lit(False)
        for f in kind:
            found = found | _not_text(value[f.name], f.dataType)
    else:
        return F.lit(False)
    return F.coalesce(found, F.lit(False))


def _declared(value: Column, kind: T.DataType) -> Column:
    """A parsed value with its texts as strings."""
    if isinstance(kind, T.StringType):
        return value.cast("string")
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _declared(item, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_declared(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def with_line_status(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``post`` (parsed struct, null unless ok), ``status`` and ``reason``."""
    kind = raw_post_schema()
    parsed = T.StructType([T.StructField("posts", T.ArrayType(_as_written(kind))),
                           T.StructField(CORRUPT_COLUMN, T.StringType())])
    # Within brackets, text after the object is an error and a second object a second item.
    whole = F.concat(F.lit('{"posts":['), F.col(line_col), F.lit("]}"))
    post = F.get("_p.posts", F.lit(0))
    blank = F.col(line_col).rlike(r"^\s*$")
    one_object = F.coalesce((F.size("_p.posts") == 1) & post.isNotNull(), F.lit(False))
    mismatch = F.col(f"_p.{CORRUPT_COLUMN}").isNotNull() | _not_text(post, kind)
    status = F.when(blank, "blank").when(~one_object | mismatch, "corrupt").otherwise("ok")
    reason = F.when(F.col("status") == "corrupt", F.when(one_object, "type_mismatch").otherwise("malformed"))
    # As generated rows, lines are parsed once, not again for every field and condition that reads them.
    return (lines.select("*", F.explode(F.array(F.from_json(whole, parsed, JSON_OPTIONS))).alias("_p"))
            .withColumn("status", status).withColumn("reason", reason)
            .withColumn("post", F.when(F.col("status") == "ok", _declared(post, kind))).drop("_p"))


def undeclared_fields(line: Column | str = "line") -> Column:
    """The top-level fields of a line that posts don't declare, as a JSON object; null if none."""
    fields = F.from_json(line, T.MapType(T.StringType(), T.VariantType()), JSON_OPTIONS)
    others = F.map_filter(fields, lambda name, _: ~name.isin(raw_post_schema().fieldNames()))
    return F.when(F.size(others) > 0, F.to_json(others))


def drop_corrupt_records(df: DataFrame, column: str = CORRUPT_COLUMN) -> DataFrame:
    """For a table read with Spark's JSON reader in PERMISSIVE mode: keep the rows that
    parsed and drop the corrupt-record column.  A no-op when the column is absent."""
    if column not in df.columns:
        return df
    return df.where(F.col(column).isNull()).drop(column)


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """One row per line with its status and the main parsed fields (null unless ok)."""
    s = with_line_status(lines)
    return s.select(
        "source_file", "line_no", "status",
        F.col("post.id").alias("id"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.text").alias("text"),
        F.col("post.user.id").alias("user_id"),
        F.col("post.retweeted_status.id").alias("retweeted_id"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Corrupt lines, unchanged, with file, line number and reason."""
    s = with_line_status(lines)
    return s.where(F.col("status") == "corrupt").select("source_file", "line_no", "line", "reason")


def ok_posts(lines: DataFrame) -> DataFrame:
    """Parsed posts of the ok lines, flattened to top-level columns, with their origin and,
    as ``undeclared``, all other fields of the line."""
    s = with_line_status(lines).where(F.col("status") == "ok")
    return s.select("source_file", "line_no", "post.*", undeclared_fields().alias("undeclared"))


def read_jsonl_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of the ``.json`` / ``.jsonl`` files under ``path``, gzip included.

    Returns ``source_file`` (the path relative to ``path``), ``line_no`` (1-based, blank
    lines counted) and ``line``.  Line numbers are exact without putting a whole file
    in one task: lines are counted per file split (identified by its byte offset), the
    split counts are summed per file in offset order (a table of one row per split),
    and each line adds its position within its own split.
    """
    from pyspark.sql.window import Window

    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = (reader.option("pathGlobFilter", "*.{json,jsonl,json.gz,jsonl.gz}").text(path)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_path", "_block", F.coalesce(before, F.lit(0)).alias("_offset"))
    in_split = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_pos"))
    numbered = raw.join(offsets, ["_path", "_block"]).withColumn("line_no", (F.col("_offset") + in_split).cast("long"))
    # Paths come back as URIs; the file name relative to the input folder is what
    # follows the folder's own path (taken without any scheme and authority).
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path.rstrip("/")) + "/"
    rel = F.regexp_replace(F.col("_path"), "^.*?" + re.escape(root), "")
    return numbered.select(rel.alias("source_file"), "line_no", "line")
