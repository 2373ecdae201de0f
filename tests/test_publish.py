"""Field inventory, withdrawals, file exchange, drift and publishing of all reports."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from stormlens.operators.field_inventory import raw_field_inventory
from stormlens.plans import publish, reports
from stormlens.session import list_dir
from stormlens.sources.sinks import current_version
from stormlens.sources.tables import read_json_folder
from tests.conftest import make_posts

LINE = "source_file string, line_no long, line string"


def test_field_inventory(spark):
    # Lines made up for the test, some deliberately corrupted.
    lines = ['{"a":[{"b":1},{"b":null}]}', ' {"a":[],"id":"7","id":3.5} ', '{"a":NaN}', "[1]", "", '{"a":1', '{"text":true}',
             '{"user":{"name":"x"}}', '{"a":[{"b":2},{"b":3}]}', "{}"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], LINE)
    got = {(r.path, r.kind): (r.lines, r.declared) for r in raw_field_inventory(df).collect()}
    assert got == {("a", "array"): (3, False), ("a[]", "object"): (2, False), ("a[].b", "number"): (2, False),
                   ("a[].b", "null"): (1, False), ("id", "string"): (1, True), ("id", "number"): (1, True),
                   ("text", "boolean"): (1, True), ("user", "object"): (1, True), ("user.name", "string"): (1, True)}


def test_deleted_posts_go_before_and_after_their_notice(spark, scratch_dir):
    # Made-up posts and notices.
    posts = make_posts(spark, [{"id": 1, "source_file": "f"}, {"id": 1, "source_file": "g"}, {"id": 2, "source_file": "f"},
                               {"id": 3, "retweeted_status": {"id": 1}, "source_file": "f"}, {"source_file": "f"},
                               {"retweeted_status": {"id": 1}, "source_file": "f"}])
    notice = lambda i: f'{{"delete":{{"status":{{"id":{i}}}}}}}'
    lines = spark.createDataFrame([("n", i, x) for i, x in enumerate(
        [notice(1), notice(1), notice(9), notice('"2"'), '{"limit":{"track":5}}', notice(2) + "x"])], LINE)
    left = lambda: sorted(((r.id, r.source_file) for r in spark.read.parquet(
        current_version(spark, f"{scratch_dir}/prepared")).collect()), key=str)
    for _ in range(2):
        got = publish.withdraw_posts(spark, posts, lines, scratch_dir).collect()
        assert sorted(map(tuple, got)) == [(1, 2, 2, 2), (9, 1, 0, 0)]
        assert left() == [(2, "f"), (None, "f")]
    later = posts.union(make_posts(spark, [{"id": 9, "source_file": "h"}, {"id": 4, "source_file": "h"}]))
    publish.withdraw_posts(spark, later, lines.limit(0), scratch_dir)
    assert left() == [(2, "f"), (4, "h"), (None, "f")]


def test_json_folders(spark, scratch_dir):
    schema = spark.createDataFrame([], "id long").schema
    with pytest.raises(FileNotFoundError):
        read_json_folder(spark, scratch_dir, schema)
    import os
    os.makedirs(f"{scratch_dir}/a/b")
    for name, text in (("x.json", '{"id":1}\n'), ("a/y.jsonl", '{"id":2}'), ("a/b/z.json", '{"id":3}'), ("e.json", "")):
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(text)
    assert sorted(r.id for r in read_json_folder(spark, scratch_dir, schema).collect()) == [1, 2]


def test_published_reports_describe_one_snapshot(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(f"{sf_small}/post_lines.parquet")
    got = publish.publish_reports(spark, lines, scratch_dir).collect()
    rows = {}
    for r in sorted(got, key=lambda r: (r.report, r.position)):
        rows.setdefault(r.report, []).append(json.loads(r.record))
    total = rows["total_rows"][0]["tot_rows"]
    assert total == spark.read.parquet(f"{current_version(spark, scratch_dir)}/prepared").count() > 0
    for report, column in (("posts_per_hour", "tweets"), ("sensitive_stats", "tweets"), ("early_vs_late", "tweets"),
                           ("mentions_impact", "volume")):
        assert sum(r[column] for r in rows[report]) == total
    # A run that fails half-way leaves the published version as it was.
    before = current_version(spark, scratch_dir)
    broken = lines.withColumn("line", F.when(F.col("line_no") > 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="stopped"):
        publish.publish_reports(spark, broken, scratch_dir)
    assert current_version(spark, scratch_dir) == before and len(list_dir(spark, scratch_dir)) >= 2


def test_every_ordered_report_has_json_records(spark, sf_small):
    for name in ("device_usage", "language_mix"):
        rows = reports.run_report_json_records(spark, sf_small, name, n=3).collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and rows
