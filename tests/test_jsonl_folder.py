import gzip
import json
import os

from pyspark.sql import functions as F

from stormlens.operators.ingest import clean_raw_posts
from stormlens.plans.ingest import clean_folder, ingest_folder, ingest_lines
from stormlens.sources.raw_lines import read_jsonl_lines


def _post(i, text):
    # Made-up post objects for the test.
    return json.dumps({"id": i, "created_at": "Sat Aug 24 10:15:00 +0000 2024", "text": text,
                       "entities": {"hashtags": [{"text": "Flood", "indices": [0, 5]}]}})


def _make_folder(root):
    os.makedirs(os.path.join(root, "day1"))
    with open(os.path.join(root, "a.jsonl"), "w") as f:
        f.write("\n".join([_post(1, "need help"), "", "<html>502</html>", _post(2, "ok")]) + "\n")
    with gzip.open(os.path.join(root, "day1", "b.jsonl.gz"), "wt") as f:
        f.write("\n".join([_post(3, "donate"), '{"id": "x"}', _post(4, "bridge")]) + "\n")
    with open(os.path.join(root, "day1", "c.json"), "w") as f:
        f.write(_post(5, "water") + "\n")
    open(os.path.join(root, "empty.jsonl"), "w").close()
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not input\n")


def test_folder_lines_have_names_and_numbers(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    _make_folder(root)
    got = sorted((r.source_file, r.line_no, r.line[:9]) for r in read_jsonl_lines(spark, root).collect())
    assert [(f, n) for f, n, _ in got] == [("a.jsonl", 1), ("a.jsonl", 2), ("a.jsonl", 3), ("a.jsonl", 4),
                                          ("day1/b.jsonl.gz", 1), ("day1/b.jsonl.gz", 2), ("day1/b.jsonl.gz", 3),
                                          ("day1/c.json", 1)]
    assert got[1][2] == ""


def test_line_numbers_stay_exact_when_a_file_is_split(spark, scratch_dir):
    root = os.path.join(scratch_dir, "big")
    os.makedirs(root)
    with open(os.path.join(root, "big.jsonl"), "w") as f:
        for i in range(1, 2001):
            f.write(_post(i, f"line {i}") + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(root).rdd.getNumPartitions() > 10
        df = read_jsonl_lines(spark, root)
        rows = df.select("line_no", F.get_json_object("line", "$.id").cast("long").alias("id")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.id) for r in rows) == [(i, i) for i in range(1, 2001)]


def test_folder_round_trip_equals_in_memory(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw2")
    _make_folder(root)
    lines = read_jsonl_lines(spark, root)
    from_folder = sorted(tuple(r) for r in ingest_folder(spark, root, os.path.join(scratch_dir, "out")).collect())
    in_memory = spark.createDataFrame(lines.collect(), lines.schema)
    direct = sorted(tuple(r) for r in ingest_lines(spark, in_memory, os.path.join(scratch_dir, "out2")).collect())
    assert from_folder == direct and len(direct) == 5
    previews = {r.source_file: r.id for r in clean_folder(spark, root, os.path.join(scratch_dir, "clean")).collect()}
    assert previews == {"a.jsonl": 1, "day1/b.jsonl.gz": 3, "day1/c.json": 5}
    assert clean_raw_posts(lines).where(F.col("source_file") == "day1/b.jsonl.gz").count() == 2
