from pyspark.sql import functions as F

from stormlens.operators.ingest import clean_raw_posts, preview_per_source, validate_post_batch
from stormlens.plans.ingest import ingest_lines
from stormlens.session import list_dir
from stormlens.sources.raw_lines import parse_post_lines, quarantine_lines, with_line_status

# Made-up delivery lines for the tests, including deliberately broken ones.
LINES = [
    ("a.jsonl", 1, '{"id": 5, "created_at": "Sat Aug 24 10:15:00 +0000 2024", "text": "need water", "user": {"id": 1}}'),
    ("a.jsonl", 2, '{"id": 3, "text": "caf\\u00e9", "favorite_count": "7"}'),
    ("a.jsonl", 3, "   "),
    ("a.jsonl", 4, "<html><body>502 Bad Gateway</body></html>"),
    ("a.jsonl", 5, '{"id": 3, "created_at": "bad", "text": "x"}  '),
    ("a.jsonl", 6, '{"delete": {"status": {"id": 9}}}'),
    ("a.jsonl", 7, '{"id": 3, "text": "trunc'),
    ("b.jsonl", 1, '{"delete": {"status": {"id": 9}}}'),
    ("b.jsonl", 2, '{"id": 8, "retweeted_status": {"id": 5, "favorite_count": 2}, "text": "RT @x: y"}'),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_statuses_and_reasons(spark):
    got = {(r.source_file, r.line_no): r for r in parse_post_lines(_lines(spark)).collect()}
    assert got[("a.jsonl", 1)].status == "ok" and got[("a.jsonl", 1)].user_id == 1
    assert got[("a.jsonl", 2)].status == "corrupt" and got[("a.jsonl", 2)].id is None
    assert got[("a.jsonl", 3)].status == "blank"
    assert got[("a.jsonl", 5)].status == "ok"
    assert got[("a.jsonl", 6)].status == "ok" and got[("a.jsonl", 6)].id is None
    assert got[("b.jsonl", 2)].retweeted_id == 5
    q = {r.line_no: r.reason for r in quarantine_lines(_lines(spark)).where(F.col("source_file") == "a.jsonl").collect()}
    assert q == {2: "type_mismatch", 4: "malformed", 7: "malformed"}
    statuses = [r.status for r in parse_post_lines(_lines(spark)).collect()]
    assert len(statuses) == len(LINES)


def test_validate_batch_counts(spark):
    got = {r.source_file: r for r in validate_post_batch(_lines(spark)).collect()}
    a = got["a.jsonl"]
    assert (a.lines, a.ok, a.blank, a.corrupt) == (7, 3, 1, 3)
    assert (a.no_id, a.bad_created_at, a.distinct_ids, a.dup_ids) == (1, 1, 2, 0)


def test_preview_prefers_lowest_id_then_line(spark):
    got = {r.source_file: r for r in preview_per_source(clean_raw_posts(_lines(spark))).collect()}
    assert (got["a.jsonl"].id, got["a.jsonl"].line_no) == (3, 5)
    assert (got["b.jsonl"].id, got["b.jsonl"].line_no) == (8, 2)
    assert '"text":"x"' in got["a.jsonl"].record and "null" not in got["a.jsonl"].record


def test_ingest_is_resumable_and_idempotent(spark, scratch_dir):
    out = f"{scratch_dir}/ingest"
    first = ingest_lines(spark, _lines(spark, [r for r in LINES if r[0] == "a.jsonl"]), out)
    assert first.count() == 3
    # A partial, uncommitted output of file b is rewritten whole on the next run.
    clean_raw_posts(_lines(spark)).where("source_file = 'b.jsonl' and line_no = 1") \
        .write.mode("append").partitionBy("source_file").parquet(f"{out}/cleaned")
    full = ingest_lines(spark, _lines(spark), out)
    rows = sorted((r.source_file, r.line_no) for r in full.collect())
    assert rows == [("a.jsonl", 1), ("a.jsonl", 5), ("a.jsonl", 6), ("b.jsonl", 1), ("b.jsonl", 2)]
    again = ingest_lines(spark, _lines(spark), out)
    assert sorted((r.source_file, r.line_no) for r in again.collect()) == rows
    assert len(list_dir(spark, f"{out}/_runs")) == 3


def test_drop_corrupt_records(spark, scratch_dir):
    from stormlens.sources.raw_lines import drop_corrupt_records

    path = f"{scratch_dir}/x.jsonl"
    with open(path, "w") as f:
        f.write('{"id": 1}\n{"id": \n{"id": 2}\n')
    df = (spark.read.schema("id bigint, _corrupt_record string")
          .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
    assert sorted(r.id for r in drop_corrupt_records(df).collect()) == [1, 2]
    assert drop_corrupt_records(df.drop("_corrupt_record")).count() == 3


def test_lines_that_are_not_one_object_or_have_a_number_for_text_are_corrupt(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = ['{"id": 1} garbage', '{"id": 1}{"id": 2}', '{"text": 123}', '{"id": 1, "text": "a"}']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    got = [r.status for r in parse_post_lines(df).orderBy("line_no").collect()]
    assert got == ["corrupt", "corrupt", "corrupt", "ok"]


def test_only_declared_fields_need_a_type_and_others_are_carried_along(spark):
    # Lines made up for the test.
    lines = {'{"id":1,"text":"a","extra":{"name":5}}': "ok", '{"id":1,"id":2,"text":"a"}': "ok",
             '{"id":1,"user":{"name":7}}': "corrupt", '{"entities":{"hashtags":[{"text":5}]}}': "corrupt",
             '{"text":{"a":1}}': "corrupt", '[{"id":1}]': "corrupt", "null": "corrupt", '{"id":1},{"id":2}': "corrupt",
             '{"id":4,"text":"2024-01-01","user":null} ': "ok"}
    df = _lines(spark, [("f", i, x) for i, x in enumerate(lines)])
    assert [r.status for r in parse_post_lines(df).orderBy("line_no").collect()] == list(lines.values())
    cleaned = {r.line_no: r for r in clean_raw_posts(df).collect()}
    assert cleaned[0].undeclared == '{"extra":{"name":5}}' and cleaned[0].text == "a"
    assert cleaned[8].undeclared is None and (cleaned[8].text, cleaned[8].user) == ("2024-01-01", None)


def test_ingest_follows_repaired_lines_and_removed_files(spark, scratch_dir):
    # Deliberately corrupted lines, made up for the test.
    run = lambda rows: sorted((r.source_file, r.id) for r in ingest_lines(
        spark, _lines(spark, rows), f"{scratch_dir}/out").collect())
    assert run([("a", 1, '{"id": 1}'), ("a", 2, '{"id": '), ("b", 1, '{"id": 5}'), ("c", 1, '{"id": 7}')]) == [
        ("a", 1), ("b", 5), ("c", 7)]
    assert run([("a", 1, '{"id": 1}'), ("a", 2, '{"id": 2}'), ("c", 1, "no post any more")]) == [("a", 1), ("a", 2)]
    assert run([]) == []


def test_lines_are_parsed_once_however_many_fields_are_used(spark):
    from stormlens.streaming.ingest import prepare_lines

    lines = spark.createDataFrame([("a", 1, '{"id": 1}')], "source_file string, line_no long, line string")
    plan = prepare_lines(with_line_status(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
