import os
from stormlens.plans import ingest as I


def _snapshot(root):
    out = {}
    for folder, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(folder, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_prepare_replaces_the_whole_table(spark, sf_small, scratch_dir):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    posts.write.parquet(f"{scratch_dir}/posts.parquet")
    assert I.run_prepare_posts(spark, scratch_dir).count() == posts.count()
    gone = posts.select("source_file").first()[0]
    rest = posts.where(posts.source_file != gone)
    rest.write.mode("overwrite").parquet(f"{scratch_dir}/posts.parquet")
    assert I.run_prepare_posts(spark, scratch_dir).count() == rest.count()


def test_ingest_takes_in_a_file_that_grew_and_keeps_file_names(spark, scratch_dir):
    lines = [("001", 1, '{"id": 1}'), ("1", 1, '{"id": 2}')]
    schema = "source_file string, line_no bigint, line string"
    run = lambda rows: sorted((r.source_file, r.id) for r in I.ingest_lines(
        spark, spark.createDataFrame(rows, schema), f"{scratch_dir}/out").collect())
    assert run(lines) == [("001", 1), ("1", 2)]
    assert run([*lines, ("1", 2, '{"id": 3}')]) == [("001", 1), ("1", 2), ("1", 3)]


def test_tasks_write_few_rows_however_many_posts_there_are(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    ranges = I.prepared_by_file(posts, task_rows=20).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(ranges) == posts.count() and max(ranges) <= 60
