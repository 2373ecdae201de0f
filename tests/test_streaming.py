import os
from stormlens.streaming import aggregates
from stormlens.streaming.sources import table_stream
from tests.conftest import make_posts


def _land(df, folder, name):
    """Write ``df`` as one Parquet file ``<folder>/<name>.parquet``, as a delivery lands."""
    staging = folder.rstrip("/") + "-staging-" + name
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_posts_count_whatever_dates_came_before_and_from_a_folder_table(spark, scratch_dir):
    row = lambda i, at: {"id": i, "created_at": at}
    days = ["Sat Aug 24 10:15:00 +0000 2030", "Sat Aug 24 10:15:00 +0000 2024", "Sat Aug 10 10:15:00 +0000 2024"]
    table = os.path.join(scratch_dir, "posts.parquet")
    for i, day in enumerate(days):
        make_posts(spark, [row(i, day)]).coalesce(1).write.mode("append").parquet(table)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    aggregates.start_hourly_volume(table_stream(spark, scratch_dir, "posts.parquet", 1), out, ck).awaitTermination()
    assert [r.posts for r in aggregates.read_hourly_volume(spark, out).collect()] == [1, 1, 1]
