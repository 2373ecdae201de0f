from stormlens.sources.tables import first_files


def test_first_files_uses_byte_order(spark):
    # Made-up file names: upper case sorts before lower case, accented letters last.
    names = ["b.jsonl", "B.jsonl", "a.jsonl", "é.jsonl", "a.jsonl"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "source_file string, id long")
    got = sorted(r.source_file for r in first_files(df, 2).collect())
    assert got == ["B.jsonl", "a.jsonl", "a.jsonl"]
    assert first_files(df, 0).count() == len(names)
    assert first_files(df, None).count() == len(names)
    assert first_files(df, 10).count() == len(names)


def test_json_records_render_nulls_and_times(spark):
    import datetime as dt
    import json

    from pyspark.sql import functions as F

    from stormlens.sources.sinks import to_json_records

    df = spark.createDataFrame([(2, None, dt.datetime(2024, 8, 24, 10, 0)), (1, 0.1, None)],
                               "k int, x double, t timestamp")
    rows = to_json_records(df, [F.col("k").asc()], n=5).collect()
    assert [r.position for r in rows] == [1, 2]
    first, second = json.loads(rows[0].record), json.loads(rows[1].record)
    assert first == {"k": 1, "x": 0.1} and list(first) == ["k", "x"]
    assert second["k"] == 2 and "x" not in second and second["t"].startswith("2024-08-24T10:00:00")
    assert second["t"].endswith("Z")


def test_emerging_hashtags_accepts_an_explicit_as_of(spark, sf_small):
    import datetime as dt

    from pyspark.sql import functions as F

    from stormlens.operators.hashtags import post_hashtags
    from stormlens.plans import analytics as A
    from stormlens.plans.inputs import prepared

    uses = post_hashtags(prepared(spark, sf_small)).where((F.col("hashtag") != "") & F.col("hour_ts").isNotNull())
    as_of = uses.agg(F.max("hour_ts")).first()[0] + dt.timedelta(hours=1)
    default = A.run_emerging_hashtags(spark, sf_small, min_uses=1).collect()
    assert A.run_emerging_hashtags(spark, sf_small, as_of=as_of, min_uses=1).collect() == default
    assert A.run_emerging_hashtags(spark, sf_small, as_of=as_of.isoformat(), min_uses=1).collect() == default
