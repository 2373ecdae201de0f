import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormlens.functions import device_name, hour_of_day, hour_start, keyword_label, parse_created_at
from stormlens.functions.text import remove_stop_words, word_tokens

PLACES = [
    ("NY (home)", "ny"),            # not the whole value
    ("(home) NY", ""),
    ("LA (home)", "la"),
    ("Houston, TX", "houston"),
    ("Houston , Texas,USA", "houston"),
    ("Houston, TX USA", "houston"),
    ("NYC", "new york"),
    ("New York City, NY", "new york"),
    ("ny", "new york"),
    ("Brooklyn, NYC", "brooklyn"),
    ("LA", "los angeles"),
    ("LA, CA", "la"),
    ("SF Bay Area", "san francisco bay area"),
    ("Washington, D.C.", "washington"),
    ("St. John's, NL", "st johns"),
    ("Kansas City, MO", "kansas"),
    ("West Virginia", "west"),
    ("Cheyenne, WY", "cheyenne, wy"),
    ("Austin, TX (mostly)", "austin, tx"),
    ("Paris, France", "paris, france"),
    ("USA", "usa"),
    ("City", ""),
    (None, ""),
]


def test_parse_created_at(spark):
    cases = [
        ("Mon Jan 01 10:15:00 +0000 2024", dt.datetime(2024, 1, 1, 10, 15), 10),
        ("Mon Jan 1 01:30:00 +0200 2024", dt.datetime(2023, 12, 31, 23, 30), 23),
        ("Xyz Jan 01 10:15:00 +0000 2024", dt.datetime(2024, 1, 1, 10, 15), 10),
        ("Sat AUG 24 10:15:00 +0000 2024", dt.datetime(2024, 8, 24, 10, 15), 10),
        ("2024-01-01 10:15:00", dt.datetime(2024, 1, 1, 10, 15), 10),
        ("not a date", None, None),
        ("Fri Feb 30 01:30:00 +0000 2024", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "c string")
    rows = (df.select(parse_created_at("c").alias("ts"))
            .select("ts", hour_start("ts").alias("h"), hour_of_day("ts").alias("hod")).collect())
    for (c, ts, hod), r in zip(cases, rows):
        assert r.ts == ts, c
        assert r.hod == hod, c
        if ts is not None:
            assert r.h == ts.replace(minute=0, second=0)


def test_hour_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("Mon Jan 01 10:15:00 +0000 2024",)], "c string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        r = df.select(hour_of_day(parse_created_at("c")).alias("h"),
                      F.unix_seconds(hour_start(parse_created_at("c"))).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.h == 10
    assert r.s == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())


LABELS = [
    ("We NEED water", [], 0),
    ("helpful thread", [], 0),
    ("donate water", [], 1),
    ("nice day", ["relief"], 1),
    ("Bridge is out", [], 2),
    ("nice day", ["flooding"], 3),
    ("flood warning", [], 3),
    (None, None, 3),
    ("nice day", [None, "rescue"], 0),
]


def test_keyword_labels(spark):
    df = spark.createDataFrame([(t, g) for t, g, _ in LABELS], "text_full string, hashtags_arr array<string>")
    got = [r.label for r in df.select(keyword_label().alias("label")).collect()]
    assert got == [l for *_, l in LABELS]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("RT Need_help! a don't #Tag", ["tag"])], "text_full string, hashtags_arr array<string>")
    r = (df.select(F.concat(word_tokens("text_full"), "hashtags_arr").alias("all"))
         .select("all", remove_stop_words("all").alias("clean")).first())
    assert r["all"] == ["rt", "need", "help", "don", "tag", "tag"]
    assert r["clean"] == ["need", "help", "tag", "tag"]


@pytest.mark.parametrize("src,expected", [
    ('<a href="https://x.example" rel="nofollow">Postbird  for\niPhone</a>', "Postbird for iPhone"),
    ("  Plain   App ", "Plain App"),
    (None, None),
])
def test_device_name(spark, src, expected):
    df = spark.createDataFrame([(src,)], "source string")
    assert df.select(device_name("source").alias("d")).first().d == expected


def test_stop_word_list_is_sparks_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    from stormlens.config import ENGLISH_STOP_WORDS

    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_created_at_rejects_impossible_days_and_trailing_text(spark):
    rows = ["Sat Aug 24 10:15:00 +0000 2024", "Sat Aug 240 10:15:00 +0000 2024", "Sat Aug 311 10:15:00 +0000 2024",
            "Sat Aug 24 10:15:00 +0000 2024 x", "Fri Feb 30 10:15:00 +0000 2024"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, c string")
    got = df.orderBy("i").select(F.unix_seconds(parse_created_at("c"))).collect()
    assert [r[0] for r in got] == [1724494500, None, None, None, None]
