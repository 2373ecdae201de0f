"""Which labelling keywords decide labels, and which match by accident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.config import KEYWORD_RULES
from stormlens.operators.prepare import with_prepared_sql

_KEYWORDS = [(kind, word, rule["label"], order) for order, rule in enumerate(KEYWORD_RULES)
             for kind, words in (("text", rule["text"]), ("tag", rule["tags"])) for word in words]


def keyword_rule_review(prepared: DataFrame) -> DataFrame:
    """For every keyword of the label rules the rows that it matches, as a whole word and decisively.

    A keyword decides a row's label if it alone makes the first matching rule match.  Rows are
    read once; each gives one record a matching keyword, and these are counted map-side.
    Null texts and tags match nothing.
    """
    text = F.lower(F.coalesce("text_full", F.lit("")))

    def match(number: int, kind: str, word: str, order: int):
        found = F.contains("text", F.lit(word)) if kind == "text" else F.array_contains("hashtags_arr", word)
        whole = F.lit(True) if kind == "tag" else F.col("text").rlike(rf"(?<![\p{{L}}\p{{N}}])\Q{word}\E(?![\p{{L}}\p{{N}}])")
        return F.when(found, F.struct(F.lit(order).alias("order"), F.lit(number).alias("number"), whole.alias("whole")))

    matches = F.array(*[match(i, kind, word, order) for i, (kind, word, _, order) in enumerate(_KEYWORDS)])
    rows = (prepared.select(text.alias("text"), "hashtags_arr").select(F.array_compact(matches).alias("matches"))
            .withColumn("first", F.array_min("matches.order")))
    alone = F.size(F.filter("matches", lambda m: m.order == F.col("first"))) == 1
    counts = (rows.select("first", alone.alias("alone"), F.explode("matches").alias("m"))
              .groupBy("m.number").agg(F.count(F.lit(1)).alias("posts"), F.count_if("m.whole").alias("whole_word_posts"),
                                       F.count_if(F.col("alone") & (F.col("m.order") == F.col("first"))).alias("deciding_posts")))
    keywords = prepared.sparkSession.createDataFrame(
        [(i, kind, word, label) for i, (kind, word, label, _) in enumerate(_KEYWORDS)],
        "number int, kind string, keyword string, label int")
    return keywords.join(counts, "number", "left").select(
        "kind", "keyword", "label", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts.columns[1:]])


# DuckDB reference SQL.
KEYWORD_RULE_REVIEW_SQL = with_prepared_sql(f"""
, keywords(kind, keyword, label) AS (VALUES {", ".join(str((k, w, label)) for k, w, label, _ in _KEYWORDS)}),
numbered AS (SELECT row_number() OVER () AS n, lower(coalesce(text_full, '')) AS text, hashtags_arr FROM prepared),
matches AS (
  SELECT n, text, k.*, min(label) OVER (PARTITION BY n) AS first, count(*) OVER (PARTITION BY n, label) AS same
  FROM numbered, keywords k WHERE CASE kind WHEN 'text' THEN contains(text, keyword) ELSE list_contains(hashtags_arr, keyword) END)
SELECT k.kind, k.keyword, k.label, count(n) AS posts,
  count(n) FILTER (WHERE k.kind = 'tag' OR regexp_matches(text, '(^|[^\\p{{L}}\\p{{N}}])' || k.keyword || '($|[^\\p{{L}}\\p{{N}}])')),
  count(n) FILTER (WHERE m.label = first AND same = 1)
FROM keywords k LEFT JOIN matches m USING (kind, keyword) GROUP BY ALL""")
