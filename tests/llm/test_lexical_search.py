"""Lexical search against SQL over the same rows."""

import duckdb
import pytest

from pyspark.sql import functions as F

from stormlens.llm.lexical_search import SEARCH_SQL, rank_documents

DOC = "doc_id long, text string"
ITEM = "item_id long, text string"


def _by_sql(docs, items):
    con = duckdb.connect()
    for name, df in (("documents", docs), ("benchmark", items)):
        table = df.toArrow()
        con.register(name, table)
    return sorted(con.sql(SEARCH_SQL).fetchall())


def test_equals_sql_on_documents(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted(map(tuple, rank_documents(docs, items).collect()))
    assert got == _by_sql(docs, items) and got


@pytest.mark.parametrize("block_chars", [10, 10**6])
def test_ties_odd_texts_and_blocks(spark, block_chars):
    docs = spark.createDataFrame(
        [(i, "Storm over the river") for i in range(40, 20, -1)]
        + [(1, None), (2, ""), (3, "..."), (4, "STORM storm été, 7up"), (5, "other words"), (5, "storm storm"),
           (6, "river " * 300_000)], DOC).withColumn("m", F.lit("own"))
    items = spark.createDataFrame([(1, "storm river"), (2, "été 7UP"), (3, None), (4, "absent"), (5, "")], ITEM)
    got = sorted(map(tuple, rank_documents(docs.repartition(5), items, block_chars=block_chars).collect()))
    assert got == _by_sql(docs, items)
    assert [r[2] for r in got if r[0] == 2] == [4] and {r[0] for r in got} == {1, 2}


def test_null_ids_come_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "storm"), (2, "storm"), (1, "storm"), (3, "calm")], DOC)
    items = spark.createDataFrame([(1, "storm")], ITEM)
    assert [r.doc_id for r in rank_documents(docs, items).orderBy("rank").collect()] == [1, 2, None]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "storm")], DOC), spark.createDataFrame([(1, "storm")], ITEM)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
