"""Fill-in-the-middle examples against a plain version on whole strings."""

import hashlib
import re

from pyspark.sql import functions as F

from stormlens.llm.infill import InfillRules, example_digests, examples

DOC = "doc_id long, text string"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _example(doc_id, text, rules=InfillRules()):
    tokens = TOKEN.findall(text or "")
    n, seed = len(tokens), f"{rules.seed}:{'' if doc_id is None else doc_id}"
    h = [int(hashlib.sha256(seed.encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rules.cut_percent:
        return doc_id, n, "plain", None, None, text or ""
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < rules.suffix_first_percent:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _digests(rows):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return sorted(((*(e := _example(i, t))[:5], sha(e[5]), sha(t or "")) for i, t in rows), key=str)


def test_digests_equal_whole_strings_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, example_digests(docs).collect()), key=str) == _digests(rows)


def test_odd_texts(spark):
    texts = [None, "", " ", "a", " a ", "a<P>b", "<", "<P", "é\U0001f600 \x0b b c", "a b c\n",
             "<S x <M y <P z", "long text " * 30_000, "x" * 200_000]
    rows = [(i, t) for i in (None, 1, 2, 3, 5, 8, 13) for t in texts]
    docs = spark.createDataFrame(rows, DOC).withColumn("form", F.lit("own")).withColumn("row", F.lit(1))
    assert sorted(map(tuple, example_digests(docs).collect()), key=str) == _digests(rows)
    every = InfillRules(seed=7, cut_percent=100, suffix_first_percent=50)
    assert sorted(map(tuple, examples(docs, every).collect()), key=str) == sorted(
        (_example(*r, every) for r in rows), key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOC)
    assert example_digests(docs).collect() == examples(docs).collect() == []
