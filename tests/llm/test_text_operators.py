"""Operators that judge, count or cut texts one by one or against each other."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormlens.llm.decontamination import ItemSearch, edit_distance_within, find_leaks
from stormlens.llm.language_profiles import document_languages, fit_profiles, identify_language
from stormlens.llm.quality_divergence import DivergenceRules, apply_quality_rules, fit_references, judge
from stormlens.llm.repeated_passages import Block, _frequent_keys, remove_repeated_passages
from stormlens.llm.simhash import covering_masks, fingerprint_links, near_duplicate_groups
from stormlens.llm.suffix_array import maximal_repeats
from stormlens.llm.token_counts import CompiledTokenizer, count_tokens

DOC = "doc_id long, text string, lang string, source string"


def test_languages_of_held_out_documents(spark, sf_mid):
    found = document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count() > 0


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "a"), (2, "el perro y la casa", "es", "a"),
                                  (3, None, None, None), (4, "", "en", "a"), (5, "12 !?", None, "b")], DOC)
    clashing = docs.withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in identify_language(clashing, fit_profiles(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "es", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert fit_profiles(docs.limit(0)) == {}
    assert [r.lang_pred for r in identify_language(docs, {}).collect()] == ["und"] * 5


def test_token_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, compiled = Tokenizer.from_file(path), CompiledTokenizer(open(path, encoding="utf-8").read())
    parts = ["a", "The", "ing", "'s", "'ll", "'", " ", "  ", "\n", "　", "12", "é", "中", "...", "\U0001f600",
             "<|endoftext|>", "́", "\0"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)] + ["x" * 5000, " " * 3000]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert compiled.counts(texts) == want
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "é <|endoftext|>")], "doc_id long, text string")
    got = count_tokens(rows, open(path, encoding="utf-8").read()).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in got] == [(0, 0), (0, 0), (16, len(library.encode("é <|endoftext|>").ids))]


def _linked(values, radius):
    """Groups of values by brute force."""
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_masks_leave_out_any_bits_within_the_radius():
    draw, masks = random.Random(2), covering_masks(4)
    for _ in range(3000):
        bits = sum(1 << i for i in draw.sample(range(64), 4))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_fingerprint_links_connect_like_all_pairs(spark, block_rows):
    draw, values = random.Random(3), set()
    for _ in range(25):
        one = draw.getrandbits(64)
        for _ in range(8):
            values.add(one)
            for i in draw.sample(range(64), draw.randint(1, 6)):
                one ^= 1 << i
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    rows = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4, block_rows).collect()
    group, want = {v: v for v in values}, _linked(values, 4)
    for a, b in rows:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if g == old else g for k, g in group.items()}
    assert group == want


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "one two three four five"), (3, "ONE two  three\nfour five"), (9, None), (7, " "),
                                  (5, "one two three four five"), (8, "quite other words stand here")], "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 3), (7, 7), (8, 8), (9, 7)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark, sf_small):
    rules = DivergenceRules([])
    got = judge("a b c x a b c\n\n$$ <b>\n$$ <b>", rules)
    assert [got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [11, 17, 8, 1, 6]
    assert judge(None, rules)["base_failed"] and not judge("", rules)["kept"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("text is not null")
    clean = docs.where("lang = 'en'").first().text
    soup = " ".join(w + "$$$%%%" for w in clean.split())            # deliberately spoilt text
    rows = spark.createDataFrame([(1, clean * 3), (2, soup)], "doc_id long, text string")
    verdicts = apply_quality_rules(rows, fit_references(docs)).select("doc_id", "quality.class_distance").collect()
    distance = {r.doc_id: r.class_distance for r in verdicts}
    assert distance[1] < 0.25 < distance[2]


def test_references_count_every_word(spark):
    rows = [("en", "the " * 3), ("en", "of " * 9000), ("en", "the of")]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    [found] = fit_references(docs, common_words=2)
    assert found["words"] == ["of", "the"] and found["counts"] == [9001, 4, 0]


def test_edit_distance_and_leaks(spark):
    assert [edit_distance_within("abcd", t, 4) for t in ("xxabcdxx", "xabxcdx", "", "acd")] == [0, 1, 4, 1]
    item = "What is the capital of the small country that lies between the two great rivers of the north?"
    changed = item.replace("small", "smal").upper()
    docs = spark.createDataFrame([(1, f"Before. {item} After."), (2, changed), (3, item[:40]), (4, None), (5, "")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    for size in (20_000_000, 40):
        got = sorted(tuple(r) for r in find_leaks(docs, benchmark, block_chars=size).collect())
        assert got == [(1, 10, 0), (2, 10, 1)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words():
    search = ItemSearch([(1, "Who is Ann?"), (2, "中国的首都是哪里？"), (3, "?!")])
    assert search.find("Q: who is  Ann") == {1: 0} and search.find("问题中国的首都是哪里") == {2: 0}
    assert search.find("who is Anna") == search.find("who was Ann") == search.find("?!") == {}


def _repeats(texts, least):
    places = {}
    for i, t in enumerate(texts):
        for a in range(len(t)):
            for b in range(a + least, len(t) + 1):
                places.setdefault(t[a:b], []).append((i, a))
    around = lambda s, end: {texts[i][a + len(s) * end - (not end):][:1] if a + end * len(s) - (not end) >= 0
                             and a + len(s) * end < len(texts[i]) + (not end) else (i, a) for i, a in places[s]}
    return {s: p for s, p in places.items() if len(p) > 1 and len(around(s, 0)) > 1 and len(around(s, 1)) > 1}


def test_maximal_repeats_equal_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        texts = [bytes(draw.choices(b"ab", k=draw.randint(0, 12))) for _ in range(draw.randint(1, 4))]
        got = {texts[t[0]][o[0]:o[0] + n]: sorted(zip(t.tolist(), o.tolist(), strict=True))
               for n, t, o in maximal_repeats(texts, 2)}
        assert got == _repeats(texts, 2)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "group_bytes": 3000, "frequent_texts": 1}])
def test_repeated_passages_equal_brute_force(spark, sizes):
    draw = random.Random(6)
    passages = ["".join(draw.choices("abcdefg é", k=draw.randint(30, 130))) for _ in range(12)]
    rows = [(i, "".join(draw.choices([*passages, "-", "xy"], k=draw.randint(0, 6)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "z" * 300), (63, "z" * 120), (63, "z" * 120)]
    first, want = {}, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    for i, t in rows:
        data = (t or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        want.append((i, len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    got = remove_repeated_passages(docs, **sizes).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_in_most_documents_makes_no_large_group(spark):
    draw = random.Random(7)
    some = lambda n: "".join(draw.choices("abcdefghijklmnop ", k=n))
    passage = some(200)
    rows = [(i, some(60) + (passage if i % 4 else "") + some(60)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    blocks = docs.select("doc_id", F.col("text").cast("binary").alias("data"), (F.col("doc_id") % 5).alias("block"))
    table = pa.table({"doc_id": [i for i, _ in rows], "data": [t.encode() for _, t in rows], "block": [0] * len(rows)})
    largest = lambda block: max(Counter(key for key, _ in block.texts(block.key)).values())
    assert largest(Block(table, 50)) > 500
    assert largest(Block(table, 50, _frequent_keys(blocks, 50, 20))) <= 21
    got = remove_repeated_passages(docs, block_bytes=50_000, frequent_texts=20).where("n_removed > 0")
    assert got.where("n_removed between 200 and 210 and n_spans = 1").count() == got.count() == 899
