"""Operators against plain versions of the same rules, and with empty tables and very long texts."""

import hashlib
import itertools
import os
import random
import re

import xxhash
from pyspark.sql import functions as F

from stormlens.llm.decontamination import ItemSearch, find_leaks, normalize
from stormlens.llm.language_profiles import fit_profiles, identify_language
from stormlens.llm.main_text import content_side, extract_main_text, main_text
from stormlens.llm.quality_divergence import DivergenceRules, apply_quality_rules, judge
from stormlens.llm.repeated_passages import remove_repeated_passages
from stormlens.llm.reply_trees import conversation_digests
from stormlens.llm.simhash import fingerprint, near_duplicate_groups
from stormlens.llm.token_counts import count_tokens
from stormlens.llm.warc import read_archives, write_archives

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "a", "A b", "x\x1cy   z", "one two three four", "é É $$ <b>\n$$ <b>\n\n \n$$ <b>"]


def test_the_labelling_is_the_cheapest_of_all():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randint(1, 7)
        costs = [(draw.randint(0, 9) / 2, draw.randint(0, 9) / 2) for _ in range(n)]
        edges = [(*draw.sample(range(n), 2), draw.randint(0, 4) / 2) for _ in range(2 * n)] if n > 1 else []
        price = lambda kept: (sum(c[not k] for c, k in zip(costs, kept, strict=True))
                              + sum(w for a, b, w in edges if kept[a] != kept[b]))
        assert price(content_side(costs, edges)) == min(map(price, itertools.product((False, True), repeat=n)))


def test_boxes_inside_an_article_go():
    # A made-up page.
    text = "A long run of plain words that make up the text of this page. " * 5
    page = f"""<article><h1>Title</h1><p>{text}</p><div class="ad">Buy this now.</div><div class="newsletter-box"><p>Sign up.</p></div>
      <div class="comments-enabled"><p>Last words.</p></div><section class="comments"><h3>Comments</h3>
      <article class="comment"><p>{text}</p></article></section></article>"""
    assert main_text(page) == f"Title\n{text.strip()}\nLast words."
    assert main_text("<h1>Title</h1><p>Only one short line.</p>") == "Title\nOnly one short line."


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))


def test_fingerprints_and_counts_of_documents(spark, sf_small):
    rules = DivergenceRules([])
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for text in texts + ODD:
        assert fingerprint(text) == _fingerprint(text)
        got = judge(text, rules)
        assert tuple(got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == _counts(text)


def test_conversation_digests(spark, sf_small):
    chat = spark.read.parquet(f"{sf_small}/conversations.parquet")
    turns, sha = {}, lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in sorted(chat.collect(), key=lambda r: r.turn):
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    want = []
    for conv, said in turns.items():
        trained = "".join(t for role, t in said if role == "assistant")
        want.append((conv, len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(trained), sha(trained)))
    got = conversation_digests(chat).drop("formatted_chars").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def _distance(item, text):
    """Least edits between an item and any part of a text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[0], 0
        for j, x in enumerate(item, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != c))
        best = min(best, row[-1])
    return best


def test_leaks_equal_all_comparisons():
    draw = random.Random(8)
    items = [(i, " ".join("".join(draw.choices("abcd", k=draw.randint(2, 6))) for _ in range(draw.randint(5, 14)))) for i in range(20)]
    search = ItemSearch(items, 0.1)
    hits = 0
    for _ in range(200):
        number, text = draw.choice(items)
        for _ in range(draw.randint(0, 7)):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "x", text[at] + "y"]) + text[at + 1:]
        text = normalize(f"{draw.choice(items)[1][:9]} {text} dcba")
        want = {i: d for i, t in items if len(t) >= 10 and (d := _distance(t, text)) <= int(len(t) * 0.1)}
        assert search.find(text) == want
        hits += number in want
    assert 50 < hits < 200


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        assert count_tokens(docs, f.read()).collect() == []
    assert apply_quality_rules(docs, []).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).collect() == []
    assert read_archives(write_archives(pages, f"{scratch_dir}/warc"), f"{scratch_dir}/warc").collect() == []


def test_very_long_texts(spark):
    draw = random.Random(9)
    some = lambda n: " ".join("".join(draw.choices("aeioulmnrst", k=5)) for _ in range(n))
    item, long = some(20), some(300_000)
    texts = [long, f"{long[:900_000]} {item} {long[900_000:]}", "ab" * 1_000_000, some(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    labelled = docs.withColumn("lang", F.lit("xx"))
    assert {r.lang_pred for r in identify_language(docs, fit_profiles(labelled)).collect()} == {"xx"}
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}
    assert {r.doc_id: r.n for r in apply_quality_rules(docs, []).select("doc_id", F.col("quality.n_words").alias("n")).collect()} == {
        0: 300_000, 1: len(texts[1].split()), 2: 1, 3: 50}
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, benchmark).collect()] == [(1, 7, 0)]
    cut = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert cut[0] == cut[2] == cut[3] == 0 and len(texts[1]) - cut[1] in range(len(item) - 3, len(item) + 3)
    assert main_text(f"<article><p>{long}</p></article>") == long
