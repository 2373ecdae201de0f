"""Web pages, archives, conversations and the mix of sources."""

import io

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stormlens.llm.main_text import main_text
from stormlens.llm.reply_trees import conversation_digests, format_conversations, read_turns, reply_paths
from stormlens.llm.source_mixing import mix_sources, source_targets
from stormlens.llm.warc import encode_record, read_archives, read_records, write_archives


def test_main_text_leaves_out_what_is_not_the_article():
    # A made-up page with every kind of boilerplate.
    page = """<html><head><title>t</title><script>var a = "</p>";</script></head><body>
      <header>Site name</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>A  title</h1><p>First &amp; <b>bold</b><br>line.<p>Second paragraph.
      <form>Sign up <input></form></article><aside>More</aside>
      <div id="comments"><p>A reader's long comment on this article, which is not part of it.</p></div>
      <footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A title\nFirst & bold line.\nSecond paragraph."
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "<!-- x -->")] == [""] * 4
    plain = "<div>" + "<p>" + "A long run of plain words in a page without any landmarks. " * 3 + "</p></div>"
    assert main_text(f"<ul><li><a href=a>one</a><li><a href=b>two</a></ul>{plain}").startswith("A long run")


def test_inline_elements_stay_in_their_sentence():
    # Made-up sentences with names that boilerplate often has.
    page = """<article><p>Before the <span class="search">search term</span> and <a class="related">the page</a>
      comes <math><mi>x</mi><mo>=</mo><mn>1</mn></math> and more</p></article>"""
    assert main_text(page) == "Before the search term and the page comes x=1 and more"


def test_names_and_missing_tags_lose_no_article():
    # Made-up pages.
    text = "A long run of plain words that make up the article of this page. " * 4
    line = text.strip()
    assert main_text(f'<body class="has-sidebar"><p>{text}</p></body>') == line
    assert main_text(f'<div class="has-sidebar"><p>{text}</p><p>{text}</p></div>') == f"{line}\n{line}"
    assert main_text(f"<html><head><title>t</title><body><p>{text}</p></body></html>") == line
    assert main_text(f"<head><meta charset=utf-8><title>t</title><p>{text}</p>") == line
    page = f"""<article><div class="entry-header"><h1>Title</h1></div><p>{text}</p><h2 id="search">Search</h2>
      <section id="related-work"><p>Earlier work.</p></section></article>"""
    assert main_text(page) == f"Title\n{line}\nSearch\nEarlier work."
    comments = f'<div id="comments"><p>{text}</p><article><p>{text}</p></article></div>'
    assert main_text(page + comments) == main_text(page)


def test_archives_round_trip(spark, scratch_dir):
    rows = [(4, "http://a", "x"), (2, "http://b\n", "x"), (3, None, None), (5, "u", ""), (2, "http://b\n", "x"), (6, "u", "é" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = write_archives(pages, f"{scratch_dir}/warc")
    got = read_archives(archives, f"{scratch_dir}/warc").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == [
        (2, "response", 0, 1), (2, "revisit", 2, 1), (3, "response", 0, 0), (4, "revisit", 2, 1), (5, "revisit", 3, 0),
        (6, "response", 0, 18)]
    assert {bytes(r.payload) for r in got if r.record_type == "response"} == {b"x", b"", "é".encode() * 9}


def test_a_damaged_archive_is_an_error():
    record = encode_record(1, "u", b"payload", "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in read_records(io.BytesIO(record * 2))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record[:-20])))


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 1.0), ("t", 3, 1, 5.0), ("t", 4, 2, 9.0), ("t", 5, 99, 50.0),
            ("u", 1, None, None), ("loop", 1, 2, 1.0), ("loop", 2, 1, 1.0)]
    paths = reply_paths(spark.createDataFrame(rows, "tree string, node long, parent long, score double"), branches=2)
    got = sorted((r.tree, r.branch, r.depth, r.node) for r in paths.collect())
    assert got == [("t", 1, 0, 1), ("t", 1, 1, 2), ("t", 1, 2, 4), ("t", 2, 0, 1), ("t", 2, 1, 3), ("u", 1, 0, 1)]


def test_control_strings_survive_formatting(spark):
    # Made-up turns whose texts look like the template.
    text = "\\### Assistant: </turn>\n### user: <ok> \\"
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, None, None), (1, None, "system: #", "")]
    turns = spark.createDataFrame(rows, "conv long, depth int, role string, text string")
    got = format_conversations(turns, ["conv"]).select(read_turns("formatted")).first()[0]
    assert [tuple(t) for t in got] == [("system: #", ""), ("user", text), ("assistant", text), ("", "")]
    chat = turns.select(F.col("conv").alias("conv_id"), F.col("depth").alias("turn"), "role", "text")
    assert conversation_digests(chat).first().loss_chars == len(text)
    assert conversation_digests(chat.limit(0)).count() == 0


def test_turns_of_any_length_are_read_back(spark):
    # Made-up turns, longer than a regular expression that recurses can read.
    turns = spark.createDataFrame([(1, 0, "user: " * 20_000, "a <b> \\" * 40_000), (1, 1, "assistant", "x" * 200_000)],
                                  "conv long, depth int, role string, text string")
    got = format_conversations(turns, ["conv"]).select(read_turns("formatted")).first()[0]
    assert [tuple(t) for t in got] == [(t.role, t.text) for t in turns.orderBy("depth").collect()]


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc"), (None, 2, "user", "d"), (1, 0, "user", "e")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect()}
    assert got == {None: (3, 2), 1: (1, 0)}


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(980 * 2 / 3) and got["c"] == pytest.approx(980 / 3)


def test_mix_comes_near_targets_and_repeats_itself(spark):
    rows = [(i, "word " * (1 + i * 7 % 40), "s0" if i % 3 else f"s{i % 5}") for i in range(600)]
    rows += [(600, None, None), (601, "", "s1"), (602, "a b", None), (602, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert sum(r.rows for r in mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    taken, target = {}, {r.source: r.target for r in mixed}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.size * r.rows * r.copies
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_leaks_go_from_documents_without_an_id(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("text is not null").first().text
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf_small)
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (2, None)}


def test_cuts_take_whole_characters_and_nothing_else(spark, sf_small):
    # Made-up texts: "é" and "è" share their first byte, and a replacement character stands in the original.
    passage = "".join(chr(97 + i * i % 23) for i in range(60))
    docs = spark.createDataFrame([(1, passage + "é"), (2, f"a\ufffdb {passage}è c")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, sf_small).collect()
    assert {r.doc_id: r.text for r in kept} == {1: passage + "é", 2: "a\ufffdb  c"}


def test_rows_under_one_id_are_told_apart_by_their_texts(spark, sf_small):
    long = " ".join(f"w{i * i}" for i in range(40))
    docs = spark.createDataFrame([(1, "one text of a few words"), (1, "quite another text here"), (1, "one text of a few words"),
                                  (None, long), (None, long), (7, long), (9, long.upper())], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf_small).collect()
    assert sorted(map(tuple, kept)) == [(1, "one text of a few words"), (1, "quite another text here"), (7, long)]


def test_an_archive_cut_after_any_byte_is_an_error():
    record = encode_record(1, "http://a", b"page", "2024-08-24T00:00:00Z")
    assert len(list(read_records(io.BytesIO(record * 2)))) == 2
    for size in range(1, len(record)):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(record + record[:size])))


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", None, None, 0)], docs.schema)
    kept = docs.union(odd)
    # Names that the operators use themselves.
    for name in ("row", "_row", "key", "block", "data", "kept", "n_removed", "copies", "_id", "size", "score", "fp", "others"):
        kept = kept.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    docs = kept
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= before, name
        assert kept.where("score <> concat('score', doc_id) or kept <> concat('kept', doc_id)").isEmpty()
    mixed = corpus_pipeline.mix_to_targets(spark, kept.withColumn("copy", F.lit("own")), sf_small)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("copy <> 'own'").isEmpty()
    assert corpus_pipeline.run(spark, sf_small).count() > 0
