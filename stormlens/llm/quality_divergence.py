"""Keeps documents whose characters and common words are spread like those of a language.

References are histograms of character classes and of the most common words, one of each a
language.  A document passes if the Jensen-Shannon distance to the nearest reference is small,
which is asked only of texts long enough for the histogram to mean something.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_WORDS = 50
REPEATED_PERCENT = 50        # of the words may stand in repeated three-word windows
COMMON_WORDS = 50
LEAST_CHARS_CLASSES, MOST_CLASSES = 200, 0.25
LEAST_WORDS_COMMON, MOST_COMMON = 100, 0.45
SYMBOLS = "#*$%&|<>"

CLASSES = ("lower-case letters", "upper-case letters", "letters beyond ASCII", "digits", "white space",
           "punctuation", "everything else")


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    """Number of the class of each code point."""
    table = np.full(0x110000, 6, np.uint8)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))
        if kind[0] in "LM":
            table[cp] = 2 if cp > 127 else 1 if kind == "Lu" else 0
        elif kind[0] == "N":
            table[cp] = 3
        elif kind[0] == "Z" or 9 <= cp <= 13:
            table[cp] = 4
        elif chr(cp) in ".,;:!?'\"()-" or cp > 127 and kind[0] == "P":
            table[cp] = 5
    return table


def class_histogram(text: str) -> np.ndarray:
    """Characters of a text by class."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.bincount(_class_table()[chars], minlength=len(CLASSES))


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def repeated_words(words: list[bytes]) -> int:
    """Words within three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i:i + len(twice)] |= twice
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    r"""Lines, split at \n, that have a word and equal an earlier line."""
    lines = [x for x in text.encode("utf-8", "surrogatepass").split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of a histogram to each row of others."""
    p, q = a / a.sum(), b / b.sum(axis=-1, keepdims=True)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(0, spread.sum(axis=-1) / 2))


def _count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update(text.lower().split())
            classes[lang] = classes.get(lang, 0) + class_histogram(text)
        rows = []
        for lang, counts in words.items():
            rows += [(lang, None, w, n) for w, n in counts.items()]
            rows += [(lang, i, None, int(n)) for i, n in enumerate(classes[lang])] + [(lang, None, None, counts.total())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 4,
                                            (pa.string(), pa.int32(), pa.string(), pa.int64()), strict=True)],
            ["lang", "class", "word", "n"])


def fit_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> list[dict]:
    """For each ``lang``: ``classes``, its ``words``, and ``counts`` of these and of all others.

    Every row with a text and a language counts.
    """
    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count_batch, "lang string, class int, word string, n long")
              .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word"))
    # A plain limit on the rank lets Spark drop rare words before it brings a language together.
    top = counts.withColumn("rank", rank).where(F.col("rank") <= max(common_words, len(CLASSES) + 1))
    top = top.where((F.col("rank") <= common_words) | F.col("word").isNull())
    found: dict[str, dict] = {}
    for r in sorted(top.collect(), key=lambda r: (r.lang, r["rank"])):
        ref = found.setdefault(r.lang, {"lang": r.lang, "classes": [0] * len(CLASSES), "words": [], "counts": []})
        if r.word is not None:
            ref["words"].append(r.word)
            ref["counts"].append(r.n)
        elif r["class"] is not None:
            ref["classes"][r["class"]] = r.n
        else:
            ref["total"] = r.n
    for ref in found.values():
        ref["counts"].append(max(0, ref["total"] - sum(ref["counts"])))
    return [r for _, r in sorted(found.items()) if r["total"]]


class DivergenceRules:
    """Distances of texts to the nearest language reference."""

    def __init__(self, references: list[dict]):
        self.classes = np.array([r["classes"] for r in references], float).reshape(-1, len(CLASSES))
        self.words = [({w: i for i, w in enumerate(r["words"])}, np.array(r["counts"], float)) for r in references]

    def distances(self, text: str) -> tuple[float | None, float | None]:
        """By character classes and by common words; None if the text is too short to say."""
        by_class = by_word = None
        if len(self.classes) and len(text) >= LEAST_CHARS_CLASSES:
            by_class = float(distance(class_histogram(text), self.classes).min())
        tokens = text.lower().split()
        if self.words and len(tokens) >= LEAST_WORDS_COMMON:
            counts, by_word = Counter(tokens), 1.0
            for index, reference in self.words:
                own = np.array([counts.get(w, 0) for w in index] + [0.0])
                own[-1] = len(tokens) - own.sum()
                by_word = min(by_word, float(distance(own, reference)))
        return by_class, by_word


RESULT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
          "base_failed: boolean, class_distance: double, word_distance: double, kept: boolean>")


def judge(text: str | None, rules: DivergenceRules) -> dict:
    """Counts, distances and verdict for one text; null counts as empty."""
    text = text or ""
    words = words_of(text)
    repeats = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeats > REPEATED_PERCENT * len(words)
    by_class, by_word = rules.distances(text)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, " \t\n\v\f\r")),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeats, "base_failed": failed, "class_distance": by_class, "word_distance": by_word,
            "kept": not failed and (by_class or 0) <= MOST_CLASSES and (by_word or 0) <= MOST_COMMON}


def apply_quality_rules(docs: DataFrame, references: list[dict]) -> DataFrame:
    """Adds ``quality`` (counts, distances, ``kept``) to every row of ``docs`` (``text``)."""
    @F.arrow_udf(RESULT)
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = DivergenceRules(references)
        kind = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                          ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                          ("class_distance", pa.float64()), ("word_distance", pa.float64()), ("kept", pa.bool_())])
        for batch in texts:
            yield pa.array([judge(t, rules) for t in batch.to_pylist()], kind)

    return docs.withColumn("quality", quality("text"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(docs.select("doc_id", "text"), fit_references(docs)).select("doc_id", "quality.*")
