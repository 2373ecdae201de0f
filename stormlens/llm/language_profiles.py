"""Language identification with rank-order n-gram profiles.

A language is described by its most frequent letter n-grams (one to three letters, word
edges included) in order of frequency.  A document is described the same way, and gets
the language whose profile is nearest by out-of-place distance: the sum, over the
document's n-grams, of how far each is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"

_EDGE = 1                  # marks a word's edge; no letter has this code point
_BLOCK = 1 << 18           # characters counted at a time, so long texts need little memory


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or the edge mark if it is no letter."""
    table = np.full(0x110000, _EDGE, np.uint64)
    for cp in range(0x110000):
        c = chr(cp)
        if c.isalpha():
            low = c.lower()
            table[cp] = ord(low) if len(low) == 1 else cp
    return table


def _blocks(texts: Iterable[str]) -> Iterator[str]:
    """Texts one after another, in strings of about ``_BLOCK`` characters."""
    some, size = [], 0
    for text in texts:
        for start in range(0, len(text), _BLOCK):
            some.append(text[start:start + _BLOCK])
            size += len(some[-1])
            if size >= _BLOCK:
                yield "".join(some)
                some, size = [], 0
        some.append("\n")
    yield "".join(some)


def gram_counts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts as sorted codes, and how often each occurs."""
    codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edges = np.full(2, _EDGE, np.uint64)
    seen = edges[:1]                         # the last characters before a block
    for block in chain(_blocks(texts), [None]):
        if block is None:
            chars = np.concatenate([seen, edges])
        else:
            letters = _letter_table()[np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")]
            chars = np.concatenate([seen, letters])
            keep = np.ones(len(chars), bool)
            keep[1:] = (chars[1:] != _EDGE) | (chars[:-1] != _EDGE)
            chars = chars[keep]
            seen = chars[-2:]
        a, b, c = chars[:-2], chars[1:-1], chars[2:]
        inner = b != _EDGE
        found, n = np.unique(np.concatenate([
            b[inner], (a << np.uint64(21) | b)[(a != _EDGE) | inner],
            (a << np.uint64(42) | b << np.uint64(21) | c)[inner]]), return_counts=True)
        if len(codes):
            both, where = np.unique(np.concatenate([codes, found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(both)).astype(np.int64)
            codes = both
        else:
            codes, counts = found, n
    return codes, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang in sorted(set(langs)):
            codes, counts = gram_counts(t.as_py() for t, own in zip(batch["text"], langs, strict=True) if own == lang)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(codes), pa.string()),
                "gram": pa.array(codes.astype(np.int64)), "n": pa.array(counts.astype(np.int64))})


def fit_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profile of each language in ``labelled`` (``text``, ``lang``): n-gram codes by rank.

    Every row with a text and a language counts.  Equally frequent n-grams are ranked by
    code.  The result has at most ``profile_size`` entries a language, so it is small
    whatever the number of rows.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = (rows.mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= profile_size)
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


class ProfileClassifier:
    """Assigns texts to the nearest of some profiles."""

    def __init__(self, profiles: dict[str, list[int]], profile_size: int = PROFILE_SIZE):
        self.size = profile_size
        self.langs = sorted(profiles)
        self.codes = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        # One row a language, one column an n-gram of any profile, and a last column for
        # all others; n-grams that a profile lacks are out of place by the whole size.
        self.ranks = np.full((len(self.langs), len(self.codes) + 1), -1, np.int64)
        for i, lang in enumerate(self.langs):
            at = np.searchsorted(self.codes, np.array(profiles[lang], np.uint64))
            self.ranks[i, at] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and 1 minus the share of the largest possible distance."""
        codes, counts = gram_counts([text or ""])
        codes, counts = codes[codes != _EDGE], counts[codes != _EDGE]
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        own = codes[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.codes, own)
        at[(at == len(self.codes)) | (self.codes[np.minimum(at, len(self.codes) - 1)] != own)] = len(self.codes)
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.langs[best], float(1 - apart[best] / (self.size * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]],
                      profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs`` (``text``).

    A null text, one without letters, or an empty set of profiles gives ``und`` and 0.
    The whole text counts.  Of equally near languages the first by name is taken.  Columns
    of these two names are replaced; all others pass through.
    """
    @F.arrow_udf("struct<lang string, score double>")
    def nearest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = ProfileClassifier(profiles, profile_size)
        for batch in texts:
            found = [classifier.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*others, nearest("text").alias("_nearest"))
            .select(*others, F.col("_nearest.lang").alias("lang_pred"),
                    F.col("_nearest.score").alias("score")))


def held_out_fold() -> F.Column:
    """True for the third of the documents that no profile learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # A null id has no fold; its row is predicted, and learned from like other rows.
    fold = F.coalesce(held_out_fold(), F.lit(False))
    profiles = fit_profiles(docs.where(~fold))
    texts = docs.select("doc_id", fold.alias("held_out"), "text")
    return identify_language(texts, profiles).drop("text")
