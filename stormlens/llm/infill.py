"""Turns documents into fill-in-the-middle training examples.

A part of the documents is cut at two places between tokens and put together anew, the middle
last, so that a model learns to write what fits between a beginning and an end.  Markers name
the sections; texts that hold a marker of their own stay as they are.

Texts travel as pieces of a few thousand tokens.  Each piece knows its document and its place in
the output; one shuffle by document and a sort by place let a task stream the output, however
long, and a second sort in the same task brings the pieces back into the order of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PIECE_TOKENS = 4096
BATCH_BYTES = 4 << 20        # pieces sent on at a time
ROW_BYTES = 100              # of a row besides its piece

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}                       # of the sections in the text

_DOCUMENT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class InfillRules:
    """How many documents are cut, and in which order their sections go."""

    seed: int = 42
    cut_percent: int = 50        # documents cut at all
    suffix_first_percent: int = 80       # of these, documents whose suffix comes first


def token_ends(data: bytes) -> np.ndarray:
    """Where each token of a text ends: a word with the white space before it, or the last white space."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1 if len(data) else np.zeros(0, np.int64)
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def cut_sections(doc_id: int | None, data: bytes, n: int,
                 rules: InfillRules) -> tuple[str, list[tuple[bytes, int, int]]]:
    """Form and sections of the output of a text of ``n`` tokens: marker, first token and end."""
    digest = hashlib.sha256(f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not data or h3 % 100 >= rules.cut_percent or any(m in data for m in _ORDER):
        return "plain", [(b"", 0, n)]
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, a), (MIDDLE, a, b), (SUFFIX, b, n)
    if h4 % 100 < rules.suffix_first_percent:
        return "spm", [suffix, prefix, middle]
    return "psm", [prefix, suffix, middle]


def _chars(data: bytes) -> int:
    return len(data.decode("utf-8", "surrogatepass"))


def _batches(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; the last column, if binary, has most of the bytes."""
    names, kinds = zip(*(c.split() for c in columns.split(", ")), strict=True)
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    some, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, arrow[k]) for c, k in zip(zip(*some, strict=True), kinds, strict=True)], names)

    for row in rows:
        some.append(row)
        size += ROW_BYTES + len(row[-1])
        if size > BATCH_BYTES:
            yield batch()
            some, size = [], 0
    if some:
        yield batch()


def _rows(batches: Iterable[pa.RecordBatch], columns: int) -> Iterator[tuple[tuple, tuple]]:
    """The first ``columns`` values of each row, and the others; long values one at a time."""
    for batch in batches:
        short = zip(*(c.to_pylist() for c in batch.columns[:columns]), strict=True)
        yield from zip(short, zip(*batch.columns[columns:], strict=True), strict=True)


def example_pieces(docs: DataFrame, rules: InfillRules = InfillRules()) -> DataFrame:
    """The output of every document in pieces of whole tokens, numbered by ``place``.

    ``docs`` has ``doc_id`` and ``text``.  ``row`` tells documents apart, also if ids repeat or
    are null.  ``n`` is the number of tokens, ``form`` is ``plain``, ``psm`` or ``spm`` (by the order
    of prefix, suffix and middle), and the lengths count characters (null if plain).  A null text
    is an empty one, which has one empty piece.  Further columns are ignored.
    """
    columns = f"{_DOCUMENT}, place long, piece binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (row, doc_id), (text,) in _rows(batches, 2):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            ends = np.append(0, token_ends(data)).tolist()
            form, sections = cut_sections(doc_id, data, len(ends) - 1, rules)
            span = {marker: data[ends[a]:ends[b]] for marker, a, b in sections}
            lengths = [None if form == "plain" else _chars(span[m]) for m in (PREFIX, MIDDLE)]
            place = 0
            for marker, a, b in sections:
                for start in range(a, max(b, a + 1), PIECE_TOKENS):
                    end = min(start + PIECE_TOKENS, b)
                    piece = (marker if start == a else b"") + data[ends[start]:ends[end]]
                    yield row, doc_id, len(ends) - 1, form, *lengths, place, piece
                    place += 1

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(lambda batches: _batches(cut(batches), columns), columns)


def examples(docs: DataFrame, rules: InfillRules = InfillRules()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, lengths and whole ``output`` text of every document."""
    pieces = F.sort_array(F.collect_list(F.struct("place", F.col("piece").cast("string").alias("piece"))))
    return (example_pieces(docs, rules).groupBy(*[c.split()[0] for c in _DOCUMENT.split(", ")])
            .agg(F.array_join(pieces["piece"], "").alias("output")).drop("row"))


class SectionReader:
    """Finds the sections of an output while it is read piece by piece."""

    def __init__(self, form: str):
        self.left = [] if form == "plain" else [PREFIX, SUFFIX, MIDDLE] if form == "psm" else [SUFFIX, PREFIX, MIDDLE]
        self.section, self.kept = 0, b""

    def read(self, piece: bytes) -> Iterator[tuple[int, bytes]]:
        """The place of the section in the text, and the next bytes of it."""
        data = self.kept + piece
        while self.left and (at := data.find(self.left[0])) >= 0:
            yield self.section, data[:at]
            self.section, data = _ORDER[self.left[0]], data[at + len(self.left[0]):]
            self.left.pop(0)
        # The next marker may have begun.
        hold = min(len(data), len(PREFIX) - 1) if self.left else 0
        self.kept = data[len(data) - hold:]
        yield self.section, data[:len(data) - hold]


def _read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The digest of each output, and its bytes by section and place in the text.

    Only the output and its form tell to which section a byte belongs.
    """
    for document, rows in groupby(_rows(batches, 6), key=itemgetter(0)):
        digest, reader = hashlib.sha256(), SectionReader(document[3])
        at = 0
        for _, (_, piece) in rows:
            digest.update(piece.as_py())
            for section, text in reader.read(piece.as_py()):
                yield *document, None, section, at, text
                at += 1
        yield *document, digest.hexdigest(), reader.section, at, reader.kept


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The digests of each output and of the text rebuilt from it."""
    for document, rows in groupby(_rows(batches, 7), key=lambda row: row[0][:6]):
        output, digest = None, hashlib.sha256()
        for (*_, sha), (_, _, text) in rows:
            output = output or sha
            digest.update(text.as_py())
        yield *document[1:], output, digest.hexdigest()


def example_digests(docs: DataFrame, rules: InfillRules = InfillRules()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, lengths, and SHA-256 of every output and of the text rebuilt from it."""
    outputs = example_pieces(docs, rules).repartition("row").sortWithinPartitions("row", "place")
    columns = f"{_DOCUMENT}, output_sha256 string, section long, at long, text binary"
    texts = outputs.mapInArrow(lambda batches: _batches(_read_outputs(batches), columns), columns)
    digests = f"{_DOCUMENT}, output_sha256 string, restored_sha256 string".removeprefix("row long, ")
    # The pieces of a document stay in their task, so the second sort needs no shuffle.
    return texts.sortWithinPartitions("row", "section", "at").mapInArrow(
        lambda batches: _batches(_read_texts(batches), digests), digests)


def document_examples(spark, data_dir: str) -> DataFrame:
    """Form, lengths and digests of the training example of every document."""
    return example_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
