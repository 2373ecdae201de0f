"""Removes passages that already stand in an earlier document, by suffix arrays.

One suffix array of a large corpus would not fit a machine, so passages that may be equal are
first brought together.  Every string of 50 bytes has one short substring with the smallest
hash; equal strings have the same one.  Strings that follow each other and share it make up a
segment, and segments with the same substring, from all documents, form a group.  At the edges of a passage
that very many documents share, segments differ but have the same substring.  Such substrings
are found beforehand in a sample; their segments are taken apart into single strings of 50
bytes, each a group of its own, of which a block sends one copy.

1. Documents are packed into blocks, and each block reports the hashes of its segments.
2. Hashes that several documents have go back to the blocks, which send only the text of
   those segments, each distinct text once.
3. The suffix array of some groups gives their maximal repeats with all occurrences.
4. The repeats go back to the blocks, which cut them out of all but the first document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlens.llm.suffix_array import maximal_repeats

LEAST_BYTES = 50
BLOCK_BYTES = 4 << 20        # text of a block
GROUP_BYTES = 4 << 20        # text whose hashes and segments one task compares
ARRAY_BYTES = 1 << 19        # text of one suffix array
SPANS_AT_ONCE = 1 << 19      # cut out of a block
FREQUENT_TEXTS = 5000        # segments with the same substring are taken apart if about so many differ
SAMPLE_SHARE = 1 / 64        # of the documents, but at least a block, to find those substrings in
_GRAM = 19                   # bytes of the substring with the smallest hash
_LONGEST = 63                # strings of a segment
_NO_ID = np.iinfo(np.int64).max      # a null document id comes after all others

_ODD = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes; numpy lets them overflow."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    total, width, done = None, 1, 0
    power = lambda n: np.uint64(pow(_ODD, n, 1 << 64))
    some = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD))[data]
    n = len(data) - size + 1
    while True:                  # joins hashes of 1, 2, 4, ... bytes as the length's bits say
        if size & width:
            part = some[done:done + n]
            total = part if total is None else total * power(width) + part
            done += width
        if 2 * width > size:
            return _mixed(total)
        some = some[:-width] * power(width) + some[width:]
        width *= 2


def _smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` values in a row."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - span + width], values[span - width:]) if span > width else values


def _in_order(table: pa.Table) -> tuple[np.ndarray, list[bytes], list[int]]:
    """Ids, texts and row numbers of a block's documents, in the same order at each step."""
    rows = sorted((_NO_ID if i is None else i, data, row) for row, (i, data) in enumerate(
        zip(table["doc_id"].to_pylist(), table["data"].to_pylist(), strict=True)))
    ids, data, row = zip(*rows, strict=True) if rows else ((), (), ())
    return np.array(ids, np.int64), list(data), list(row)


class Block:
    """The documents of a block in a fixed order, and their segments.

    Segments with a ``frequent`` key are taken apart into single strings with their own keys.
    """

    def __init__(self, table: pa.Table, least: int, frequent: np.ndarray | None = None):
        self.ids, data, _ = _in_order(table)
        self.data = b"".join(data)
        self.ends = np.cumsum([len(t) for t in data])
        self.least = least
        windows = len(self.data) - least + 1
        self.start = self.size = self.doc = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if windows < 1:
            return
        key = _smallest_within(_hashes(np.frombuffer(self.data, np.uint8), _GRAM), least - _GRAM + 1)
        at = np.arange(windows)
        doc = np.repeat(np.arange(len(data)), [len(t) for t in data])[:windows]
        inside = at + least <= self.ends[doc]
        new = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1]))
        run = np.maximum.accumulate(np.where(new, at, 0))
        start = np.flatnonzero(new | ((at - run) % _LONGEST == 0))
        size = np.diff(np.append(start, windows))
        keep = inside[start]
        self.start, self.size = start[keep], size[keep]
        self.key = key[self.start]
        apart = np.isin(self.key, frequent) if frequent is not None else np.zeros(len(self.key), bool)
        if apart.any():
            pieces = np.where(apart, self.size, 1)
            of = np.repeat(np.arange(len(pieces)), pieces)
            self.start = self.start[of] + np.arange(len(of)) - (np.cumsum(pieces) - pieces)[of]
            self.size = np.where(apart, 1, self.size)[of]
            self.key = np.where(apart[of], self.string_hashes()[self.start], self.key[of])
        self.doc = doc[self.start]

    def string_hashes(self) -> np.ndarray:
        """A hash of the ``least`` bytes from each position on."""
        return _hashes(np.frombuffer(self.data, np.uint8), self.least)

    def texts(self, wanted: np.ndarray) -> dict[tuple[int, bytes], list[int]]:
        """Segments whose keys are wanted, by key and text."""
        found: dict[tuple[int, bytes], list[int]] = {}
        hits = np.flatnonzero(np.isin(self.key, wanted))
        ends = self.start[hits] + self.size[hits] + self.least - 1
        for i, key, a, b in zip(hits.tolist(), self.key[hits].tolist(), self.start[hits].tolist(), ends.tolist(),
                                strict=True):
            found.setdefault((key, self.data[a:b]), []).append(i)
        return found


def _pack(*columns: list | bytes) -> bytes:
    """Columns of many small rows in little space."""
    return zstandard.compress(pickle.dumps(columns), 1)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


def _frequent_keys(sample: DataFrame, least: int, most: float) -> np.ndarray:
    """Keys of which the segments in a sample of blocks have more than ``most`` different texts."""
    def report(table: pa.Table) -> pa.Table:
        block = Block(table, least)
        text = key = block.key
        if len(key):
            strings = block.string_hashes()              # the first and the last one stand for the text
            text = strings[block.start] ^ _mixed(strings[block.start + block.size - 1])
        return pa.table({"key": key.view(np.int64), "text": text.view(np.int64)})

    found = (sample.groupBy("block").applyInArrow(report, "key long, text long").distinct()
             .groupBy("key").count().where(F.col("count") > most).select("key").collect())
    return np.array([r.key for r in found], np.int64).view(np.uint64)


def _report_keys(blocks: DataFrame, groups: int, least: int, frequent: np.ndarray) -> DataFrame:
    """Keys of each block by group of keys, and whether several of its documents have them."""
    def report(table: pa.Table) -> pa.Table:
        block = Block(table, least, frequent)
        order = np.argsort(block.key, kind="stable")
        key, doc = block.key[order], block.ids[block.doc[order]]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first) if len(key) else first
        key = key[first]
        group = (key % np.uint64(groups)).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        group, key, several = group[by_group], key[by_group], several[by_group]
        cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(key) else [0]
        number = table["block"][0].as_py()
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        # 32 of the bits do: if two keys seem equal, their segments are compared in vain.
        return pa.table({
            "part": pa.array([int(group[a]) for a, _ in spans], pa.int64()),
            "block": pa.array([number] * len(spans), pa.int64()),
            "keys": pa.array([(key[a:b] >> np.uint64(32)).astype("<u4").tobytes() for a, b in spans], pa.binary()),
            "several": pa.array([np.packbits(several[a:b]).tobytes() for a, b in spans], pa.binary())})

    return blocks.groupBy("block").applyInArrow(report, "part long, block long, keys binary, several binary")


def _shared_keys(reports: DataFrame) -> DataFrame:
    """For each block those of its keys that several documents have."""
    def match(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool)
                   for s, k in zip(table["several"].to_pylist(), keys, strict=True)]
        found, where, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = counts > 1
        shared[where[np.concatenate(several)]] = True
        own = np.split(where, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({
            "block": table["block"], "part": table["part"],
            "keys": pa.array([found[w[shared[w]]].astype("<u4").tobytes() for w in own], pa.binary())})

    return reports.groupBy("part").applyInArrow(match, "block long, part long, keys binary")


def _full_keys(block: Block, table: pa.Table, groups: int) -> np.ndarray:
    """The block's own keys of which the table has the group and the upper half."""
    short = lambda part, upper: part.astype(np.uint64) << np.uint64(32) | upper
    listed = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
    parts = np.repeat(table["part"].to_numpy(), [len(k) for k in listed])
    listed = short(parts, np.concatenate([*listed, np.zeros(0, "<u4")]).astype(np.uint64))
    return np.unique(block.key[np.isin(short(block.key % np.uint64(groups), block.key >> np.uint64(32)), listed)])


def _shared_segments(blocks: DataFrame, shared: DataFrame, groups: int, least: int,
                     frequent: np.ndarray) -> DataFrame:
    """The distinct texts of the segments of each block that may be repeats."""
    def send(docs: pa.Table, keys: pa.Table) -> pa.Table:
        by_part: dict[int, list] = {}
        if docs.num_rows and keys.num_rows:
            block = Block(docs, least, frequent)
            wanted = _full_keys(block, keys, groups)
            starts, owners = block.start.tolist(), block.ids[block.doc].tolist()
            for (key, data), where in block.texts(wanted).items():
                by_part.setdefault(key % groups, []).append(
                    (key, data, owners[where[0]], owners[where[-1]], [starts[i] for i in where]))
        return pa.table({
            "part": pa.array(by_part, pa.int64()),
            "block": pa.array([docs["block"][0].as_py()] * len(by_part) if by_part else [], pa.int64()),
            "segments": pa.array([_pack(*zip(*rows, strict=True)) for rows in by_part.values()], pa.binary())})

    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send, "part long, block long, segments binary")


def _by_key(ordered: np.ndarray, key: np.ndarray, texts: list[bytes]) -> Iterator[np.ndarray]:
    """Texts in order of their keys, about ``ARRAY_BYTES`` at a time; those with one key stay together."""
    if not len(ordered):
        return
    ends = np.cumsum([len(texts[i]) for i in ordered.tolist()])
    new = np.flatnonzero(np.append(True, key[ordered[1:]] != key[ordered[:-1]]))
    part = (ends[new] - 1) // ARRAY_BYTES
    yield from np.split(ordered, new[1:][part[1:] != part[:-1]])


def _repeats(segments: DataFrame, least: int) -> DataFrame:
    """Where in each block there are strings that an earlier document has."""
    def find(table: pa.Table) -> pa.Table:
        sent = [_unpack(x) for x in table["segments"].to_pylist()]
        number: dict[tuple[int, bytes], int] = {}
        which = [[number.setdefault(x, len(number)) for x in zip(keys, data, strict=True)] for keys, data, *_ in sent]
        every = np.concatenate([np.array(w) for w in which])
        first, last = np.full(len(number), _NO_ID), np.full(len(number), np.iinfo(np.int64).min)
        np.minimum.at(first, every, np.concatenate([np.array(x[2], np.int64) for x in sent]))
        np.maximum.at(last, every, np.concatenate([np.array(x[3], np.int64) for x in sent]))
        keys, texts = np.array([k for k, _ in number], np.uint64), [t for _, t in number]
        whole = np.flatnonzero(last > first)                     # several documents have all of it
        sizes = np.array([len(texts[i]) for i in whole.tolist()], np.int64)
        found = [np.stack([whole, np.zeros_like(whole), sizes, first[whole]])]
        _, same, counts = np.unique(keys, return_inverse=True, return_counts=True)
        several = np.flatnonzero(counts[same] > 1)               # texts that share their key with another
        for some in _by_key(several[np.argsort(same[several], kind="stable")], same, texts):
            for length, text, offset in maximal_repeats([texts[i] for i in some], least):
                text = some[text]
                earliest = first[text].min()
                later = last[text] > earliest
                if later.any():
                    one = np.empty((4, np.count_nonzero(later)), np.int64)
                    one[0], one[1], one[2], one[3] = text[later], offset[later], length, earliest
                    found.append(one)
        text, *spans = np.concatenate(found, axis=1)
        order = np.argsort(text, kind="stable")
        spans = np.stack(spans, axis=1)[order].astype("<i8").tobytes()
        cuts = (np.searchsorted(text[order], np.arange(len(texts) + 1)) * 24).tolist()
        replies = []
        for own, (*_, starts) in zip(which, sent, strict=True):
            rows = [(at, spans[cuts[i]:cuts[i + 1]]) for i, at in zip(own, starts, strict=True) if cuts[i + 1] > cuts[i]]
            replies.append(_pack(*zip(*rows, strict=True)) if rows else None)
        return pa.table({"block": table["block"], "repeats": pa.array(replies, pa.binary())})

    return segments.groupBy("part").applyInArrow(find, "block long, repeats binary").where("repeats is not null")


def _whole_characters(gone: np.ndarray, data: list[bytes]) -> np.ndarray:
    """Marks all bytes of each UTF-8 character of which some are marked."""
    if not len(gone):
        return gone
    first = np.frombuffer(b"".join(data), np.uint8) & 0xC0 != 0x80
    ends = np.cumsum([0, *map(len, data)])
    first[ends[ends < len(first)]] = True                # no character spans two documents
    return np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]


def _cut(blocks: DataFrame, repeats: DataFrame, whole_characters: bool) -> DataFrame:
    """Every document, with all its other columns, without its repeats."""
    others = [f for f in blocks.schema if f.name not in ("data", "block")]
    schema = StructType([*others, *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, data, rows = _in_order(docs)
        ends = np.cumsum([len(t) for t in data])
        change = np.zeros(sum(map(len, data)) + 1, np.int32)
        for packed in repeats["repeats"].to_pylist():
            starts, spans = _unpack(packed)
            table = np.frombuffer(b"".join(spans), "<i8").reshape(-1, 3)
            sizes = np.array([len(x) // 24 for x in spans])
            first = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(starts)), [len(x) for x in starts])
            at = np.array([x for some in starts for x in some])
            doc = ids[np.searchsorted(ends, at, side="right")]
            # A line for each span of each place where its text stands, some places at a time.
            part = (np.cumsum(sizes[text]) - 1) // SPANS_AT_ONCE
            for some in np.split(np.arange(len(at)), np.flatnonzero(part[1:] != part[:-1]) + 1):
                lines = sizes[text[some]]
                place = np.repeat(some, lines)
                span = np.repeat(first[text[some]] - np.cumsum(lines) + lines, lines) + np.arange(len(place))
                later = table[span, 2] < doc[place]
                begin, span = (at[place] + table[span, 0])[later], span[later]
                np.add.at(change, begin, 1)
                np.subtract.at(change, begin + table[span, 1], 1)
        gone = np.cumsum(change)[:-1] > 0
        if whole_characters:
            gone = _whole_characters(gone, data)
        results = []
        for end, text in zip(ends.tolist(), data, strict=True):
            mask = gone[end - len(text):end]
            pieces = int(np.count_nonzero(mask & ~np.append(False, mask[:-1]))) if len(mask) else 0
            kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if pieces else text
            results.append((len(text), len(text) - len(kept), pieces, kept))
        table = docs.select([f.name for f in others]).take(pa.array(rows, pa.int64()))
        for i, (name, kind) in enumerate((("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                          ("n_spans", pa.int64()), ("kept", pa.binary()))):
            table = table.append_column(name, pa.array([r[i] for r in results], kind))
        return table

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, schema)


def remove_repeated_passages(docs: DataFrame, least: int = LEAST_BYTES, block_bytes: int = BLOCK_BYTES,
                             group_bytes: int = GROUP_BYTES, frequent_texts: int = FREQUENT_TEXTS,
                             whole_characters: bool = False) -> DataFrame:
    """Cuts out every byte within a string of ``least`` bytes that an earlier document has.

    ``docs`` has ``doc_id`` and ``text``; a document is earlier if its id is smaller.  In the
    result ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (stretches cut out) and ``kept`` (the
    remaining bytes) stand in place of ``text``; other columns pass through, unless they have
    one of these names or are called ``data`` or ``block``.  Null texts count as empty and null
    ids as largest.  Rows with equal ids don't take passages from each other.  ``least`` must
    be 20 or more.  With ``whole_characters``, characters of which only some bytes are repeated
    go as a whole, so that ``kept`` is still UTF-8.
    """
    if least <= _GRAM:
        raise ValueError(f"passages must have more than {_GRAM} bytes")
    data = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // group_bytes
    taken = {"text", "n_bytes", "n_removed", "n_spans", "kept", "data", "block"}
    # The same blocks take part in three steps; one shuffle of the texts serves them all.
    blocks = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in taken], data.alias("data"), F.pmod(
        F.xxhash64("doc_id"), F.lit(1 + total // block_bytes)).alias("block"))
    share = min(1.0, max(SAMPLE_SHARE, BLOCK_BYTES / max(total, 1)))
    sample = blocks.select("doc_id", "data", "block").sample(share, seed=0)
    frequent = _frequent_keys(sample, least, frequent_texts * share)
    shared = _shared_keys(_report_keys(blocks, groups, least, frequent))
    return _cut(blocks, _repeats(_shared_segments(blocks, shared, groups, least, frequent), least), whole_characters)


def document_repeats(spark, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
