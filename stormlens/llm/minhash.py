"""Near-duplicate documents by MinHash, for texts that share most of their word shingles.

1. Each text gets the minima of many universal hash functions over its shingles.  Texts with
   equal shingle sets become one node.
2. The minima are cut into bands.  Nodes with an equal band share a bucket, and each is paired
   with the bucket's smallest node.
3. Pairs whose signatures agree enough are compared on their full sets.
4. Links make components.  In buckets that still hold several components, full sets are compared
   across these, so that no link between nodes with an equal band is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.llm.components import connected_components
from stormlens.sources.steps import Steps

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
ROWS = 6                     # minima of a band
BANDS = 50                   # a pair at 0.8 shares no band with a probability of 2.5e-7
BLOCK_ROWS = 2048            # nodes of one bucket compared in one piece
SLOT_SHINGLES = 1 << 20      # shingles of the buckets handed to a task at once
_DEVIATIONS = 5              # by how far signatures may be off
_SHARES = 10_000             # similarities are compared as whole numbers of this share
_CHUNK = 512                 # shingles hashed at a time

_draw = np.random.default_rng(20240824)
_FACTORS = _draw.integers(0, 1 << 32, (ROWS * BANDS, 1), np.uint32) | np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, (ROWS * BANDS, 1), np.uint32)
_MIX = _draw.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers; numpy lets them overflow."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Fewer words than
    a shingle has are one shingle; a text without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    total = np.full(len(each) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        total = _mixed(total + each[i:len(each) - size + 1 + i])
    return np.unique(total)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(hashes), _CHUNK):
        np.minimum(least, (hashes[i:i + _CHUNK] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """A key for each band of a signature."""
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _MIX).sum(axis=1, dtype=np.uint64)
    return _mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed_rows(docs: DataFrame, words: int) -> DataFrame:
    """Each document's id, text hash, set size, and digest, signature and bands of the set."""
    @F.arrow_udf("struct<n: long, digest: binary, signature: binary, bands: array<long>>")
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary()),
                          ("bands", pa.list_(pa.int64()))])
        for batch in texts:
            rows = []
            for text in batch:
                hashes = shingle_hashes(text.as_py(), words)
                if len(hashes):
                    least = minima(hashes)
                    rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()),
                                 (least >> np.uint32(8)).astype(np.uint8).tobytes(), _bands(least)))
                else:
                    rows.append((0, None, None, None))
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kind)], fields=list(kind))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s")).select(
        "doc_id", "text_hash", "s.*")


def least_agreement(similarity: float) -> float:
    """Share of equal minima below which two sets are surely less similar than that."""
    return similarity - _DEVIATIONS * np.sqrt(similarity * (1 - similarity) / (ROWS * BANDS))


def _whole_share(similarity: float) -> int:
    return round(similarity * _SHARES)


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether two set sizes allow a similarity."""
    return F.least(a, b) >= F.lit(similarity) * F.greatest(a, b)


def _signatures_agree(similarity: float) -> Callable[[str, str], Column]:
    bound = least_agreement(similarity) * ROWS * BANDS

    @F.arrow_udf("boolean")
    def agree(left: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in left:
            table = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, ROWS * BANDS) for x in (a, b)]
            yield pa.array((table[0] == table[1]).sum(axis=1) >= bound)

    return agree


def _sets_alike(words: int, similarity: float) -> Callable[[str, str], Column]:
    """Compares two texts by all their shingles."""
    share = _whole_share(similarity)

    @F.arrow_udf("boolean")
    def alike(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = lru_cache(64)(lambda text: shingle_hashes(text, words))     # one text is in many pairs
        for left, right in pairs:
            found = []
            for a, b in zip(left, right, strict=True):
                a, b = hashes(a.as_py()), hashes(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(_SHARES * both >= share * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    return alike


class _Search:
    """The tables and settings of one run."""

    def __init__(self, docs: DataFrame, words: int, similarity: float):
        self.docs, self.words, self.similarity = docs, words, similarity
        self.steps = Steps(docs.sparkSession)
        written = self.steps.written
        self.rows = written(_signed_rows(docs, words))
        # Ids that Spark gives to rows are only sure once they are written.
        self.nodes = written(
            self.rows.where("digest is not null").groupBy("digest")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("shown"), F.min("doc_id").alias("first"),
                 F.first(F.struct("n", "signature", "bands")).alias("s"))
            .select("digest", "shown", "first", "s.*").withColumn("node", F.monotonically_increasing_id()))
        entries = self.nodes.select("node", "n", F.explode("bands").alias("key"))
        buckets = entries.groupBy("key").agg(
            F.count("*").alias("size"), F.min(F.struct("node", "n")).alias("centre"),
            F.bit_xor(F.xxhash64("node")).alias("content")).where("size > 1")
        # Bands that bring the same nodes together count once.
        self.buckets = written(buckets.groupBy("size", "centre", "content").agg(F.min("key").alias("key")))
        self.members = written(entries.join(self.buckets.select("key", "size", "centre"), "key"))

    def first_pairs(self) -> DataFrame:
        """Each node of a bucket with the smallest one there."""
        return self.members.where("node <> centre.node").where(_alike("n", "centre.n", self.similarity)).select(
            F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()

    def agreeing(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose signatures allow the similarity."""
        of = lambda name: self.nodes.select(F.col("node").alias(name), F.col("signature").alias(f"of_{name}"))
        agree = _signatures_agree(self.similarity)
        return pairs.join(of("b"), "b").join(of("a"), "a").where(agree("of_a", "of_b")).select("a", "b")

    def texts(self, wanted: DataFrame) -> DataFrame:
        """A text of each of some nodes."""
        shown = self.nodes.join(wanted.distinct(), "node").select("node", "shown.*")
        own = self.docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        same = own["doc_id"].eqNullSafe(shown["doc_id"]) & (own["text_hash"] == shown["text_hash"])
        return self.steps.written(own.join(shown, same).select("node", "text").dropDuplicates(["node"]))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those pairs that are similar enough by their full sets."""
        pairs = self.steps.written(pairs)
        texts = self.texts(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        of = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"of_{name}"))
        alike = _sets_alike(self.words, self.similarity)
        return self.steps.written(
            pairs.join(of("b"), "b").join(of("a"), "a").where(alike("of_a", "of_b")).select("a", "b"))

    def further_links(self, groups: DataFrame) -> DataFrame:
        """Links between components that share a bucket, by full sets.

        The nodes outside a bucket's largest component seek links to all others there.  Seekers
        and sought are cut into blocks, so that no task holds a large bucket; each text goes to
        a task once.
        """
        written = self.steps.written
        placed = self.members.join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn(
            "group", F.coalesce("group", "node"))
        counts = placed.groupBy("key", "group").agg(F.count("*").alias("nodes"))
        mixed = written(counts.groupBy("key").agg(
            F.max(F.struct("nodes", "group")).alias("largest"), F.sum("nodes").alias("nodes"))
            .where("nodes > largest.nodes")
            .select("key", F.col("largest.group").alias("largest"), F.ceil(F.col("nodes") / BLOCK_ROWS).alias("blocks"),
                    F.ceil((F.col("nodes") - F.col("largest.nodes")) / BLOCK_ROWS).alias("seeking_blocks")))
        placed = written(placed.select("node", "n", "group", "key").join(mixed, "key"))
        every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
        one = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
        seekers = placed.where("group <> largest").select(
            "*", F.lit(True).alias("seeks"), every("blocks").alias("i"), one("seeking_blocks").alias("j"))
        sought = placed.select(
            "*", F.lit(False).alias("seeks"), one("blocks").alias("i"), every("seeking_blocks").alias("j"))
        dealt = written(seekers.union(sought).select(
            "node", "n", "group", "seeks", F.xxhash64("key", "i", "j").alias("bucket")))
        slots = 1 + (dealt.agg(F.sum("n")).first()[0] or 0) // SLOT_SHINGLES
        dealt = dealt.withColumn("slot", F.pmod("bucket", F.lit(slots)))
        texts = dealt.select("slot", "node", "group").distinct().join(self.texts(placed.select("node")), "node")
        # Spark takes both sides for one table unless the columns are new.
        texts = texts.select(*[F.col(c).alias(c) for c in texts.columns])
        words, share = self.words, _whole_share(self.similarity)

        def link(entries: pa.Table, texts: pa.Table) -> pa.Table:
            sets = [shingle_hashes(t.as_py(), words) for t in texts["text"]]
            node, group = texts["node"].to_numpy(), texts["group"].to_numpy()
            sizes = np.array([len(s) for s in sets])
            shingle = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
            order = np.argsort(node)
            row = order[np.searchsorted(node[order], entries["node"].to_numpy())]
            bucket, seeks = entries["bucket"].to_numpy(), entries["seeks"].to_numpy()
            order = np.lexsort((seeks, bucket))                  # of each bucket first the sought, then the seekers
            bucket, seeks, row = bucket[order], seeks[order], row[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            own, found = np.zeros(int(sizes.sum()), bool), set()
            for a, b in zip(starts.tolist(), np.append(starts[1:], len(bucket)).tolist(), strict=True):
                middle = a + int(np.count_nonzero(~seeks[a:b]))
                if middle == a:
                    continue
                others = row[a:middle]
                theirs = np.concatenate([shingle[i] for i in others])
                begins = np.append(0, np.cumsum(sizes[others])[:-1])
                for i in row[middle:b].tolist():
                    own[shingle[i]] = True
                    both = np.add.reduceat(own[theirs], begins, dtype=np.int64)
                    own[shingle[i]] = False
                    near = _SHARES * both >= share * (sizes[others] + sizes[i] - both)
                    near = others[near & (group[others] != group[i])]
                    # One link to each component is enough.
                    for j in near[np.unique(group[near], return_index=True)[1]].tolist():
                        found.add((int(max(node[i], node[j])), int(min(node[i], node[j]))))
            return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                             "b": pa.array([b for _, b in found], pa.int64())})

        return written(dealt.groupBy("slot").cogroup(texts.groupBy("slot")).applyInArrow(link, "a long, b long"))

    def groups(self) -> DataFrame:
        """``node`` and ``component`` of all nodes with a link."""
        links = self.links(self.agreeing(self.first_pairs()))
        groups = connected_components(links, self.steps.written)
        further = self.further_links(groups)
        return groups if further.isEmpty() else connected_components(links.union(further), self.steps.written)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of distinct word shingles have ``similarity`` or
    more (size of the intersection by that of the union).  The component id is the smallest
    document id reachable over links, the row's own id included.  Null, empty and blank texts
    have no shingles and no links.  Rows are judged by their texts, also if ids repeat or are
    null; null ids never name a component, unless it has no other.  Further columns are ignored.
    """
    search = _Search(docs.select("doc_id", "text"), words, similarity)
    # Both sides of the join are written, so that Spark can split a component with very many nodes.
    written = search.steps.written
    grouped = written(search.nodes.select("node", "digest", "first").join(search.groups(), "node", "left")
                      .select("digest", "first", F.coalesce("component", "node").alias("component")))
    names = written(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    named = written(grouped.join(names, "component").select("digest", "component_id"))
    found = search.rows.select("doc_id", "n", "digest").join(named, "digest", "left")
    return search.steps.result(found.select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_copies(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by two-word shingles; the first of each is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=2).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
