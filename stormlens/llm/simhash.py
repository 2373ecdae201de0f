"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles.
Two documents are linked if their fingerprints differ in at most ``radius`` bits.  To find
all such pairs, every fingerprint is put into ``2**(radius+1) - 1`` tables under different
bit masks.  The masks are built so that for any set of ``radius`` bits some mask leaves out
all of them: a pair within the radius always meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.llm.components import connected_components
from stormlens.llm.tables import written

SHINGLE_WORDS = 4
RADIUS = 4
BLOCK_ROWS = 4096            # fingerprints of one bucket compared in one piece
SLOT_ROWS = 200_000          # rows of many buckets handed to a task at once
_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(tokens) - words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans[i:i + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks of which, for any ``radius`` bits, at least one has none of them.

    Each bit gets a non-zero vector of ``radius + 1`` bits; the mask of vector v has the
    bits whose vector has an odd inner product with v.  Any ``radius`` vectors are
    orthogonal to some v other than zero, and the mask of that v has none of their bits.
    """
    size = 1 << (radius + 1)
    vector = [1 + i % (size - 1) for i in range(64)]
    return [sum(1 << i for i in range(64) if (vector[i] & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``fp``, the fingerprint of ``text`` as a signed 64-bit number."""
    @F.arrow_udf("long")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_signed(fingerprint(t, words)) for t in batch.to_pylist()], pa.int64())

    return docs.withColumn("fp", compute("text"))


def spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all fingerprints that such links can connect.

    Searches breadth first and compares each one only with those not yet reached, so a
    tight group of n gives n - 1 links instead of all its pairs.
    """
    links, rest = [], fps.view(np.uint64)      # bits of signed numbers can't be counted
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= radius
            if near.any():
                found = rest[near]
                links += [(_signed(int(one)), _signed(int(x))) for x in found]
                queue.extend(found)
                rest = rest[~near]
    return links


def fingerprint_links(fps: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints (``fp``) at most ``radius`` apart.

    Follows every chain of such pairs, though not every pair is returned.  A bucket with more
    than ``block_rows`` fingerprints is cut into blocks, and every two blocks are compared
    in a task of their own.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    entries = fps.select("fp", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "table", F.expr("fp & mask").alias("key"))
    large = (entries.groupBy("table", "key").agg(F.count("*").alias("n"))
             .where(F.col("n") > block_rows)
             .select("table", "key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.col("own"), F.col("other")
    slots = 1 + fps.count() * len(covering_masks(radius)) // SLOT_ROWS
    dealt = (entries.join(large, ["table", "key"], "left")
             .select("fp", "table", "key", F.pmod(F.xxhash64("fp"), blocks).cast("int").alias("own"),
                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("fp", F.xxhash64("table", "key", F.least(own, other), F.greatest(own, other)).alias("bucket"))
             .withColumn("slot", F.pmod("bucket", F.lit(slots))))

    def link(table: pa.Table) -> pa.Table:
        bucket, fp = table["bucket"].to_numpy(), table["fp"].to_numpy()
        order = np.argsort(bucket, kind="stable")
        bucket, fp = bucket[order], fp[order]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(starts[1:], len(bucket))
        full = ends - starts > 1
        links = {x for a, b in zip(starts[full].tolist(), ends[full].tolist(), strict=True)
                 for x in spanning_links(fp[a:b], radius)}
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("slot").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``component`` and ``component_id`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  ``component`` is the same for all rows that links connect, and
    ``component_id`` the smallest document id among them.  Rows without words have fingerprint
    0 and are linked like others.  Null ids never name a component, unless it has no other.
    ``text_hash`` tells rows apart whose ids repeat or are null.
    """
    own = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = written(with_fingerprints(own, words).select("doc_id", "text_hash", "fp"))
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius))
    grouped = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(grouped.select("fp", "component").join(names, "component"), "fp")
            .select("doc_id", "text_hash", "fp", "component", "component_id"))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
