"""A copy of the posts for researchers that does not tell who wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.operators.deliveries import latest_delivery

LINK = r"(?i)https?://[^\p{IsWhite_Space}]*+"
_HANDLE = r"[\p{L}\p{N}._-]"
# What is replaced, in order: links, handles and mail addresses, phone numbers.
REPLACED: tuple[tuple[str, str], ...] = (
    (LINK, "URL"),
    (rf"(?:(?<!{_HANDLE}){_HANDLE}++)?@{_HANDLE}++", "@user"),
    (r"[0-9](?:[ .-]?[0-9]){6,}+", "PHONE"),
)


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a value's text in hex: equal for equal values, and not to be guessed without the secret."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret must have at most 64 bytes")
    pad = lambda byte: F.lit(bytes(k ^ byte for k in key.ljust(64, b"\0")))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def release_posts_for_research(labelled: DataFrame, secret: str, min_authors: int = 5) -> DataFrame:
    """``author_key``, ``text``, ``place``, hour and label of each post, in no order that tells its id.

    Links, handles and phone numbers in texts give way to ``URL``, ``@user`` and ``PHONE``.  Places
    of fewer than ``min_authors`` different authors become empty, as they might give one away.
    Of repeated deliveries the latest counts.  Null authors and texts stay null.
    """
    if not secret:
        raise ValueError("a secret is needed")
    posts = latest_delivery(labelled.select(
        "id", "received_at", F.col("user.id").alias("author"), "text_full", "hour_ts", "place_norm", "label"))
    common = (posts.where("place_norm <> ''").groupBy("place_norm").agg(F.countDistinct("author").alias("authors"))
              .where(F.col("authors") >= min_authors).select("place_norm", F.col("place_norm").alias("place")))
    text = F.col("text_full")
    for pattern, replacement in REPLACED:
        text = F.regexp_replace(text, pattern, replacement)
    return posts.join(common, "place_norm", "left").select(
        keyed_hash(F.col("author"), secret).alias("author_key"), text.alias("text"), "hour_ts",
        F.coalesce("place", F.lit("")).alias("place"), "label").sortWithinPartitions("author_key", "text")
