"""Finds benchmark items in documents, with up to a share of their characters changed.

If an item with k errors stands in a text, and the item is cut into k + 1 pieces, at least
one piece stands there without an error.  All pieces are searched for at once; around each
hit, Myers' bit-parallel algorithm gives the edit distance between the item and the text.
Items too short for an error must stand in the text as they are, and not within longer words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05           # edits allowed for each character of an item
BLOCK_CHARS = 4_000_000      # characters of items that tasks search for at once

_GAPS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
# A word may begin or end beside a space and anywhere in scripts that have none.
_BORDER = regex.compile(r"[ \p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")


def normalize(text: str | None) -> str:
    """Lower-case letters and digits, with one space for everything between them."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def edit_distance_within(item: str, text: str, most: int) -> int | None:
    """Smallest edit distance of ``item`` to any substring of ``text``; None if over ``most``."""
    size, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = every, 0, size, size
    for c in text:
        same = masks.get(c, 0)
        vertical = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up, down = minus | (every & ~(across | plus)), plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1, down << 1     # a match may begin anywhere in the text
        plus = (down | ~(vertical | up)) & every
        minus = up & vertical & every
    return best if best <= most else None


def _at_border(text: str, at: int) -> bool:
    """Whether a word may begin or end before position ``at``."""
    return at in (0, len(text)) or _BORDER.search(text, at - 1, at + 1) is not None


class ItemSearch:
    """Searches texts for many items at once."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.items = []
        self.pieces = ahocorasick.Automaton()
        for item_id, text in items:
            text = normalize(text)
            if not text:
                continue
            errors = int(len(text) * error_share)
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                self._add(text[a:b], (len(self.items), b - 1))
            self.items.append((item_id, text, errors))
        self.pieces.make_automaton()

    def _add(self, piece: str, place: tuple[int, int]) -> None:
        places = self.pieces.get(piece, None)
        if places is None:
            self.pieces.add_word(piece, [place])
        else:
            places.append(place)

    def find(self, text: str | None) -> dict[int, int]:
        """Distance by item id, for the items that the text holds."""
        found: dict[int, int] = {}
        if not self.items:
            return found
        text = normalize(text)
        begins: dict[int, set[int]] = {}
        for end, places in self.pieces.iter(text):
            for i, offset in places:
                begins.setdefault(i, set()).add(end - offset)
        for i, starts in begins.items():
            item_id, item, errors = self.items[i]
            if not errors:
                if any(_at_border(text, a) and _at_border(text, a + len(item)) for a in starts):
                    found[item_id] = 0
                continue
            reached = None
            for start in sorted(starts):
                if reached is not None and start <= reached:
                    continue              # the last window has this alignment, too
                reached = start + errors
                window = text[max(0, start - errors):reached + len(item) + errors]
                distance = 0 if item in window else edit_distance_within(item, window, errors)
                if distance is not None:
                    found[item_id] = min(distance, found.get(item_id, distance))
                    if not distance:
                        break
        return found


def leak_columns(benchmark: DataFrame, error_share: float = ERROR_SHARE,
                 block_chars: int = BLOCK_CHARS) -> list[Column]:
    """For each block of items, the array of those that a row's ``text`` holds."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    context = benchmark.sparkSession.sparkContext

    def search(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = context.broadcast([tuple(r) for r in rows])

        @F.arrow_udf("array<struct<item_id: long, distance: int>>")
        def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = ItemSearch(shared.value, error_share)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
            for batch in texts:
                yield pa.array([[{"item_id": i, "distance": n} for i, n in finder.find(t).items()]
                                for t in batch.to_pylist()], kind)

        return leaks("text")

    return [search(b) for b in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for each benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Letter
    case, punctuation and white space make no difference.  ``distance`` is the smallest number
    of edits, at most ``error_share`` of the item's characters.  Null texts hold nothing;
    items too short for an edit count only as whole words.  The items are sent to all tasks in blocks of about ``block_chars`` characters; all documents are read for each block.
    """
    found = [docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.item_id", "leak.distance")
             for leaks in leak_columns(benchmark, error_share, block_chars)]
    return reduce(DataFrame.union, found)


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
