"""Token counts of texts with a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic transducers do the work of the tokenizer without building its tokens:

* The splitter reads classes of characters and says where each piece (a word with its
  leading space, a number, punctuation, white space) begins.  It has a handful of states,
  so a stretch of text is a map from the state before it to the state after it.  Texts are
  cut into equal stretches, their maps are computed side by side and composed by a
  parallel prefix scan; then every stretch is read once more from its true first state.
* The counter reads the bytes of a piece.  Each transition carries the change in the number
  of tokens.  Its states are made when first reached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STATES = 200_000         # the counter starts afresh beyond this many states
MAX_PIECES = 400_000         # pieces whose counts are remembered
_STRETCH = 1024              # characters of a stretch
_GROUP = 1 << 21             # characters of short texts split together

# Symbols of the splitter: classes of characters that also tell what follows.
_LETTER, _NUMBER, _OTHER, _APOS1, _APOS2, _SPACE_RUN, _SPACE_LAST, _BLANK_LAST, _END = range(9)
# States: nothing open; an open run of letters, numbers, other characters or white space;
# a space that joins the next piece; one or two letters of a contraction to come.
_NEW, _IN_LETTERS, _IN_NUMBERS, _IN_OTHER, _IN_SPACE, _JOINS, _ONE_MORE, _TWO_MORE = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins at the character, by state and symbol."""
    step, begins = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    runs = {_LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBERS, _OTHER: _IN_OTHER, _SPACE_RUN: _IN_SPACE}
    for state in range(8):
        for symbol, run in runs.items():
            step[state, symbol] = run
            begins[state, symbol] = state != run
        step[state, _APOS1], step[state, _APOS2] = _ONE_MORE, _TWO_MORE
        step[state, _SPACE_LAST] = _JOINS
        step[state, _BLANK_LAST] = step[state, _END] = _NEW
    for state in (_IN_OTHER, _JOINS):        # an apostrophe here is ordinary punctuation
        step[state, [_APOS1, _APOS2]] = _IN_OTHER
        begins[state, [_APOS1, _APOS2]] = False
    begins[_JOINS, [_LETTER, _NUMBER, _OTHER]] = False
    step[_ONE_MORE, _LETTER], step[_TWO_MORE, _LETTER] = _NEW, _ONE_MORE
    begins[[_ONE_MORE, _TWO_MORE], _LETTER] = False
    return step, begins


def _classes() -> np.ndarray:
    """Symbol of each code point, before what follows is known; the last entry ends a text."""
    table = np.full(0x110001, _OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for symbol, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE_RUN, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start():m.end()] = symbol
    table[0x110000] = _END
    return table


class PieceSplitter:
    """Finds where the pieces of texts begin."""

    def __init__(self) -> None:
        self.classes = _classes()
        self.step, self.begins = _splitter()

    def symbols(self, chars: np.ndarray) -> np.ndarray:
        """Symbols of code points; 0x110000 ends a text."""
        out = self.classes[chars]
        ahead = np.append(out[1:], _END)
        last = (out == _SPACE_RUN) & (ahead != _SPACE_RUN) & (ahead != _END)
        out[last] = np.where(chars[last] == ord(" "), _SPACE_LAST, _BLANK_LAST)
        at = np.flatnonzero(chars == ord("'"))
        one = np.append(chars, [0, 0])[at + 1]
        two = np.append(chars, [0, 0])[at + 2]
        out[at[np.isin(one, [ord(c) for c in "stmd"])]] = _APOS1
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
        out[at[pair | (one == ord("l")) & (two == ord("l"))]] = _APOS2
        return out

    def starts(self, chars: np.ndarray) -> np.ndarray:
        """Positions at which a piece, or a mark that ends a text, begins."""
        n = -(-len(chars) // _STRETCH)
        symbols = np.full(n * _STRETCH, _END, np.uint8)
        symbols[:len(chars)] = self.symbols(chars)
        columns = np.ascontiguousarray(symbols.reshape(n, _STRETCH).T)
        step = self.step.ravel()
        maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))
        for column in columns:
            maps = step[maps * np.uint8(9) + column[:, None]]
        width = 1
        while width < n:                      # maps[i] becomes the map of all up to stretch i
            maps[width:] = np.take_along_axis(maps[width:], maps[:-width].astype(np.intp), 1)
            width *= 2
        state = np.append(np.uint8(_NEW), maps[:-1, _NEW])
        begins, found = self.begins.ravel(), np.empty((_STRETCH, n), bool)
        for i, column in enumerate(columns):
            at = state * np.uint8(9) + column
            found[i], state = begins[at], step[at]
        return np.flatnonzero(found.T.ravel()[:len(chars)])


class TokenCounter:
    """Counts the tokens of a piece by reading its bytes once.

    After each byte the prefix read so far has one encoding.  Its last token, and how its
    count differs from those of the prefixes that a later token may still begin at, are all
    that the rest of the piece depends on; these make up a state.
    """

    def __init__(self, vocab: set[bytes], merges: list[tuple[bytes, bytes]]):
        self.vocab = vocab
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in merges}
        if len(self.halves) != len(merges):
            raise ValueError("two merges make the same token")
        self.beginnings = {t[:i] for t in vocab for i in range(1, len(t))}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._reset()

    def _reset(self) -> None:
        # A state: the open bytes, and for the prefix before them and after each of them the
        # last token and the token count less that of the whole prefix.
        self.keys = [(b"", ((b"", 0),))]
        self.numbers = {self.keys[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts of a token that were at its left (0) or right (1) edge while it was
        merged, each with the rank of the merge that took it up."""
        found = self.edges.get((token, side))
        if found is None:
            found, part = [(token, float("inf"))], token
            while part in self.halves:
                rank = self.ranks[self.halves[part]]
                part = self.halves[part][side]
                found.append((part, rank))
            self.edges[token, side] = found
        return found

    def _adjacent(self, left: bytes, right: bytes, until: float = float("inf")) -> bool:
        """Whether no merge before ``until`` joins a part of one token to one of the other.

        Merges go by rank, and from left to right among equals.
        """
        for a, a_gone in self._edge(left, 1):
            for b, b_gone in self._edge(right, 0):
                rank = self.ranks.get((a, b), until)
                if rank < until and rank < a_gone and rank <= b_gone:
                    return False
        return True

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and the change in the number of tokens."""
        open_bytes, ends = self.keys[state]
        data = open_bytes + bytes([byte])
        for i, (before, count) in enumerate(ends):
            token = data[i:]
            if token in self.vocab and (not before or self._adjacent(before, token)):
                change = count + 1
                break
        else:
            raise ValueError("the vocabulary lacks a single byte")
        ends = (*((t, c - change) for t, c in ends), (token, 0))
        skip = next(i for i in range(len(data) + 1) if i == len(data) or data[i:] in self.beginnings)
        key = (data[skip:], ends[skip:])
        if key not in self.numbers:
            self.numbers[key] = len(self.keys)
            self.keys.append(key)
            self.moves.append({})
        return self.numbers[key], change

    def count(self, piece: bytes) -> int:
        if len(self.keys) > MAX_STATES:
            self._reset()
        state = total = 0
        moves = self.moves
        for byte in piece:
            try:
                state, change = moves[state][byte]
            except KeyError:
                move = moves[state][byte] = self._move(state, byte)
                state, change = move
            total += change
        return total


class _Remembered(dict):
    """Token counts by piece; a piece is counted when first looked up."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, piece: str) -> int:
        n = self.counter.count(piece.encode("utf-8", "surrogatepass"))
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = n
        return n


class CompiledTokenizer:
    """Token counts as the ``tokenizers`` library gives them for a byte-level BPE file.

    Strings of special tokens inside a text count as one token each, as is that library's
    default; none are added.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" \
                or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation can be compiled")
        # The file writes each byte as a printable character: itself where it is one in
        # Latin-1, else the next free one from code point 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        raw = lambda token: bytes(byte_of[c] for c in token)
        vocab = {raw(t) for t in spec["model"]["vocab"] if t not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.known = _Remembered(TokenCounter(vocab, [(raw(a), raw(b)) for a, b in merges]))
        self.splitter = PieceSplitter()
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(longest_first)) if longest_first else None

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        totals, group, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            parts = [text]
            if self.special_pattern and any(s in text for s in self.special):
                parts = self.special_pattern.split(text)
                totals[i] = len(parts) - 1
            for part in parts:
                if size and size + len(part) > _GROUP:
                    self._add(group, totals)
                    group, size = [], 0
                group.append((i, part))
                size += len(part) + 1
        self._add(group, totals)
        return totals

    def _add(self, group: list[tuple[int, str]], totals: list[int]) -> None:
        if not group:
            return
        text = "\0".join(part for _, part in group) + "\0"
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").copy()
        ends = np.cumsum([len(part) + 1 for _, part in group]) - 1
        chars[ends] = 0x110000
        starts = self.splitter.starts(chars)
        cuts = np.searchsorted(starts, ends).tolist()
        starts, first = starts.tolist(), 0
        for (i, _), last in zip(group, cuts, strict=True):
            pieces = [text[a:b] for a, b in zip(starts[first:last], starts[first + 1:last + 1], strict=True)]
            totals[i] += sum(map(self.known.__getitem__, pieces))
            first = last + 1


def read_definition(spark, path: str) -> str:
    """A tokenizer's definition, read by the driver from a local or shared path."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``docs`` (``text``).

    ``definition`` is the text of a ``tokenizers`` JSON file with byte-level BPE.  A null
    text counts as empty; nothing is cut off.  Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = CompiledTokenizer(shared.value)
        for batch in texts:
            yield pa.array(tokenizer.counts([t or "" for t in batch.to_pylist()]), pa.int64())

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(*others, n_bytes.alias("n_bytes"), tokens("text").alias("n_tokens"))


def document_token_counts(spark, data_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, read_definition(spark, path))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
