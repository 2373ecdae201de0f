"""Text helpers: posting-app names, model tokens and stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlens.config import ENGLISH_STOP_WORDS, EXTRA_STOP_WORDS

# A maximal run of at least ``min_len`` letters or digits.
TOKEN_RUN = r"[\p{{L}}\p{{N}}]{{{min_len},}}"


def device_name(source: Column | str) -> Column:
    """Posting app from the ``source`` field: markup removed, spaces collapsed, trimmed."""
    s = F.col(source) if isinstance(source, str) else source
    return F.trim(F.regexp_replace(F.regexp_replace(s, r"<[^>]+>", ""), r"\s+", " "))


def word_tokens(text: Column | str, min_len: int = 2) -> Column:
    """Lower-cased words of ``text`` (null as ''): the pieces between runs of characters
    that are neither Unicode letters nor digits, those shorter than ``min_len`` dropped.

    Extracting maximal letter/digit runs of at least ``min_len`` characters gives the
    same pieces as splitting and filtering, in one regex and without a lambda."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(TOKEN_RUN.format(min_len=min_len)), 0)


def stop_words() -> list[str]:
    """Spark's standard English stop words plus the social-media extras."""
    return list(ENGLISH_STOP_WORDS) + list(EXTRA_STOP_WORDS)


def remove_stop_words(tokens: Column | str, words: list[str] | None = None) -> Column:
    """Drops stop words, ignoring case; order and repeats of the rest are kept.

    The word list becomes an ``IN`` list, which Catalyst turns into a hash-set lookup,
    so the cost per token does not grow with the list."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    words = sorted({w.lower() for w in (words or stop_words())})
    return F.filter(t, lambda x: ~F.coalesce(F.lower(x).isin(words), F.lit(False)))
