"""Keyword labels: four ordered classes decided by substring and hashtag rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlens.config import CLASS_NAMES, KEYWORD_RULES, OTHER_CLASS


def _rule_matches(text: Column, tags: Column, rule: dict) -> Column:
    cond = F.lit(False)
    for w in rule["text"]:
        cond = cond | F.contains(text, F.lit(w))
    tag_set = F.array(*[F.lit(t) for t in rule["tags"]])
    return cond | F.arrays_overlap(tags, tag_set)


def keyword_label(text_full: Column | str = "text_full",
                  hashtags: Column | str = "hashtags_arr",
                  rules: tuple[dict, ...] = KEYWORD_RULES) -> Column:
    """Index of the first matching class; ``Other`` when none matches."""
    t = F.col(text_full) if isinstance(text_full, str) else text_full
    g = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    text = F.lower(F.coalesce(t, F.lit("")))
    # Nulls inside the tag list must not turn a non-match into null.
    tags = F.filter(F.coalesce(g, F.array().cast("array<string>")), lambda x: x.isNotNull())
    expr = None
    for rule in rules:
        m = _rule_matches(text, tags, rule)
        expr = F.when(m, F.lit(rule["label"])) if expr is None else expr.when(m, F.lit(rule["label"]))
    return expr.otherwise(F.lit(OTHER_CLASS)).cast("int")


def class_name(label: Column | str) -> Column:
    """Class name for a label index; ``Unknown`` outside 0-3."""
    c = F.col(label) if isinstance(label, str) else label
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.coalesce(F.get(names, c.cast("int")), F.lit("Unknown"))


def keyword_label_sql(text: str = "text_full", tags: str = "hashtags_arr", rules=KEYWORD_RULES) -> str:
    """The same rules as a DuckDB ``CASE`` expression (for reference SQL)."""
    t = f"lower(coalesce({text}, ''))"
    g = f"list_filter(coalesce({tags}, []::VARCHAR[]), lambda x: x IS NOT NULL)"
    parts = []
    for rule in rules:
        conds = [f"contains({t}, '{w}')" for w in rule["text"]]
        conds.append(f"list_has_any({g}, [{', '.join(repr(x) for x in rule['tags'])}])")
        parts.append(f"WHEN {' OR '.join(conds)} THEN {rule['label']}")
    return f"(CASE {' '.join(parts)} ELSE {OTHER_CLASS} END)"


def class_name_sql(label: str = "label") -> str:
    names = ", ".join(repr(n) for n in CLASS_NAMES)
    return f"coalesce([{names}][{label} + 1], 'Unknown')"
