"""Place spellings that the canonical names miss by a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlens.functions.places import normalize_place

MAX_SHARE = 0.2              # edits for each character of the longer name


def _most_edits(length: Column, max_share: float) -> Column:
    """Edits between a name of this length and any that is close to it, at most."""
    return F.floor(length * (max_share / (1 - max_share)) + 1e-9).cast("int")


def place_alias_coverage(prepared: DataFrame, known_places: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """``place``, close ``known_name``, ``edits`` and ``posts`` for spellings to add as aliases.

    Places that the rewrite rules leave as they are, and that are no known name, are compared
    with all known names by edit distance.  A name that may have k edits is cut into k + 1
    pieces, of which at least one stands unchanged in any close spelling, at most k characters
    from its place.  Places are joined to names on such pieces, so not every pair is compared,
    and no close one is missed.  ``max_share`` must be at least 0 and below 1.
    """
    if not 0 <= max_share < 1:
        raise ValueError("max_share must be at least 0 and below 1")
    names = (known_places.select(normalize_place("name").alias("known_name")).where("known_name <> ''").distinct()
             .withColumn("length", F.length("known_name")))
    places = (prepared.where("place is not null").groupBy("place", "place_norm").agg(F.count(F.lit(1)).alias("posts"))
              .where((F.col("place_norm") == F.lower(F.trim("place"))) & (F.col("place_norm") != ""))
              .join(names, F.col("place_norm") == F.col("known_name"), "left_anti"))
    most = _most_edits(F.col("length"), max_share)
    width = lambda length: F.greatest(F.lit(1), F.floor(length / (_most_edits(length, max_share) + 1)).cast("int"))
    pieces = (names.withColumn("most", most).withColumn("width", width(F.col("length")))
              .withColumn("at", F.explode(F.transform(F.sequence(F.lit(0), F.col("most")), lambda i: 1 + i * F.col("width"))))
              .select("known_name", "length", "most", "at", F.substring("known_name", F.col("at"), F.col("width")).alias("piece")))
    own = F.length("place_norm")
    # Lengths of the names that may be close, and so of their pieces.
    lengths = F.sequence(F.greatest(F.lit(1), F.ceil(own * (1 - max_share) - 1e-9).cast("int")),
                         F.floor(own / (1 - max_share) + 1e-9).cast("int"))
    spelled = (places.select("place_norm").distinct()
               .withColumn("size", F.explode(F.array_distinct(F.transform(lengths, width)))).where(F.col("size") <= own)
               .withColumn("found_at", F.explode(F.sequence(F.lit(1), own - F.col("size") + 1)))
               .select("place_norm", "found_at", F.substring("place_norm", F.col("found_at"), F.col("size")).alias("piece")))
    pairs = (spelled.join(pieces, "piece").where(F.abs(F.col("found_at") - F.col("at")) <= F.col("most"))
             .where(F.abs(own - F.col("length")) <= F.col("most")).select("place_norm", "known_name").distinct()
             .withColumn("edits", F.levenshtein("place_norm", "known_name"))
             .where(F.col("edits") / F.greatest(own, F.length("known_name")) <= max_share))
    return places.join(pairs, "place_norm").select("place", "known_name", "edits", "posts")

