"""An exact set-similarity join using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.scratch import store

_SETS_PER_TILE = 1000


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all ``(set_a, set_b, similarity)`` with Jaccard similarity of at least ``threshold``.

    ``members`` has ``(set_id, item)`` rows. Two sets that meet the threshold must share one of
    their rarest items, so only those items are used as join keys: a very frequent item generates no
    candidates unless the sets contain little else. Candidate pairs are then verified by counting
    shared rows, so no set is ever collected into a single value.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Use integer arithmetic so that floating-point error cannot drop pairs exactly at the threshold.
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    members = store(members.select("set_id", "item").distinct())
    # Spark only splits a skewed join if both sides are plain shuffles, so store the counts first.
    item_frequencies = store(members.groupBy("item").agg(F.count("*").alias("holders")))
    items = store(members.join(item_frequencies, "item"))

    # A tier groups a set's items of equal frequency. Even a very large set has few tiers.
    set_window = Window.partitionBy("set_id")
    tiers = (
        items.groupBy("set_id", "holders")
        .count()
        .select(
            "set_id",
            "holders",
            F.sum("count").over(set_window).alias("size"),
            F.sum("count")
            .over(set_window.orderBy(F.desc("holders")))
            .alias("remaining"),
        )
    )
    # The overlap is limited to the tier of the rarest shared item and the more frequent tiers.
    size = F.col("size")
    remaining = F.col("remaining")
    can_match = (F.col("holders") > 1) & (denominator * remaining >= numerator * size)
    prefixes = store(
        items.join(tiers.filter(can_match), ["set_id", "holders"]).drop("holders")
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return denominator * overlap >= numerator * (size_a + size_b - overlap)

    # The smaller set of a pair must share a larger fraction of its items, so its prefix is shorter.
    sizes = F.col("a.size"), F.col("b.size")
    candidates = (
        _salted_prefix_join(
            prefixes.filter(meets_threshold(remaining, size, size)), prefixes
        )
        .filter(meets_threshold(F.least("a.remaining", "b.remaining"), *sizes))
        .select(*(F.col(side).dropFields("remaining").alias(side) for side in "ab"))
        .filter(F.col("a") < F.col("b"))
        .distinct()
    )
    overlap = F.col("count")
    return (
        candidates.join(members, F.col("a.set_id") == F.col("set_id"))
        .withColumn("set_id", F.col("b.set_id"))
        .join(members, ["set_id", "item"], "left_semi")
        .groupBy("a", "b")
        .count()
        .filter(meets_threshold(overlap, *sizes))
        .select(
            F.least("a.set_id", "b.set_id").alias("set_a"),
            F.greatest("a.set_id", "b.set_id").alias("set_b"),
            (overlap / (sum(sizes) - overlap)).alias("similarity"),
        )
    )


def _salted_prefix_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join prefixes on ``item`` as the structs ``a`` and ``b``, salting frequent items for skew."""
    salt_counts = store(
        left.groupBy("item").agg(F.ceil(F.count("*") / _SETS_PER_TILE).alias("tiles"))
    )
    entry = F.struct("size", "set_id", "remaining")
    salt = F.pmod(F.xxhash64("set_id"), F.col("tiles"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    salted_left = left.join(salt_counts, "item").select(
        "item", salt.alias("tile"), entry.alias("a")
    )
    replicated_right = right.join(salt_counts, "item").select(
        "item", all_salts.alias("tile"), entry.alias("b")
    )
    return salted_left.join(replicated_right, ["item", "tile"])
