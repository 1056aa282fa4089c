"""Global ordering operators that avoid shuffling all rows, or a whole group, to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.scratch import materialize, store

# Number of low bits in which monotonically_increasing_id() stores a row's offset in its partition.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, sorted by ``order_by``, which must have no ties.

    The sort range-partitions the rows. A row's number is its position in its partition plus the
    sizes of all preceding partitions, so only one count per partition is collected. The sorted rows
    are checkpointed, so losing an executor cannot change the numbering.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_start = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col,
        partition_start + F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )


def pair_consecutive_rows(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Pair consecutive rows with the same ``key_col`` as the structs ``earlier`` and ``later``.

    Equivalent to ``lag`` over a window, except that a skewed key is spread across many tasks.
    """
    numbered_df = with_global_row_number(df, [key_col, *order_by], "_place")
    row_struct = F.struct(*df.columns)
    earlier_df = numbered_df.select(
        (F.col("_place") + 1).alias("_place"), row_struct.alias("earlier")
    )
    later_df = numbered_df.select("_place", row_struct.alias("later"))
    same_key = F.col("earlier")[key_col].eqNullSafe(F.col("later")[key_col])
    return earlier_df.join(later_df, "_place").filter(same_key).drop("_place")


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    tiebreak_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per group, one column per entry of ``fractions``.

    Percentiles are interpolated at rank ``1 + p (n - 1)``. Spark's ``percentile`` holds a whole
    group in memory; this uses a distributed sort and looks up the two rows around each rank.
    ``tiebreak_col`` must be unique and lets the sort split runs of equal values across partitions.
    """
    values_df = df.select(group_col, value_col, tiebreak_col).filter(
        F.col(value_col).isNotNull()
    )
    numbered_df = with_global_row_number(
        values_df, [group_col, value_col, tiebreak_col], "place"
    )
    group_ranges = numbered_df.groupBy(group_col).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    group_start = F.col("first")
    offset = F.col("fraction") * (F.col("size") - 1)
    target_ranks = group_ranges.withColumn(
        "fraction", F.explode(F.lit(list(fractions.values())))
    ).select(
        "fraction",
        (offset - F.floor(offset)).alias("weight"),
        F.explode(
            F.sequence(group_start + F.floor(offset), group_start + F.ceil(offset))
        ).alias("place"),
    )

    def interpolate(fraction: float) -> Column:
        is_target = F.col("fraction") == fraction
        low, high = (
            agg_fn(F.when(is_target, F.col(value_col))) for agg_fn in (F.min, F.max)
        )
        return low + F.max(F.when(is_target, F.col("weight"))) * (high - low)

    return (
        numbered_df.join(store(target_ranks), "place")
        .groupBy(group_col)
        .agg(
            *(interpolate(fraction).alias(name) for name, fraction in fractions.items())
        )
    )
