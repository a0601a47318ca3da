"""Approximate aggregates that bound their memory instead of shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.joins import attach_one_row


def without_negative_zero(c: Column) -> Column:
    """-0.0 becomes 0.0, so that equal numbers hash alike in a sketch."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def approx_distinct_locations(df: DataFrame, by: list[str], x: str = "x", y: str = "y",
                              relative_sd: float = 0.005) -> DataFrame:
    """Per group: an HyperLogLog++ estimate of distinct (x, y) pairs, as `distinct_points`.

    A relative standard deviation of 0.5% keeps estimates well inside 5%, small
    counts included; each task keeps one fixed-size sketch per group.
    """
    location = F.struct(without_negative_zero(F.col(x)), without_negative_zero(F.col(y)))
    return df.groupBy(*by).agg(F.approx_count_distinct(location, relative_sd).cast("double").alias("distinct_points"))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per quantile q: `quantile`, `value`, with rank error at most n / accuracy.

    A quantile of 1.0 is answered with the exact maximum.
    """
    inner = [q for q in quantiles if q < 1.0]
    aggs = [F.max(value).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(value, inner, accuracy).alias("_approx"))
    row = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(float(q)).alias("quantile"),
                 (F.col("_max") if q >= 1.0 else F.col("_approx")[inner.index(q)]).cast("long").alias("value"))
        for q in quantiles
    ]
    return row.select(F.inline(F.array(*pairs)))


def heavy_hitters(df: DataFrame, item: str, min_share: float, slack: float = 0.5) -> DataFrame:
    """Items whose share of all rows exceeds `min_share`, with their exact share.

    Two passes, neither shuffling the distinct items: a frequent-items sketch
    (at most 1 / support counters per task) proposes candidates at
    `slack * min_share` support, so no item above `min_share` is missed; then
    one pass counts the candidates exactly. The candidate list is bounded by
    1 / support entries, which is what is read into the Spark driver.
    """
    support = min_share * slack
    if support < 1e-4:
        raise ValueError(f"min_share * slack must be at least 0.0001, the smallest support of the sketch; got {support}")
    found = df.select(item).freqItems([item], support).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    tagged = df.select(F.when(F.col(item).isin(candidates), F.col(item)).alias("_item"))
    counts = tagged.groupBy("_item").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    shares = attach_one_row(counts.where(F.col("_item").isNotNull()), total)
    return shares.where(F.col("_n") > F.lit(min_share) * F.col("_total")).select(
        F.col("_item").alias(item), (F.col("_n") / F.col("_total")).alias("share")
    )
