"""Significant cells among many tested ones, with a bounded share of false discoveries.

With a hundred thousand cells tested at the usual 5% level, thousands look significant
by chance. The step-up procedure of Benjamini and Hochberg (1995) instead bounds the
share of such cells among those reported: with N cells ordered by probability p, it
takes the largest rank k whose p is at most k * Q / N.
"""

from __future__ import annotations

from math import erfc, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hotgrid.sources.storage import ensure_checkpoint_dir


@F.pandas_udf(DoubleType())
def two_sided_probability(score: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least |score| away from 0; null for a null score."""
    return score.map(lambda g: erfc(abs(g) / sqrt(2.0)), na_action="ignore").astype("float64")


def false_discovery_cells(scores: DataFrame, share: float = 0.05) -> DataFrame:
    """Rows of `scores` with a `g_score` above 0 that stay significant; `share` bounds the false ones among them.

    No rank is computed, so nothing is sorted. If k cells lie under the bound for
    rank m, then k is the next, lower candidate; the first candidate that repeats is
    the largest rank that qualifies. Each step is one count over all tasks.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    tested = scores.where(F.col("g_score").isNotNull()).withColumn("_p", two_sided_probability("g_score")).checkpoint()
    tests = rank = tested.count()
    while rank and (under := tested.where(F.col("_p") <= rank * share / tests).count()) != rank:
        rank = under
    bound = rank * share / tests if rank else -1.0
    return tested.where((F.col("_p") <= bound) & (F.col("g_score") > 0)).drop("_p")
