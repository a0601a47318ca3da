"""Writers for results in the formats the command-line tasks produce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_single_csv(df: DataFrame, path: str, order_by: list[Column | str] | None = None) -> None:
    """Write `df` as one headerless CSV file in folder `path`, replacing what the folder held.

    Fields that contain the delimiter are quoted. Meant for summaries (zone
    counts, top cells, reports): the rows pass through one task.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", "false")
    for side in ("Leading", "Trailing"):  # a zone is known by its text, spaces included
        writer = writer.option(f"ignore{side}WhiteSpace", "false")
    writer.csv(path)


def count_report(name: str, counted: DataFrame, rows: Column | None = None) -> DataFrame:
    """The two-line count report of `counted`: `line` 1 holds `name`, line 2 the row count.

    With `rows`, each row of `counted` stands for that many.

    Stays lazy: the count is an aggregate, so the report is one plan.
    """
    count = F.count(F.lit(1)) if rows is None else F.coalesce(F.sum(rows), F.lit(0))
    total = counted.agg(count.alias("n"))
    return total.select(
        F.posexplode(F.array(F.lit(name), F.col("n").cast("string"))).alias("pos", "value")
    ).select((F.col("pos") + 1).cast("int").alias("line"), "value")


def write_count_report(report: DataFrame, path: str) -> None:
    """Write a count report's values as one headerless CSV file, name line first."""
    ordered = report.repartition(1).sortWithinPartitions("line").select("value")
    ordered.write.mode("overwrite").option("header", "false").csv(path)
