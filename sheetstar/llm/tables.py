"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder, and read back.

    Cuts the lineage: later steps read files that every executor reaches, so
    a lost executor costs its running tasks only.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use yet."""
    used = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def hashed_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """At most ``rows`` rows of ``df``, or of each value of ``by``, in the order of a hash of ``key``.

    The choice doesn't depend on how the table is stored. A first cut by hash
    value leaves a few times ``rows`` rows, so ordering them stays small.
    """
    group, size, order, rank = (free_name(df, n) for n in ("_group", "_size", "_order", "_rank"))
    grouped = df.withColumn(group, F.col(by).cast("string") if by else F.lit(""))
    sizes = grouped.groupBy(group).agg(F.count(F.lit(1)).alias(size))
    # One row per group, fewer than the sample has; a shuffle would send each group's rows to one task.
    cut = grouped.join(F.broadcast(sizes), group).withColumn(order, F.shiftrightunsigned(F.xxhash64(F.lit(3), key), 11)).where(
        F.col(order) < F.lit(float(1 << 53)) * (4 * rows + 100) / F.col(size))
    window = Window.partitionBy(group).orderBy(order, key)
    ranked = cut.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= rows)
    return ranked.drop(group, size, order, rank)
