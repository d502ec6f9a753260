"""Dense 1-based ids in the order of a unique sort column, without one hot task.

A global ``row_number()`` window moves every row into a single partition.
Instead the rows are split into order-preserving buckets whose edges are
approximate quantiles of the sort column. Each bucket is ranked in parallel
and shifted by the running count of the buckets before it (a table with one
row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets that are ranked in parallel.
RANK_BUCKETS = 512


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use yet."""
    used = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def dense_ids(df: DataFrame, order_col: str, id_col: str,
              buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``id_col``: 1..n following ``order_col``, whose values must be unique.

    ``df`` should be materialised (checkpointed or stored) because it is
    read more than once.
    """
    bucket, before = free_name(df, "_bucket"), free_name(df, "_before")
    probabilities = [i / buckets for i in range(1, buckets)]
    edges = df.agg(
        F.percentile_approx(order_col, probabilities, 10_000).alias("edges")
    ).first()["edges"]
    edge_array = F.array(*[F.lit(e) for e in sorted(set(edges or ()))]).cast(
        T.ArrayType(df.schema[order_col].dataType))
    bucketed = df.withColumn(
        bucket, F.size(F.filter(edge_array, lambda e: e < F.col(order_col)))
    )
    counts = bucketed.groupBy(bucket).agg(F.count(F.lit(1)).alias(before))
    offsets = counts.select(
        bucket, (F.sum(before).over(Window.orderBy(bucket)) - F.col(before)).alias(before))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(order_col))
    ranked = bucketed.join(F.broadcast(offsets), bucket)
    return ranked.withColumn(id_col, (F.col(before) + rank).cast("long")).drop(bucket, before)
