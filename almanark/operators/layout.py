"""Partitioning and parallelism helpers."""

from pyspark.sql import DataFrame


def ensure_min_parallelism(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` if its file scan has fewer partitions than the cluster has cores.

    Intended for highly compressed text, where even a small file is expensive to parse. Larger scans are
    not shuffled. ``scan`` defaults to ``df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(parallelism) if n_partitions < parallelism else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of splits per group."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
