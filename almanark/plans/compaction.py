"""Raw log compaction that preserves every historical state of the panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, xxhash64

from almanark.operators.checks import find_duplicate_keys
from almanark.sources.scratch import materialize
from almanark.sources.table import Table


def compact_log(log: Table) -> DataFrame:
    """Rewrite the log using :func:`deduplicate_log`. Readers see the old log until the new one is committed."""
    version = log.version()
    return log.replace(deduplicate_log(log.read()), after=version)


def deduplicate_log(raw: DataFrame) -> DataFrame:
    """Remove exact duplicates, and loads that are identical to the observation's previous load.

    Versions A, A, A keep the first; A, B, A keep all three. Rows with invalid keys are handled the same way.

    Only observations with a duplicated record can lose rows, and most have none. Short hashes find the
    candidates cheaply; a collision only adds a false positive, since candidates are then compared exactly.
    """
    # Wrapping the key in a struct makes joins on it null-safe.
    key = struct("countryiso3code", "date", col("indicator.id").alias("indicator_id"))
    keyed = raw.withColumn("_key", key).withColumn("_digest", xxhash64("_key"))
    hashes = keyed.select("_digest", xxhash64("row_hash").alias("record"))
    candidate_keys = materialize(
        find_duplicate_keys(hashes, hashes.columns).select("_digest").distinct()
    )

    candidates = materialize(
        keyed.join(candidate_keys, "_digest", "left_semi").dropDuplicates(
            ["row_hash", "inserted_at"]
        )
    )
    deduplicated = candidates.join(
        materialize(_find_redundant_loads(candidates)),
        ["_key", "inserted_at"],
        "left_anti",
    )
    return (
        keyed.join(candidate_keys, "_digest", "left_anti")
        .unionByName(deduplicated)
        .select(raw.columns)
    )


def _find_redundant_loads(records: DataFrame) -> DataFrame:
    """Return the key and timestamp of each load with the same row hashes as the key's previous load.

    ``records`` must have no exact duplicates. Two sets are equal if they have the same size and one contains the
    other. This is checked using counts, so a hot key's many conflicting rows are never collected in one task.
    """
    record_window = Window.partitionBy("row_hash", "_key").orderBy("inserted_at")
    loads = (
        records.withColumn("last_stored", lag("inserted_at").over(record_window))
        .groupBy("_key", "inserted_at")
        .agg(
            count("*").alias("n_records"),
            count("last_stored").alias("n_stored_before"),
            F.min("last_stored").alias("oldest_last_stored"),
        )
    )
    key_window = Window.partitionBy("_key").orderBy("inserted_at")
    is_redundant = (
        (col("n_records") == lag("n_records").over(key_window))
        & (col("n_records") == col("n_stored_before"))
        & (col("oldest_last_stored") == lag("inserted_at").over(key_window))
    )
    return (
        loads.withColumn("repeated", is_redundant)
        .filter("repeated")
        .select("_key", "inserted_at")
    )
