"""Loader audits that detect where the append-only log has drifted from the service or from its own fingerprints."""

from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    lit,
    regexp_replace,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from almanark.functions.fingerprint import fingerprint, record_spellings
from almanark.ingest.fetches import review_pages
from almanark.ingest.loader import find_new_records
from almanark.ingest.lookback import get_latest_rows
from almanark.ingest.records import (
    RECORD_COLUMNS,
    as_log_rows,
    fingerprinted_records,
    flat_fields,
    flat_record,
    typed_records,
)
from almanark.models.staging import flatten
from almanark.operators.joins import union_all
from almanark.schemas import OBSERVATION_KEY
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize


def find_missed_reversions(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Find observations whose panel value would still differ from the last served value after loading the pages.

    This happens when the service reverts to a record whose fingerprint is already stored. No data is loaded.
    """
    review = review_pages(pages)
    new_batch = find_new_records(
        materialize(fingerprinted_records(review.accepted)), review.n_records, raw
    )
    updated_log = union_all([raw, as_log_rows(new_batch.records)])
    served = _flatten_served_records(review.accepted).select(
        *OBSERVATION_KEY, _version_struct().alias("served")
    )
    stored = flatten(updated_log).select(
        *OBSERVATION_KEY, _version_struct().alias("stored")
    )
    return (
        _get_latest_versions(served, stored)
        .filter(
            col("served").isNotNull()
            & ~col("served.valeur").eqNullSafe(col("stored.valeur"))
        )
        .select(
            *OBSERVATION_KEY,
            col("served.inserted_at").alias("run_at"),
            col("served.valeur").alias("served_value"),
            col("stored.valeur").alias("stored_value"),
        )
    )


def find_vanished_observations(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Find stored observations that are missing from every run, within the year range served for their indicator.

    An indicator with no served records has no year range, so a failed fetch alone causes no false positives.
    """
    records = _flatten_served_records(review_pages(pages).accepted)
    served = materialize(records.select(*OBSERVATION_KEY, lit(True).alias("served")))
    year_ranges = served.groupBy("indicateur_code").agg(
        F.min("annee").alias("first"), F.max("annee").alias("last")
    )
    stored = (
        flatten(raw)
        .join(materialize(year_ranges), "indicateur_code")
        .filter(col("annee").between(col("first"), col("last")))
        .select(*OBSERVATION_KEY, _version_struct().alias("stored"))
    )
    missing = _get_latest_versions(served, stored).filter(col("served").isNull())
    return missing.select(*OBSERVATION_KEY, "stored.valeur", "stored.inserted_at")


def lookback_shortfall(pages: DataFrame, raw: DataFrame, lookback: int) -> DataFrame:
    """Count, per non-empty run, the records already in the log (``known``) and the duplicates a lookback would miss.

    Each run's appends evict older rows from the next run's lookback window, so runs are replayed sequentially
    once the log exceeds the lookback. Each step processes only that run and ``lookback`` rows.
    """
    review = review_pages(pages)
    records = materialize(fingerprinted_records(review.accepted).drop("payload"))
    new_records = find_new_records(records, review.n_records, raw).records
    runs = materialize(
        union_all(
            [
                records.withColumn("fetched", lit(1)),
                new_records.withColumn("new", lit(1)),
            ]
        )
        .groupBy("run_at")
        .agg(count("fetched").alias("fetched"), count("new").alias("new"))
    )
    log_size = raw.count()
    log_tail = None
    duplicate_counts = []
    for micros, n_new in (
        runs.select(unix_micros("run_at").alias("micros"), "new")
        .sort("micros")
        .toLocalIterator()
    ):
        if log_size > lookback:
            run_at = timestamp_micros(lit(micros))
            if log_tail is None:
                log_tail = raw.select("row_hash", "inserted_at").union(
                    new_records.filter(col("run_at") < run_at)
                )
            recent = materialize(get_latest_rows(log_tail, lookback))
            appended = materialize(
                records.filter(col("run_at") == run_at).join(
                    recent, "row_hash", "left_anti"
                )
            )
            duplicate_counts.append((micros, appended.count() - n_new))
            log_tail = recent.union(appended)
        log_size += n_new
    replayed_runs = create_literal_df(
        raw.sparkSession, duplicate_counts, "micros bigint, stored_again bigint"
    )
    return runs.join(
        replayed_runs, unix_micros("run_at") == col("micros"), "left"
    ).select(
        "run_at",
        "fetched",
        (col("fetched") - col("new")).alias("known"),
        zeroifnull("stored_again").alias("stored_again"),
    )


def find_hash_mismatches(log: DataFrame) -> DataFrame:
    """Find log rows whose content no longer matches their ``row_hash``. The loader never repairs these rows.

    A stored ``payload`` must match both the fingerprint and the row's columns. Without one, the record rebuilt
    from the columns must match the fingerprint, with a whole value serialized as either an integer or a float.
    """

    @arrow_udf("array<string>")
    def serialize_candidates(records: pa.Array) -> pa.Array:
        return pa.array(
            map(record_spellings, records.to_pylist()), pa.list_(pa.string())
        )

    is_valid = col("payload").isNull() & exists(
        "_spellings", lambda text: fingerprint(text) == col("row_hash")
    )
    unverified = find_unverified_rows(log).withColumn(
        "_spellings", serialize_candidates(struct(*RECORD_COLUMNS))
    )
    return unverified.filter(~is_valid).drop("_spellings")


def find_unverified_rows(log: DataFrame) -> DataFrame:
    """Find rows that built-in functions can't verify: modified rows, and some with unusual characters or numbers."""
    return log.filter(~is_hash_verified())


def is_hash_verified() -> Column:
    """Check whether built-in functions can verify that a log row's content matches its fingerprint."""
    row_hash = col("row_hash")
    payload = col("payload")
    value = col("value")
    payload_matches = (fingerprint(payload) == row_hash) & struct(
        *flat_fields()
    ).eqNullSafe(flat_record(payload))

    def matches_hash(value_text: Column) -> Column:
        return fingerprint(_canonical_json(value_text)) == row_hash

    integer_text = when(value % 1 == 0, value.try_cast("bigint")).cast("string")
    decimal_text = regexp_replace(
        value.try_cast("decimal(38, 20)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    columns_match = matches_hash(
        when(value.isNull(), "null").otherwise(decimal_text)
    ) | matches_hash(integer_text)
    return (
        when(payload.isNull(), columns_match)
        .otherwise(payload_matches)
        .eqNullSafe(True)
    )


def _canonical_json(value_text: Column) -> Column:
    """Build a row's canonical JSON, using ``value_text`` verbatim. Only valid if its strings are plain ASCII."""

    def encode_string(name: str) -> Column:
        quoted = concat(lit('"'), regexp_replace(name, r'["\\]', r"\\$0"), lit('"'))
        return coalesce(quoted, lit("null"))

    def encode_object(**fields: Column) -> Column:
        pairs = (
            [lit(f'{", " if i else ""}"{key}": '), fields[key]]
            for i, key in enumerate(sorted(fields))
        )
        return concat(lit("{"), *chain.from_iterable(pairs), lit("}"))

    def encode_struct(name: str, *keys: str) -> Column:
        return when(col(name).isNull(), "null").otherwise(
            encode_object(**{key: encode_string(f"{name}.{key}") for key in keys})
        )

    string_fields = {
        name: encode_string(name) for name in ("countryiso3code", "date", "obs_status")
    }
    struct_fields = {
        "country": encode_struct("country", "value"),
        "indicator": encode_struct("indicator", "id", "value"),
    }
    return encode_object(value=value_text, **string_fields, **struct_fields)


def _flatten_served_records(accepted: DataFrame) -> DataFrame:
    return flatten(typed_records(accepted).withColumnRenamed("run_at", "inserted_at"))


def _version_struct() -> Column:
    return struct("inserted_at", "valeur")


def _get_latest_versions(served: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each observation's latest served and stored versions, using one aggregation instead of two and a join."""
    combined = union_all([served, stored])
    return combined.groupBy(*OBSERVATION_KEY).agg(
        F.max("served").alias("served"), F.max("stored").alias("stored")
    )
