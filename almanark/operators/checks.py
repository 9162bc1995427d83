"""Declarative data quality checks. Each check reports a failure count and the failing rows."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from almanark.operators.joins import join_null_safe, union_all
from almanark.sources.literals import create_literal_df

Relations = Mapping[str, DataFrame]


def find_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with ``column_name`` identifying the null column."""
    null_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in columns))
    )
    return df.withColumn("column_name", explode(null_columns))


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their count in ``n_rows``. Nulls are treated as equal."""
    return (
        df.groupBy(*columns).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for the duplicate non-null values in each column."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )
    return find_duplicate_keys(unpivoted_df, ["column_name", "value"])


def find_unaccepted_rows(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null value is not in ``accepted``."""
    return df.filter(~col(column).isin(*accepted))


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in the parent table."""
    parent_keys_df = parent_df.select(col(parent_column).alias(column))
    return (
        df.filter(col(column).isNotNull())
        .join(parent_keys_df, column, "left_anti")
        .select(df.columns)
    )


class CountSpec(NamedTuple):
    """A filtered, grouped row count on a model. ``as_parents`` marks the parent side of a relationship."""

    model: str
    where: Column
    by: Sequence[str] = ()
    as_parents: bool = False


class Check(Protocol):
    """A data quality rule for one model. Any implementation can be passed to :func:`evaluate_checks`."""

    name: ClassVar[str]
    model: str
    column: str

    def tallies(self) -> Sequence[CountSpec]:
        """Return the count specs needed to evaluate the check."""

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        """Return the number of failures contributed by one group, given its row and parent counts."""

    def offenders(self, relations: Relations) -> DataFrame:
        """Return the model's failing rows, with ``bad_value`` populated where applicable."""


@dataclass(frozen=True)
class NotNull:
    """Fails once per row with a null in the column."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def tallies(self) -> Sequence[CountSpec]:
        return [CountSpec(self.model, col(self.column).isNull())]

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        return n_rows

    def offenders(self, relations: Relations) -> DataFrame:
        return _with_bad_value(relations[self.model].filter(col(self.column).isNull()))


@dataclass(frozen=True)
class Unique:
    """Fails once per non-null value that occurs more than once."""

    name: ClassVar[str] = "unique"
    model: str
    column: str

    def tallies(self) -> Sequence[CountSpec]:
        return [CountSpec(self.model, col(self.column).isNotNull(), [self.column])]

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        return when(n_rows > 1, 1)

    def offenders(self, relations: Relations) -> DataFrame:
        return _with_bad_value(
            _find_duplicate_rows(
                relations[self.model].dropna(subset=self.column), [self.column]
            ),
            self.column,
        )


@dataclass(frozen=True)
class UniqueCombination:
    """Fails once per combination of values that occurs more than once."""

    name: ClassVar[str] = "unique_combination"
    model: str
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    def tallies(self) -> Sequence[CountSpec]:
        return [CountSpec(self.model, lit(True), self.columns)]

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        return when(n_rows > 1, 1)

    def offenders(self, relations: Relations) -> DataFrame:
        return _with_bad_value(
            _find_duplicate_rows(relations[self.model], self.columns)
        )


@dataclass(frozen=True)
class AcceptedValues:
    """Fails once per distinct non-null value that is not in the accepted list."""

    name: ClassVar[str] = "accepted_values"
    model: str
    column: str
    accepted: tuple[str, ...]

    def tallies(self) -> Sequence[CountSpec]:
        return [
            CountSpec(self.model, ~col(self.column).isin(*self.accepted), [self.column])
        ]

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        return lit(1)

    def offenders(self, relations: Relations) -> DataFrame:
        return _with_bad_value(
            find_unaccepted_rows(relations[self.model], self.column, self.accepted),
            self.column,
        )


@dataclass(frozen=True)
class Relationship:
    """Fails once per row whose non-null foreign key is missing from the parent model."""

    name: ClassVar[str] = "relationships"
    model: str
    column: str
    parent: str
    parent_column: str

    def tallies(self) -> Sequence[CountSpec]:
        child_spec = CountSpec(self.model, col(self.column).isNotNull(), [self.column])
        return [
            child_spec,
            CountSpec(self.parent, lit(True), [self.parent_column], as_parents=True),
        ]

    def failures(self, n_rows: Column, n_parents: Column) -> Column:
        return when(n_parents == 0, n_rows)

    def offenders(self, relations: Relations) -> DataFrame:
        orphans_df = find_orphan_rows(
            relations[self.model],
            self.column,
            relations[self.parent],
            self.parent_column,
        )
        return _with_bad_value(orphans_df, self.column)


def count_failures(
    checks: Sequence[Check], relations: Relations, sized: Sequence[str] = ()
) -> tuple[list[int], list[int]]:
    """Return the failure count of each check and the row count of each model in ``sized``.

    Runs as a single aggregation query with no joins, scanning each model once however many checks it has.
    Predicates are pushed down, so a scan that only checks for nulls skips files that contain none.
    """
    specs = [
        (index, spec) for index, check in enumerate(checks) for spec in check.tallies()
    ]
    specs += [
        (index, CountSpec(model, lit(True)))
        for index, model in enumerate(sized, len(checks))
    ]

    def build_entry(index: int, spec: CountSpec) -> Column:
        values = array(*(col(name).cast("string") for name in spec.by)).cast(
            "array<string>"
        )
        entry = struct(
            lit(index).alias("number"),
            values.alias("values"),
            lit(spec.as_parents).alias("parent"),
        )
        return when(spec.where, entry)

    def scan_model(model: str) -> DataFrame:
        model_specs = [(index, spec) for index, spec in specs if spec.model == model]
        filtered_df = relations[model].filter(
            reduce(operator.or_, (spec.where for _, spec in model_specs))
        )
        entries = array(*(build_entry(index, spec) for index, spec in model_specs))
        return filtered_df.select(inline(entries)).filter("number IS NOT NULL")

    n_rows = col("n_rows")
    n_parents = col("n_parents")
    count_exprs = [
        *(check.failures(n_rows, n_parents) for check in checks),
        *(n_rows for _ in sized),
    ]
    totals = dict(
        union_all(map(scan_model, dict.fromkeys(spec.model for _, spec in specs)))
        .groupBy("number", "values")
        .agg(
            count_if(~col("parent")).alias("n_rows"),
            count_if("parent").alias("n_parents"),
        )
        .groupBy("number")
        .agg(F.sum(array(*count_exprs)[col("number")]))
        .collect()
    )
    counts = [totals.get(index) or 0 for index in range(len(count_exprs))]
    return counts[: len(checks)], counts[len(checks) :]


def evaluate_checks(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Return one row per check with ``model``, ``check_name``, ``column_name``, ``failures`` and ``passed``."""
    results = zip(checks, count_failures(checks, relations)[0], strict=True)
    return create_literal_df(
        next(iter(relations.values())).sparkSession,
        [
            (check.model, check.name, check.column, failures, failures == 0)
            for check, failures in results
        ],
        "model string, check_name string, column_name string, failures bigint, passed boolean",
    )


def _find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return join_null_safe(df, find_duplicate_keys(df, columns), columns, "left_semi")


def _with_bad_value(df: DataFrame, column: str | None = None) -> DataFrame:
    return df.withColumn(
        "bad_value", (col(column) if column else lit(None)).cast("string")
    )
