"""Building every model from the raw log in dependency order, gated by data quality checks."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from almanark.models.expectations import DECLARED_CHECKS, DIMENSION_KEYS
from almanark.models.features import feature_table, filter_feature_years
from almanark.models.staging import long_panel, report_bad_years
from almanark.models.star import (
    country_dimension,
    fact_table,
    indicator_dimension,
    dimension_members,
    year_dimension,
)
from almanark.models.wide import wide_panel
from almanark.operators.checks import Check, count_failures
from almanark.plans.findings import build_failure_report
from almanark.plans.warehouse import Warehouse
from almanark.session import run_concurrently
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize
from almanark.sources.seed import nullify_empty_strings

# Materialization type of each relation, in build order.
RELATION_KINDS = {
    "categories_indicateurs": "seed",
    "stg_indicateurs": "view",
    "int_indicateurs": "view",
    "dim_annee": "table",
    "dim_pays": "table",
    "dim_indicateur": "table",
    "fact_valeurs": "table",
    "fct_indicateurs_ml": "table",
}


@dataclass(frozen=True)
class Outcome:
    """Build status of one relation: ``ok``, ``failed``, or ``skipped`` with no counts."""

    relation: str
    kind: str
    status: str = "skipped"
    row_count: int | None = None
    failed_checks: int | None = None


def build_warehouse(
    raw: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    checks: Sequence[Check] = DECLARED_CHECKS,
    strict_years: bool = False,
) -> list[Outcome]:
    """Write the lookup table, publish the two panels as views, overwrite the five marts and validate them all.

    A failed check on the long panel skips all downstream models, and one on the wide panel skips the
    features. Nothing is rolled back, and a skipped table keeps its previous contents. The
    ``check_failures`` table is overwritten with this build's failed checks and the rows that violate them.
    """
    report_bad_years(raw, strict_years)
    relations, results, failure_counts = {}, {}, {}

    def run_checks(*names: str, **known_row_counts: int) -> None:
        model_checks = [check for check in checks if check.model in names]
        models_to_count = [name for name in names if name not in known_row_counts]
        check_counts, row_counts = count_failures(
            model_checks, relations, sized=models_to_count
        )
        failure_counts.update(
            (check, count)
            for check, count in zip(model_checks, check_counts, strict=True)
            if count
        )
        for name, n_rows in [
            *zip(models_to_count, row_counts, strict=True),
            *known_row_counts.items(),
        ]:
            n_failed = sum(check.model == name for check in failure_counts)
            results[name] = Outcome(
                name,
                RELATION_KINDS[name],
                "failed" if n_failed else "ok",
                n_rows,
                n_failed,
            )

    # The views remain queries over the log; checks and models share one materialized copy to avoid recomputation.
    panel_view = warehouse.publish_view("stg_indicateurs", long_panel(raw))
    load_lookup = partial(
        warehouse.publish_table, "categories_indicateurs", nullify_empty_strings(lookup)
    )
    store_panel = partial(warehouse.table("built_panel").replace, panel_view)
    lookup, panel = run_concurrently(warehouse.spark, [load_lookup, store_panel])
    relations |= {"categories_indicateurs": lookup, "stg_indicateurs": panel}
    # A single scan of the panel provides its row count and the input for all three dimensions.
    members = materialize(dimension_members(panel))
    run_checks(
        *relations, stg_indicateurs=members.agg(zeroifnull(F.sum("n_rows"))).first()[0]
    )

    def build_features() -> dict[str, DataFrame]:
        warehouse.publish_view("int_indicateurs", wide_panel(panel_view))
        relations["int_indicateurs"] = wide_panel(panel)
        run_checks("int_indicateurs")
        passed = results["int_indicateurs"].status == "ok"
        return (
            {"fct_indicateurs_ml": store_features(panel, warehouse)} if passed else {}
        )

    if results["stg_indicateurs"].status == "ok":
        build_star = partial(store_star, panel, lookup, warehouse, members)
        star_models, feature_models = run_concurrently(
            warehouse.spark, [build_star, build_features]
        )
        relations |= star_models | feature_models
        run_checks(*star_models, *feature_models)

    warehouse.table("check_failures").replace(
        build_failure_report(failure_counts, relations)
    )
    return fill_skipped_results(results)


def store_star(
    panel: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    members: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the four tables from :func:`build_star_models` concurrently, and return them by name."""
    models = build_star_models(panel, lookup, members)
    tables = run_concurrently(
        warehouse.spark,
        (partial(warehouse.publish_table, *model) for model in models.items()),
    )
    return dict(zip(models, tables, strict=True))


def store_features(panel: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``fct_indicateurs_ml`` and the ``feature_inputs`` table used to refresh it incrementally."""
    inputs = warehouse.table("feature_inputs").replace(
        wide_panel(filter_feature_years(panel))
    )
    return warehouse.publish_table("fct_indicateurs_ml", feature_table(inputs))


def build_star_models(
    panel: DataFrame, lookup: DataFrame, members: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the four star schema tables by name, dimensions first.

    If ``members`` is given, the dimensions read it instead of the full panel.
    """
    members = panel if members is None else members
    return {
        "dim_annee": year_dimension(members),
        "dim_pays": country_dimension(members),
        "dim_indicateur": indicator_dimension(members, lookup),
        "fact_valeurs": fact_table(panel),
    }


def build_working_models(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Return the panels and star schema tables by name, for jobs that reuse them without publishing them.

    The dimensions are materialized first, so that joins to them are planned with accurate size statistics.
    """
    panel = materialize(long_panel(raw))
    star_models = build_star_models(panel, lookup)
    tables = run_concurrently(
        raw.sparkSession,
        (partial(materialize, star_models[name]) for name in DIMENSION_KEYS),
    )
    dimensions = dict(zip(DIMENSION_KEYS, tables, strict=True))
    return {
        "stg_indicateurs": panel,
        "int_indicateurs": wide_panel(panel),
        **star_models,
        **dimensions,
    }


def fill_skipped_results(results: dict[str, Outcome]) -> list[Outcome]:
    """Return a result for every relation in build order, marking those without one as skipped."""
    return [
        results.get(name, Outcome(name, kind)) for name, kind in RELATION_KINDS.items()
    ]


def build_results_to_df(spark: SparkSession, results: Sequence[Outcome]) -> DataFrame:
    """Convert build results to a DataFrame."""
    schema = "relation string, kind string, status string, row_count bigint, failed_checks bigint"
    return create_literal_df(spark, map(astuple, results), schema)
