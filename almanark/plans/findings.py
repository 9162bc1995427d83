"""Reporting of rows that fail data quality checks, by country, year and indicator."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from almanark.models.star import fact_keys
from almanark.operators.checks import Check, Relations
from almanark.operators.joins import union_all
from almanark.schemas import OBSERVATION_KEY
from almanark.sources.literals import create_literal_df

_REPORT_SCHEMA = (
    "model string, check_name string, column_name string, failures bigint, "
    "pays_code string, annee bigint, indicateur_code string, bad_value string, n_rows bigint"
)

# Maps dimension code columns to their names in the panel.
_PANEL_COLUMN_MAPPING = {
    "countryiso3code": "pays_code",
    "indicator_code": "indicateur_code",
}


def build_failure_report(
    failure_counts: Mapping[Check, int], built_relations: Relations
) -> DataFrame:
    """Report each failed check's failure count, and the ``n_rows`` that violate it per observation and ``bad_value``.

    The fact table's keys are hashes, so its natural keys come from the panel it was built from.
    """
    panel = built_relations["stg_indicateurs"]
    relations = {
        **built_relations,
        "fact_valeurs": panel.dropna(subset="valeur").select("*", *fact_keys()),
    }

    def summarize_failures(check: Check) -> DataFrame:
        violations = check.offenders(relations).withColumnsRenamed(
            _PANEL_COLUMN_MAPPING
        )
        key_cols = [name for name in OBSERVATION_KEY if name in violations.columns]
        metadata = {
            "model": check.model,
            "check_name": check.name,
            "column_name": check.column,
            "failures": failure_counts[check],
        }
        violation_counts = violations.groupBy(*key_cols, "bad_value").agg(
            count("*").alias("n_rows")
        )
        return violation_counts.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )

    return union_all(
        [
            create_literal_df(panel.sparkSession, [], _REPORT_SCHEMA),
            *map(summarize_failures, failure_counts),
        ]
    )
