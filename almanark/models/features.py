"""The machine learning feature table: measures, spending shares, lagged income and income growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, log

from almanark.functions.arithmetic import percent_change, safe_divide
from almanark.models.wide import select_measures
from almanark.schemas import COUNTRY_YEAR_KEY

FIRST_YEAR, LAST_YEAR = 2000, 2023

INCOME = "PIB_par_habitant"
PREVIOUS_INCOME = "PIB_par_habitant_n1"
GROWTH = "croissance_pib_hab_pct"
LOG_INCOME = "log_income"

# Measures passed through unchanged from the wide panel to the feature table.
COPIED = (
    "PIB",
    INCOME,
    "Population",
    "Esperance_vie",
    "Chomage",
    "Inflation",
    "Acces_electricite",
    "Alphabetisation_adultes",
)

# Maps each GDP share column to its source percentage column.
SHARES = {
    "part_sante_pib": "Depense_de_sante",
    "part_education_pib": "Depense_publique_education",
}

FEATURES = (*COPIED, *SHARES, PREVIOUS_INCOME, GROWTH)


def feature_table(wide_df: DataFrame) -> DataFrame:
    """Build ``fct_indicateurs_ml``: one row per country and year with a non-null GDP per capita.

    Step order matters. Years are filtered first, so the lag never reads from before the first year.
    Rows with null income are dropped last, so they make the following year's lag null.
    """
    features_df = with_growth(
        with_previous_income(with_shares(filter_feature_years(wide_df)))
    )
    id_columns = [
        name for name in ("pays_code", "pays_nom", "annee") if name in wide_df.columns
    ]
    return features_df.filter(col(INCOME).isNotNull()).select(*id_columns, *FEATURES)


def select_features(versions_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute selected pass-through measures and shares for all feature table rows from the flattened log.

    These features need no lag, so the window is skipped and other indicators are filtered out at the scan.
    """
    source_measures = dict.fromkeys(
        [INCOME, *(SHARES.get(name, name) for name in feature_names)]
    )
    wide_df = select_measures(filter_feature_years(versions_df), list(source_measures))
    return (
        with_shares(wide_df)
        .filter(col(INCOME).isNotNull())
        .select(*COUNTRY_YEAR_KEY, *feature_names)
    )


def filter_feature_years(df: DataFrame) -> DataFrame:
    """Filter rows to the feature table's year range."""
    return df.filter(col("annee").between(FIRST_YEAR, LAST_YEAR))


def with_shares(wide_df: DataFrame) -> DataFrame:
    """Add health and education spending as fractions of GDP, where the source percentage column exists."""
    available = {
        share: percent
        for share, percent in SHARES.items()
        if percent in wide_df.columns
    }
    return wide_df.withColumns(
        {share: safe_divide(col(percent), 100) for share, percent in available.items()}
    )


def with_previous_income(wide_df: DataFrame) -> DataFrame:
    """Add income lagged by one row per country, skipping years that have no row."""
    return wide_df.withColumn(
        PREVIOUS_INCOME,
        lag(INCOME).over(Window.partitionBy("pays_code").orderBy("annee")),
    )


def with_growth(df: DataFrame) -> DataFrame:
    """Add the percentage change from the lagged income."""
    return df.withColumn(GROWTH, percent_change(col(INCOME), col(PREVIOUS_INCOME)))


def with_log_income(features_df: DataFrame) -> DataFrame:
    """Add the natural logarithm of income, or null where income is not positive."""
    return features_df.withColumn(LOG_INCOME, log(INCOME))
