"""The 27 data quality checks that the models must pass."""

from almanark.catalogue import CATEGORIES
from almanark.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from almanark.schemas import COUNTRY_YEAR_KEY, FACT_KEY, OBSERVATION_KEY

# The surrogate key and natural key of each dimension.
DIMENSION_KEYS = {
    "dim_annee": ("annee_id", "annee"),
    "dim_pays": ("pays_id", "countryiso3code"),
    "dim_indicateur": ("indicateur_id", "indicator_code"),
}

DECLARED_CHECKS: tuple[Check, ...] = (
    *(NotNull("stg_indicateurs", column) for column in OBSERVATION_KEY),
    *(NotNull("int_indicateurs", column) for column in COUNTRY_YEAR_KEY),
    *(
        NotNull(model, column)
        for model, keys in DIMENSION_KEYS.items()
        for column in keys
    ),
    *(
        Unique(model, column)
        for model, keys in DIMENSION_KEYS.items()
        for column in keys
    ),
    NotNull("dim_pays", "country_name"),
    AcceptedValues("dim_indicateur", "categorie", CATEGORIES),
    *(NotNull("fact_valeurs", column) for column in (*FACT_KEY, "valeur")),
    UniqueCombination("fact_valeurs", FACT_KEY),
    *(
        Relationship("fact_valeurs", key, model, key)
        for model, (key, _) in DIMENSION_KEYS.items()
    ),
)
