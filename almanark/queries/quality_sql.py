"""DuckDB SQL equivalents of the queries in :mod:`almanark.queries.quality`."""

from almanark.queries.warehouse_sql import (
    CHECKED_MODELS,
    CURRENT_VERSIONS,
    FCT_INDICATEURS_ML,
    INT_INDICATEURS,
    MODELS,
    STG_INDICATEURS,
    UNIQUE_COLUMNS,
)

QUALITY_REPORT = f"WITH {CHECKED_MODELS} SELECT *, failures = 0 AS passed FROM checks"

STAGING_REJECTS = """
SELECT row_hash, inserted_at, countryiso3code, date, indicator.id AS indicator_id,
       CASE WHEN countryiso3code IS NULL THEN 'null_country' WHEN countryiso3code = '' THEN 'empty_country'
            WHEN date IS NULL THEN 'null_date' WHEN NOT regexp_full_match(date, '[0-9]{4}') THEN 'bad_year'
       END AS reason
FROM raw_data WHERE reason IS NOT NULL
"""

_SEVERITIES = {
    "error": ("pays_code", "annee", "indicateur_code"),
    "warn": ("pays_nom", "indicateur_nom", "valeur"),
}

CHECK_NOT_NULL = f"WITH panel AS MATERIALIZED ({STG_INDICATEURS}) " + " UNION ALL ".join(
    f"""SELECT pays_code, annee, indicateur_code, '{column}' AS column_name, '{severity}' AS severity
        FROM panel WHERE {column} IS NULL"""
    for severity, columns in _SEVERITIES.items()
    for column in columns
)

_UNIQUE_KEYS = {
    **UNIQUE_COLUMNS,
    "raw_data": ("row_hash",),
    "categories_indicateurs": ("indicator_code",),
}

CHECK_UNIQUE = f"WITH {MODELS} " + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows
        FROM {model} GROUP BY {column} HAVING count({column}) > 1"""
    for model, columns in _UNIQUE_KEYS.items()
    for column in columns
)

CHECK_UNIQUE_COMBINATION = """
SELECT countryiso3code, date, indicator.id AS indicator_id, inserted_at, count(*) AS n_rows,
       count(DISTINCT value) + (count(value) < count(*))::BIGINT AS n_values
FROM raw_data GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
WITH {MODELS}
SELECT categorie, count(*) AS n_rows, (
    SELECT count(*) FROM fact_valeurs
    WHERE indicateur_id IN (SELECT indicateur_id FROM dim_indicateur WHERE categorie = d.categorie)
) AS n_facts
FROM dim_indicateur d
WHERE categorie NOT IN ('economie', 'demographie', 'sante', 'education', 'environnement', 'non_classe')
GROUP BY categorie
"""

CHECK_RELATIONSHIPS = f"""
WITH panel AS (SELECT pays_code, annee, indicateur_code FROM ({STG_INDICATEURS}))
SELECT *, 'pays_code' AS column_name FROM panel ANTI JOIN country_register ON pays_code = countryiso3code
UNION ALL
SELECT *, 'indicateur_code' FROM panel ANTI JOIN categories_indicateurs ON indicateur_code = indicator_code
WHERE indicateur_code IS NOT NULL
"""

COUNTRY_NAME_CONFLICTS = """
SELECT *, row_number() OVER (PARTITION BY pays_code ORDER BY last_seen DESC, pays_nom DESC) = 1 AS is_latest
FROM (
    SELECT countryiso3code AS pays_code, country.value AS pays_nom, count(*) AS n_rows,
           min(inserted_at) AS first_seen, max(inserted_at) AS last_seen
    FROM raw_data WHERE countryiso3code <> '' AND country.value IS NOT NULL GROUP BY 1, 2
)
QUALIFY count(*) OVER (PARTITION BY pays_code) > 1
"""

SEED_COVERAGE_AUDIT = f"""
SELECT indicator_code, coalesce(listed, 0) AS n_seed_rows, coalesce(observed, 0) AS n_observations,
       CASE WHEN listed IS NULL THEN 'missing' WHEN observed IS NULL THEN 'unused'
            WHEN listed > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT indicator_code, count(*) AS listed FROM categories_indicateurs GROUP BY 1) seed
FULL JOIN (SELECT indicateur_code AS indicator_code, count(*) AS observed FROM ({STG_INDICATEURS}) GROUP BY 1) panel
USING (indicator_code)
WHERE indicator_code IS NOT NULL
"""

INDICATOR_FRESHNESS = f"""
SELECT indicateur_code, max(inserted_at) AS last_loaded_at,
       (epoch_us((SELECT max(inserted_at) FROM raw_data)) - epoch_us(max(inserted_at))) // 86400000000
           AS days_behind,
       max(newest) AS latest_year, count(DISTINCT pays_code) FILTER (valeur IS NOT NULL) AS n_countries,
       count(valeur) FILTER (annee = newest) AS n_countries_latest
FROM (
    SELECT *, max(annee) FILTER (valeur IS NOT NULL) OVER (PARTITION BY indicateur_code) AS newest
    FROM ({CURRENT_VERSIONS})
)
GROUP BY indicateur_code
"""

GDP_IDENTITY_CHECK = f"""
SELECT pays_code, annee, PIB, Population, PIB_par_habitant, PIB / Population AS implied,
       (PIB_par_habitant - implied) / nullif(abs(implied), 0) * 100 AS gap_pct
FROM ({INT_INDICATEURS}) WHERE Population > 0 AND abs(PIB_par_habitant - implied) > 0.05 * abs(implied)
"""

FEATURE_TABLE_PROFILE = f"""
SELECT annee, feature, count(*) AS n_rows, count(*) - count(x) AS n_null, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM ({FCT_INDICATEURS_ML})
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (pays_code, pays_nom, annee))))
GROUP BY annee, feature
"""
