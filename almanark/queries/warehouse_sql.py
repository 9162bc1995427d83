"""DuckDB SQL equivalents of the queries in :mod:`almanark.queries.warehouse`."""

from almanark.catalogue import CATEGORIES, MEASURES


def as_of(sql: str, cutoff_date: str) -> str:
    """Rewrite the query to read only log rows inserted before 00:00 UTC on ``cutoff_date``."""
    return sql.replace(
        "FROM raw_data",
        f"FROM (FROM raw_data WHERE inserted_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')",
    )


USABLE = "countryiso3code <> '' AND regexp_full_match(date, '[0-9]{4}')"

ALL_VERSIONS = f"""
SELECT countryiso3code AS pays_code, country.value AS pays_nom, TRY_CAST(date AS BIGINT) AS annee,
       indicator.id AS indicateur_code, indicator.value AS indicateur_nom, value AS valeur, inserted_at
FROM raw_data WHERE {USABLE}
"""

CURRENT_VERSIONS = f"""
SELECT * FROM ({ALL_VERSIONS})
QUALIFY row_number() OVER (
    PARTITION BY pays_code, annee, indicateur_code
    ORDER BY inserted_at DESC, valeur DESC NULLS LAST, pays_nom DESC NULLS LAST, indicateur_nom DESC NULLS LAST
) = 1
"""

STG_INDICATEURS = f"SELECT * EXCLUDE (inserted_at) FROM ({CURRENT_VERSIONS})"

_PIVOT = ", ".join(
    f"max(valeur) FILTER (indicateur_code = '{code}') AS {name}"
    for name, code in MEASURES.items()
)

INT_INDICATEURS = f"""
SELECT pays_code, max(pays_nom) AS pays_nom, annee, {_PIVOT} FROM ({STG_INDICATEURS}) GROUP BY pays_code, annee
"""

DIM_ANNEE = (
    f"SELECT DISTINCT md5(annee::VARCHAR) AS annee_id, annee FROM ({STG_INDICATEURS})"
)

DIM_PAYS = f"""
SELECT md5(pays_code) AS pays_id, pays_code AS countryiso3code, max(pays_nom) AS country_name,
       NULL::VARCHAR AS region, NULL::VARCHAR AS income_level
FROM ({STG_INDICATEURS}) GROUP BY pays_code
"""

DIM_PAYS_ENRICHED = f"""
SELECT d.pays_id, d.countryiso3code, d.country_name, nullif(trim(r.region, ' '), '') AS region,
       nullif(trim(r.income_level, ' '), '') AS income_level, r.countryiso3code IS NOT NULL AS registered
FROM ({DIM_PAYS}) d LEFT JOIN country_register r ON d.countryiso3code = r.countryiso3code
"""

CSV_SEED_LOAD = """
SELECT nullif(indicator_code, '') AS indicator_code, nullif(categorie, '') AS categorie
FROM categories_indicateurs
"""

DIM_INDICATEUR = f"""
SELECT md5(code) AS indicateur_id, code AS indicator_code, indicator_name,
       coalesce(categorie, 'non_classe') AS categorie
FROM (SELECT indicateur_code AS code, max(indicateur_nom) AS indicator_name FROM ({STG_INDICATEURS}) GROUP BY 1)
LEFT JOIN ({CSV_SEED_LOAD}) seed ON code = seed.indicator_code
WHERE code IS NOT NULL
"""

FACT_VALEURS = f"""
SELECT md5(pays_code) AS pays_id, md5(annee::VARCHAR) AS annee_id, md5(indicateur_code) AS indicateur_id, valeur
FROM ({STG_INDICATEURS}) WHERE valeur IS NOT NULL
"""

FCT_INDICATEURS_ML = f"""
WITH lagged AS (
    SELECT *, lag(PIB_par_habitant) OVER (PARTITION BY pays_code ORDER BY annee) AS previous
    FROM ({INT_INDICATEURS}) WHERE annee BETWEEN 2000 AND 2023
)
SELECT pays_code, pays_nom, annee, PIB, PIB_par_habitant, Population, Esperance_vie, Chomage, Inflation,
       Acces_electricite, Alphabetisation_adultes, Depense_de_sante / 100 AS part_sante_pib,
       Depense_publique_education / 100 AS part_education_pib, previous AS PIB_par_habitant_n1,
       CASE WHEN isfinite(growth) THEN growth END AS croissance_pib_hab_pct
FROM (SELECT *, (PIB_par_habitant - previous) / nullif(previous, 0) * 100 AS growth FROM lagged)
WHERE PIB_par_habitant IS NOT NULL
"""

STAR_JOIN_EXPORT = f"""
SELECT countryiso3code, country_name, annee, indicator_code, indicator_name, categorie, valeur
FROM ({FACT_VALEURS}) f JOIN ({DIM_PAYS}) p USING (pays_id) JOIN ({DIM_ANNEE}) a USING (annee_id)
JOIN ({DIM_INDICATEUR}) i USING (indicateur_id)
"""

CATEGORY_YEAR_COVERAGE = f"""
SELECT ['category_year', 'category', 'year', 'total'][grouping(categorie, annee) + 1] AS level, categorie, annee,
       count(DISTINCT (countryiso3code, annee, indicator_code)) AS n_facts,
       count(DISTINCT countryiso3code) AS n_countries, count(DISTINCT indicator_code) AS n_indicators
FROM ({STAR_JOIN_EXPORT}) GROUP BY CUBE (categorie, annee) HAVING count(*) > 0
"""

MODELS = f"""
stg_indicateurs AS MATERIALIZED ({STG_INDICATEURS}), int_indicateurs AS MATERIALIZED ({INT_INDICATEURS}),
dim_annee AS MATERIALIZED ({DIM_ANNEE}), dim_pays AS MATERIALIZED ({DIM_PAYS}),
dim_indicateur AS MATERIALIZED ({DIM_INDICATEUR}), fact_valeurs AS MATERIALIZED ({FACT_VALEURS}),
fct_indicateurs_ml AS ({FCT_INDICATEURS_ML})
"""

UNIQUE_COLUMNS = {
    "dim_annee": ("annee_id", "annee"),
    "dim_pays": ("pays_id", "countryiso3code"),
    "dim_indicateur": ("indicateur_id", "indicator_code"),
}

_FILLED_COLUMNS = {
    "stg_indicateurs": ("pays_code", "annee", "indicateur_code"),
    "int_indicateurs": ("pays_code", "annee"),
    "dim_annee": ("annee_id", "annee"),
    "dim_pays": ("pays_id", "countryiso3code", "country_name"),
    "dim_indicateur": ("indicateur_id", "indicator_code"),
    "fact_valeurs": ("pays_id", "annee_id", "indicateur_id", "valeur"),
}

_FAILURE_COUNTS = [
    *(
        f"SELECT '{model}', 'not_null', '{column}', count(*) FROM {model} WHERE {column} IS NULL"
        for model, columns in _FILLED_COLUMNS.items()
        for column in columns
    ),
    *(
        f"""SELECT '{model}', 'unique', '{column}', count(*)
            FROM (SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1)"""
        for model, columns in UNIQUE_COLUMNS.items()
        for column in columns
    ),
    *(
        f"""SELECT 'fact_valeurs', 'relationships', '{key}', count({key})
            FROM fact_valeurs ANTI JOIN {model} USING ({key})"""
        for model, (key, _) in UNIQUE_COLUMNS.items()
    ),
    f"""SELECT 'dim_indicateur', 'accepted_values', 'categorie', count(DISTINCT categorie) FROM dim_indicateur
        WHERE categorie NOT IN {CATEGORIES}""",
    """SELECT 'fact_valeurs', 'unique_combination', 'pays_id,annee_id,indicateur_id', count(*)
       FROM (SELECT 1 FROM fact_valeurs GROUP BY pays_id, annee_id, indicateur_id HAVING count(*) > 1)""",
]

CHECKED_MODELS = f"""
{MODELS}, checks (model, check_name, column_name, failures) AS ({" UNION ALL ".join(_FAILURE_COUNTS)})
"""

WAREHOUSE_BUILD = f"""
WITH {CHECKED_MODELS},
relations (relation, kind, n_rows, gates) AS (
    SELECT 'categories_indicateurs', 'seed', count(*), [] FROM categories_indicateurs
    UNION ALL SELECT 'stg_indicateurs', 'view', count(*), [] FROM stg_indicateurs
    UNION ALL SELECT 'int_indicateurs', 'view', count(*), ['stg_indicateurs'] FROM int_indicateurs
    UNION ALL SELECT 'dim_annee', 'table', count(*), ['stg_indicateurs'] FROM dim_annee
    UNION ALL SELECT 'dim_pays', 'table', count(*), ['stg_indicateurs'] FROM dim_pays
    UNION ALL SELECT 'dim_indicateur', 'table', count(*), ['stg_indicateurs'] FROM dim_indicateur
    UNION ALL SELECT 'fact_valeurs', 'table', count(*), ['stg_indicateurs'] FROM fact_valeurs
    UNION ALL SELECT 'fct_indicateurs_ml', 'table', count(*), ['stg_indicateurs', 'int_indicateurs']
              FROM fct_indicateurs_ml
),
judged AS (
    SELECT *, (SELECT count(*) FROM checks WHERE failures > 0 AND model = relation) AS n_failed,
           EXISTS (SELECT 1 FROM checks WHERE failures > 0 AND list_contains(gates, model)) AS skipped
    FROM relations
)
SELECT relation, kind, CASE WHEN skipped THEN 'skipped' WHEN n_failed > 0 THEN 'failed' ELSE 'ok' END AS status,
       if(skipped, NULL, n_rows) AS row_count, if(skipped, NULL, n_failed) AS failed_checks
FROM judged
"""

# Given the model definitions above, these are the only checks that can fail.
BUILD_FAILURE_REPORT = f"""
WITH {CHECKED_MODELS},
offenders (model, check_name, column_name, pays_code, annee, indicateur_code, bad_value) AS (
    SELECT 'stg_indicateurs', 'not_null', 'indicateur_code', pays_code, annee, indicateur_code, NULL
    FROM stg_indicateurs WHERE indicateur_code IS NULL
    UNION ALL
    SELECT 'dim_pays', 'not_null', 'country_name', countryiso3code, NULL, NULL, NULL
    FROM dim_pays WHERE country_name IS NULL
    UNION ALL
    SELECT 'dim_indicateur', 'unique', unnest(['indicateur_id', 'indicator_code']), NULL, NULL, indicator_code,
           unnest([indicateur_id, indicator_code])
    FROM (FROM dim_indicateur QUALIFY count(*) OVER (PARTITION BY indicator_code) > 1)
    UNION ALL
    SELECT 'dim_indicateur', 'accepted_values', 'categorie', NULL, NULL, indicator_code, categorie FROM dim_indicateur
    WHERE categorie NOT IN {CATEGORIES}
)
SELECT model, check_name, column_name, failures, pays_code, annee, indicateur_code, bad_value, count(*) AS n_rows
FROM checks JOIN offenders USING (model, check_name, column_name)
WHERE model = 'stg_indicateurs' OR NOT EXISTS (FROM offenders WHERE model = 'stg_indicateurs')
GROUP BY ALL
"""

WAREHOUSE_PUBLISH = f"""
SELECT relation, if(kind = 'view', 'view', 'table') AS kind, row_count AS rows_before,
       CASE relation WHEN 'stg_indicateurs' THEN (SELECT count(*) FROM ({STG_INDICATEURS}))
                     WHEN 'int_indicateurs' THEN (SELECT count(*) FROM ({INT_INDICATEURS}))
                     ELSE row_count END AS rows_after
FROM ({as_of(WAREHOUSE_BUILD, "2026-01-01")}) WHERE status <> 'skipped'
UNION ALL
SELECT 'raw_data', 'table', ({as_of("SELECT count(*) FROM raw_data", "2026-01-01")}), count(*) FROM raw_data
"""
