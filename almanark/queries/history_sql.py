"""DuckDB reference queries for :mod:`almanark.queries.history`."""

from almanark.queries.warehouse_sql import (
    ALL_VERSIONS,
    CURRENT_VERSIONS,
    FACT_VALEURS,
    FCT_INDICATEURS_ML,
    as_of,
)

FACT_MERGE = f"""
SELECT coalesce(a.pays_id, b.pays_id) AS pays_id, coalesce(a.annee_id, b.annee_id) AS annee_id,
       coalesce(a.indicateur_id, b.indicateur_id) AS indicateur_id,
       CASE WHEN a.valeur IS NULL THEN 'insert' WHEN b.valeur IS NULL THEN 'delete'
            WHEN a.valeur <> b.valeur THEN 'update' ELSE 'keep' END AS action,
       a.valeur AS old_valeur, b.valeur
FROM ({as_of(FACT_VALEURS, "2026-01-01")}) a FULL JOIN ({FACT_VALEURS}) b
  ON a.pays_id = b.pays_id AND a.annee_id = b.annee_id AND a.indicateur_id IS NOT DISTINCT FROM b.indicateur_id
"""

FEATURES_INCREMENTAL_REFRESH = f"""
SELECT pays_code, annee,
       CASE WHEN a.PIB_par_habitant IS NULL THEN 'insert' WHEN b.PIB_par_habitant IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       b.PIB_par_habitant, b.PIB_par_habitant_n1, b.croissance_pib_hab_pct
FROM ({as_of(FCT_INDICATEURS_ML, "2026-01-01")}) a FULL JOIN ({FCT_INDICATEURS_ML}) b USING (pays_code, annee)
WHERE a IS DISTINCT FROM b
"""

LOAD_ROLLBACK = f"""
SELECT pays_code, annee, indicateur_code,
       CASE WHEN max(inserted_at) FILTER (NOT bad) >= TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'superseded'
            WHEN bool_and(bad) THEN 'dropped' ELSE 'restored' END AS outcome,
       max(inserted_at) FILTER (NOT bad) AS inserted_at,
       first(valeur ORDER BY inserted_at DESC, valeur DESC NULLS LAST) AS old_valeur,
       first(valeur ORDER BY inserted_at DESC, valeur DESC NULLS LAST) FILTER (NOT bad) AS valeur
FROM (
    SELECT *, inserted_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
              AND inserted_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' AS bad
    FROM ({ALL_VERSIONS})
)
GROUP BY pays_code, annee, indicateur_code HAVING bool_or(bad)
"""

RAW_LOG_COMPACTION = """
WITH loads AS (
    SELECT countryiso3code, date, indicator.id AS indicator_id, inserted_at,
           list(row_hash ORDER BY row_hash) AS hashes, list(value ORDER BY row_hash) AS numbers
    FROM (SELECT DISTINCT * FROM raw_data) GROUP BY 1, 2, 3, 4
),
kept AS (
    SELECT * FROM loads
    QUALIFY hashes IS DISTINCT FROM lag(hashes) OVER (
        PARTITION BY countryiso3code, date, indicator_id ORDER BY inserted_at
    )
)
SELECT unnest(hashes) AS row_hash, inserted_at, countryiso3code, date, indicator_id, unnest(numbers) AS value
FROM kept
"""

PANEL_AS_OF = " UNION ALL ".join(
    f"""SELECT TIMESTAMPTZ '{day} 00:00:00+00' AS as_of, pays_code, annee, indicateur_code, valeur, inserted_at
        FROM ({as_of(CURRENT_VERSIONS, day)})"""
    for day in ("2025-01-01", "2025-07-01", "2026-01-01")
)

LOAD_VERSIONS = f"""
SELECT *, lag(valeur) OVER in_time AS previous_valeur, row_number() OVER in_time AS version
FROM (SELECT pays_code, annee, indicateur_code, inserted_at, max(valeur) AS valeur FROM ({ALL_VERSIONS}) GROUP BY ALL)
WINDOW in_time AS (PARTITION BY pays_code, annee, indicateur_code ORDER BY inserted_at)
"""

REVISION_HISTORY = f"""
SELECT pays_code, annee, indicateur_code, (row_number() OVER in_time)::INTEGER AS period_no, valeur,
       inserted_at AS valid_from, lead(inserted_at) OVER in_time AS valid_to
FROM ({LOAD_VERSIONS}) WHERE version = 1 OR valeur IS DISTINCT FROM previous_valeur
WINDOW in_time AS (PARTITION BY pays_code, annee, indicateur_code ORDER BY inserted_at)
"""

LOAD_CHANGE_SUMMARY = f"""
SELECT inserted_at, n_rows, count(*) FILTER (version = 1) AS n_new,
       count(valeur) FILTER (version > 1 AND previous_valeur IS NULL) AS n_filled,
       count(previous_valeur) FILTER (valeur IS NULL) AS n_withdrawn,
       count(*) FILTER (valeur <> previous_valeur) AS n_revised,
       count(*) FILTER (version > 1 AND valeur IS NOT DISTINCT FROM previous_valeur) AS n_unchanged
FROM (SELECT inserted_at, count(*) AS n_rows FROM raw_data GROUP BY 1) loads
LEFT JOIN ({LOAD_VERSIONS}) versions USING (inserted_at)
GROUP BY inserted_at, n_rows
"""

REVISION_SIZE_BY_INDICATOR = f"""
WITH observations AS (
    SELECT indicateur_code, first(valeur ORDER BY version) FILTER (valeur IS NOT NULL) AS original,
           last(valeur ORDER BY version) AS latest
    FROM ({LOAD_VERSIONS}) GROUP BY pays_code, annee, indicateur_code
)
SELECT indicateur_code, count(*) AS n_observations, count(*) FILTER (latest <> original) AS n_revised,
       count(*) FILTER (latest > original) AS n_upward, avg(pct) AS mean_abs_pct, max(pct) AS max_abs_pct
FROM (SELECT *, 100 * abs(nullif(latest, original) - original) / abs(nullif(original, 0)) AS pct FROM observations)
WHERE latest IS NOT NULL GROUP BY indicateur_code
"""
