"""DuckDB SQL equivalents of the queries in :mod:`almanark.queries.steps`."""

from almanark.queries.ingestion_sql import (
    FINGERPRINTED_RECORDS,
    INCREMENTAL_INGEST,
    RECONCILE_ROW_COUNTS,
    RECORD_FIELDS,
    RECORDS,
    REQUESTED_PAGES,
)
from almanark.queries.warehouse_sql import (
    ALL_VERSIONS,
    CSV_SEED_LOAD,
    CURRENT_VERSIONS,
    DIM_INDICATEUR,
    DIM_PAYS,
    INT_INDICATEURS,
    STG_INDICATEURS,
    USABLE,
)

DROP_FAILED_INDICATORS = (
    f"SELECT run_at, code, page FROM ({REQUESTED_PAGES}) WHERE complete"
)

CHECK_NOT_EMPTY = f"""
SELECT run_at, sum(received)::BIGINT AS n_records, n_records > 0 AS passed FROM ({RECONCILE_ROW_COUNTS}) GROUP BY 1
"""

UNION_INDICATORS = f"SELECT run_at, {RECORD_FIELDS} FROM ({RECORDS})"

ROW_FINGERPRINT = f"SELECT row_hash, run_at, payload FROM ({FINGERPRINTED_RECORDS})"

ANTI_JOIN_SEEN = f"SELECT inserted_at AS run_at, row_hash FROM ({INCREMENTAL_INGEST})"

STAMP_BATCH = f"SELECT row_hash, run_at AS inserted_at, {RECORD_FIELDS} FROM ({FINGERPRINTED_RECORDS})"

SCAN_OR_EMPTY = "SELECT 'adopted' AS state, count(*) AS n_rows FROM raw_data UNION ALL SELECT 'missing', 0"

TABLE_SCAN = """
SELECT row_hash, inserted_at, indicator.id AS indicator_id, indicator.value AS indicator_name,
       country.value AS country_name, countryiso3code, date, value, obs_status
FROM raw_data
"""

APPEND_SINK = TABLE_SCAN

MATERIALIZE_VIEW = f"SELECT annee, count(PIB_par_habitant) AS n_countries FROM ({INT_INDICATEURS}) GROUP BY 1"

MATERIALIZE_TABLE = INT_INDICATEURS

FILTER_VALID_KEYS = f"{TABLE_SCAN} WHERE {USABLE}"

STRICT_CAST = f"SELECT row_hash, date::BIGINT AS annee, value AS valeur FROM raw_data WHERE {USABLE}"

FLATTEN_RENAME = ALL_VERSIONS

LATEST_PER_KEY = CURRENT_VERSIONS

FILTER_NOT_NULL = f"""
SELECT pays_code, annee, indicateur_code, valeur FROM ({STG_INDICATEURS}) WHERE valeur IS NOT NULL
"""

SURROGATE_KEY = f"""
SELECT md5(pays_code) AS pays_id, md5(annee::VARCHAR) AS annee_id, md5(indicateur_code) AS indicateur_id, valeur
FROM ({STG_INDICATEURS})
"""

DISTINCT_VALUES = f"SELECT DISTINCT annee FROM ({STG_INDICATEURS})"

GROUP_ANY_LABEL = f"""
SELECT indicateur_code, max(indicateur_nom) AS indicateur_nom
FROM ({STG_INDICATEURS}) WHERE indicateur_code IS NOT NULL GROUP BY 1
"""

TYPED_NULL_COLUMNS = f"SELECT countryiso3code, region, income_level FROM ({DIM_PAYS})"

LEFT_JOIN_LOOKUP = f"""
SELECT indicateur_code, CASE WHEN indicator_code IS NOT NULL THEN coalesce(categorie, 'non_classe') END AS categorie
FROM ({GROUP_ANY_LABEL}) LEFT JOIN ({CSV_SEED_LOAD}) ON indicateur_code = indicator_code
"""

COALESCE_DEFAULT = (
    f"SELECT indicator_code AS indicateur_code, categorie FROM ({DIM_INDICATEUR})"
)

PIVOT_CONDITIONAL_MAX = f"SELECT * EXCLUDE (pays_nom) FROM ({INT_INDICATEURS})"

GROUP_MAX_LABEL = f"SELECT pays_code, pays_nom, annee FROM ({INT_INDICATEURS})"

FILTER_YEAR_RANGE = f"{PIVOT_CONDITIONAL_MAX} WHERE annee BETWEEN 2000 AND 2023"

SAFE_RATIO = f"""
SELECT pays_code, annee, max(valeur / 100) FILTER (indicateur_code = 'SH.XPD.CHEX.GD.ZS') AS part_sante_pib,
       max(valeur / 100) FILTER (indicateur_code = 'SE.XPD.TOTL.GD.ZS') AS part_education_pib
FROM ({STG_INDICATEURS}) WHERE indicateur_code IN ('SH.XPD.CHEX.GD.ZS', 'SE.XPD.TOTL.GD.ZS') GROUP BY 1, 2
"""

LAG_PREVIOUS = f"""
SELECT pays_code, annee, PIB_par_habitant,
       lag(PIB_par_habitant) OVER (PARTITION BY pays_code ORDER BY annee) AS PIB_par_habitant_n1
FROM ({FILTER_YEAR_RANGE})
"""

GROWTH_PCT = f"""
SELECT * EXCLUDE (growth), CASE WHEN isfinite(growth) THEN growth END AS croissance_pib_hab_pct FROM (
    SELECT *, (PIB_par_habitant - PIB_par_habitant_n1) / nullif(PIB_par_habitant_n1, 0) * 100 AS growth
    FROM ({LAG_PREVIOUS})
)
"""
