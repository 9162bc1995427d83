"""DuckDB SQL equivalents of the final results of :mod:`almanark.queries.streams`."""

from almanark.queries.history_sql import LOAD_VERSIONS
from almanark.queries.ingestion_sql import (
    INCREMENTAL_INGEST,
    RECORD_FIELDS,
    REQUESTED_PAGES,
)
from almanark.queries.warehouse_sql import CURRENT_VERSIONS, MODELS

STREAM_PAGE_INGEST = (
    f"SELECT DISTINCT row_hash, {RECORD_FIELDS} FROM ({INCREMENTAL_INGEST})"
)

STREAM_FETCH_COMPLETION = f"""
SELECT run_at, code,
       CASE WHEN complete THEN 'complete' WHEN bool_or(verdict IS NULL) THEN 'waiting' ELSE 'failed' END AS state,
       count(*) FILTER (verdict = 'ok') AS good_pages, coalesce(sum(n_records), 0)::BIGINT AS n_records,
       max(fetched_at) FILTER (verdict = 'ok') AS last_fetched_at
FROM ({REQUESTED_PAGES}) GROUP BY run_at, code, complete
"""

STREAM_FETCH_HEALTH = """
SELECT to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start, count(*) AS n_responses,
       count(*) FILTER (status IS NULL) AS n_timeouts, count(*) FILTER (status <> 200) AS n_http_errors,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY 1
"""

STREAM_CURRENT_PANEL = CURRENT_VERSIONS

STREAM_STAR_UPKEEP = f"""
WITH {MODELS}
SELECT f.*, countryiso3code, annee,
       (SELECT min(categorie) FROM dim_indicateur d WHERE d.indicateur_id = f.indicateur_id) AS categorie
FROM fact_valeurs f JOIN dim_pays USING (pays_id) JOIN dim_annee USING (annee_id)
"""

STREAM_REVISION_ALERTS = f"""
SELECT pays_code, annee, indicateur_code, inserted_at, if(valeur IS NULL, 'withdrawn', 'jump') AS kind,
       previous_valeur, valeur
FROM ({LOAD_VERSIONS})
WHERE previous_valeur IS NOT NULL AND (valeur IS NULL OR abs(valeur - previous_valeur) > 0.1 * abs(previous_valeur))
"""
