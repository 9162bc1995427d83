"""DuckDB SQL equivalents of the queries in :mod:`almanark.queries.ingestion`."""

from almanark.queries.warehouse_sql import ALL_VERSIONS, CURRENT_VERSIONS, USABLE

VALIDATED_PAGES = """
SELECT * EXCLUDE (doc), if(verdict = 'ok', doc, NULL) AS doc,
       CASE WHEN verdict = 'ok' AND json_type(doc, '$[0].pages') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$[0].pages' AS BIGINT) END AS pages,
       CASE WHEN verdict = 'ok' AND json_type(doc, '$[0].total') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$[0].total' AS BIGINT) END AS total,
       CASE WHEN verdict = 'ok' THEN json_array_length(doc, '$[1]')::BIGINT END AS n_records
FROM (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'not_json'
                   WHEN json_exists(doc, '$[0].total') AND json_type(doc, '$[1]') = 'ARRAY' THEN 'ok'
                   ELSE 'bad_shape' END AS verdict
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages)
)
"""

PAGE_ENVELOPE_PARSE = f"SELECT run_at, code, page, verdict, pages, total, n_records FROM ({VALIDATED_PAGES})"

REQUESTED_PAGES = f"""
WITH RECURSIVE judged AS MATERIALIZED ({VALIDATED_PAGES}),
requests AS (
    SELECT DISTINCT run_at, code, 1 AS page FROM judged
    UNION ALL
    SELECT run_at, code, page + 1 FROM requests JOIN judged USING (run_at, code, page)
    WHERE verdict = 'ok' AND page < pages
)
SELECT *, bool_and(verdict IS NOT DISTINCT FROM 'ok') OVER (PARTITION BY run_at, code) AS complete
FROM requests LEFT JOIN judged USING (run_at, code, page)
"""

PAGED_API_SCAN = f"""
SELECT run_at, code, page, code || '?format=json&per_page=20000&page=' || page AS request, status,
       strlen(body) AS body_bytes
FROM ({REQUESTED_PAGES})
"""

RECONCILE_ROW_COUNTS = f"""
SELECT run_at, code,
       CASE WHEN NOT complete THEN 'failed' WHEN announced <> received THEN 'mismatch' ELSE 'ok' END AS outcome,
       failed_page, announced, received
FROM (
    SELECT run_at, code, complete, max(page) FILTER (NOT complete) AS failed_page,
           arg_min(total, page) FILTER (complete) AS announced,
           coalesce(sum(n_records) FILTER (complete), 0)::BIGINT AS received
    FROM ({REQUESTED_PAGES}) GROUP BY ALL
)
"""

RECORD_FIELDS = "indicator_id, indicator_name, country_name, countryiso3code, date, value, obs_status"

RECORDS = f"""
SELECT *, record ->> '$.indicator.id' AS indicator_id, record ->> '$.indicator.value' AS indicator_name,
       record ->> '$.country.value' AS country_name, record ->> '$.countryiso3code' AS countryiso3code,
       record ->> '$.date' AS date,
       CASE WHEN isfinite(TRY_CAST(record ->> '$.value' AS DOUBLE))
            THEN TRY_CAST(record ->> '$.value' AS DOUBLE) END AS value,
       record ->> '$.obs_status' AS obs_status
FROM (
    SELECT run_at, code, page, unnest(range(1, n_records + 1))::INTEGER AS position,
           unnest(json_extract(doc, '$[1][*]')) AS record
    FROM ({REQUESTED_PAGES}) WHERE complete
)
"""

FETCH_INDICATORS = (
    f"SELECT run_at, code, page, position, {RECORD_FIELDS} FROM ({RECORDS})"
)

JSON_LOAD_INFERRED = f"""
WITH RECURSIVE nodes (field, node) AS (
    SELECT NULL::VARCHAR, record FROM ({RECORDS})
    UNION ALL
    SELECT concat_ws('.', field, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT field,
       CASE WHEN bool_and(type = 'BOOLEAN') THEN 'boolean' WHEN bool_and(type LIKE '%BIGINT') THEN 'integer'
            WHEN bool_and(type LIKE '%BIGINT' OR type = 'DOUBLE') THEN 'float'
            WHEN bool_and(type = 'ARRAY') THEN 'array' ELSE 'string' END AS kind,
       count(*) AS n_values
FROM (SELECT field, json_type(node) AS type FROM nodes)
WHERE field IS NOT NULL AND type NOT IN ('OBJECT', 'NULL') GROUP BY field
"""


def _with_payload(records_sql: str) -> str:
    """Wrap a query to add a ``payload`` column containing the canonical JSON of each ``record``.

    Only handles records up to two levels deep with plain decimal numbers; the fingerprint tests cover other cases.
    """
    return rf"""
WITH records AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({records_sql})),
members AS (SELECT id, unnest(json_keys(record)) AS name, unnest(json_extract(record, '$.*')) AS node FROM records),
spaced AS (
    SELECT id, '{{' || string_agg(to_json(name) || ': ' || CASE WHEN json_type(node) = 'OBJECT'
        THEN '{{' || coalesce(array_to_string(
            [to_json(k) || ': ' || coalesce((node -> k)::VARCHAR, 'null') FOR k IN list_sort(json_keys(node))],
            ', '), '') || '}}'
        ELSE coalesce(node::VARCHAR, 'null') END, ', ' ORDER BY name) || '}}' AS text
    FROM members GROUP BY id
),
escaped AS (
    SELECT records.*, array_to_string([
        CASE WHEN unicode(c) < 128 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
        FOR c IN regexp_extract_all(coalesce(text, record::VARCHAR, 'null'), '[[:ascii:]]+|.')], '') AS payload
    FROM records LEFT JOIN spaced USING (id)
)
SELECT * FROM escaped
"""


FINGERPRINTED_RECORDS = f"""
SELECT sha256(payload) AS row_hash, run_at, payload, {RECORD_FIELDS} FROM ({_with_payload(RECORDS)})
"""

INCREMENTAL_INGEST = f"""
SELECT row_hash, run_at AS inserted_at, {RECORD_FIELDS}
FROM ({FINGERPRINTED_RECORDS}) ANTI JOIN raw_data USING (row_hash)
QUALIFY run_at = min(run_at) OVER (PARTITION BY row_hash)
"""

FIRST_INGEST = f"""
WITH records AS (
    SELECT run_at, run_at = min(run_at) OVER (PARTITION BY row_hash) AS new FROM ({FINGERPRINTED_RECORDS})
),
runs AS (
    SELECT run_at, count(new) AS fetched, count(*) FILTER (new) AS appended
    FROM (SELECT DISTINCT run_at FROM api_pages) LEFT JOIN records USING (run_at) GROUP BY run_at
)
SELECT *, (sum(appended) OVER (ORDER BY run_at))::BIGINT AS log_rows,
       CASE WHEN fetched = 0 THEN 'failed' WHEN appended = 0 THEN 'unchanged' ELSE 'appended' END AS outcome
FROM runs
"""

INGEST_RESTART = f"""
SELECT inserted_at, count(*) AS n_rows, count(DISTINCT row_hash) AS n_hashes
FROM (SELECT row_hash, inserted_at FROM raw_data UNION ALL SELECT row_hash, inserted_at FROM ({INCREMENTAL_INGEST}))
GROUP BY inserted_at
"""

RECENT_HASHES_TOPK = """
SELECT row_hash, count(*) AS n_rows, max(inserted_at) AS last_inserted_at
FROM (SELECT row_hash, inserted_at FROM raw_data ORDER BY inserted_at DESC, row_hash LIMIT 300000)
GROUP BY row_hash
"""

_LOGGED_RECORDS = """
SELECT DISTINCT row_hash, inserted_at, json_object(
    'indicator', indicator, 'country', country, 'countryiso3code', countryiso3code, 'date', date,
    'value', regexp_replace(value::VARCHAR, '[.]0$', ending)::JSON, 'obs_status', obs_status
) AS record
FROM raw_data, unnest(['', '.0']) AS endings (ending)
"""

FINGERPRINT_AUDIT = f"""
SELECT inserted_at, count(*) AS n_rows, count(*) FILTER (NOT sound) AS n_altered
FROM raw_data JOIN (
    SELECT row_hash, inserted_at, bool_or(sha256(payload) = row_hash) AS sound
    FROM ({_with_payload(_LOGGED_RECORDS)}) GROUP BY ALL
) USING (row_hash, inserted_at)
GROUP BY inserted_at
"""

_OBSERVATION_KEY_COLUMNS = "countryiso3code AS pays_code, TRY_CAST(date AS BIGINT) AS annee, indicator_id AS indicateur_code"

MISSED_REVERSIONS = f"""
WITH served AS (
    SELECT DISTINCT ON (pays_code, annee, indicateur_code) {_OBSERVATION_KEY_COLUMNS}, run_at, value AS served_value
    FROM ({RECORDS}) WHERE {USABLE} ORDER BY run_at DESC, value DESC NULLS LAST
),
stored AS (
    SELECT DISTINCT ON (pays_code, annee, indicateur_code) * FROM (
        SELECT pays_code, annee, indicateur_code, valeur, inserted_at FROM ({ALL_VERSIONS})
        UNION ALL SELECT {_OBSERVATION_KEY_COLUMNS}, value, inserted_at FROM ({INCREMENTAL_INGEST}) WHERE {USABLE}
    ) ORDER BY inserted_at DESC, valeur DESC NULLS LAST
)
SELECT a.*, b.valeur AS stored_value
FROM served a LEFT JOIN stored b
  ON a.pays_code = b.pays_code AND a.annee = b.annee AND a.indicateur_code IS NOT DISTINCT FROM b.indicateur_code
WHERE served_value IS DISTINCT FROM b.valeur
"""

VANISHED_OBSERVATIONS = f"""
WITH served AS MATERIALIZED (SELECT {_OBSERVATION_KEY_COLUMNS} FROM ({RECORDS}) WHERE {USABLE}),
spans AS (SELECT indicateur_code, min(annee) AS low, max(annee) AS high FROM served GROUP BY 1)
SELECT pays_code, annee, indicateur_code, valeur, inserted_at
FROM ({CURRENT_VERSIONS}) panel JOIN spans USING (indicateur_code)
ANTI JOIN served USING (pays_code, annee, indicateur_code)
WHERE annee BETWEEN low AND high
"""
