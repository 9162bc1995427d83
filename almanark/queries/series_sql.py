"""DuckDB SQL equivalents of the queries in :mod:`almanark.queries.series`."""

from almanark.queries.warehouse_sql import STG_INDICATEURS

PANEL = f"SELECT pays_code, indicateur_code, annee, valeur FROM ({STG_INDICATEURS})"
PANEL_VALUES = f"{PANEL} WHERE valeur IS NOT NULL"

_SERIES_WINDOW = "PARTITION BY pays_code, indicateur_code ORDER BY annee"
_SERIES_JOIN_CONDITION = "a.pays_code = b.pays_code AND a.indicateur_code IS NOT DISTINCT FROM b.indicateur_code"

GROWTH_ALL_INDICATORS = f"""
SELECT * REPLACE (CASE WHEN isfinite(growth_pct) THEN growth_pct END AS growth_pct) FROM (
    SELECT *, lag(annee) OVER ({_SERIES_WINDOW}) AS previous_annee, lag(valeur) OVER ({_SERIES_WINDOW}) AS previous_valeur,
           (valeur - previous_valeur) / nullif(previous_valeur, 0) * 100 AS growth_pct
    FROM ({PANEL})
) WHERE valeur IS NOT NULL
"""

LATEST_KNOWN_VALUE = f"""
SELECT *, max(annee) OVER (PARTITION BY indicateur_code) - annee AS years_behind
FROM ({PANEL_VALUES}) QUALIFY row_number() OVER ({_SERIES_WINDOW} DESC) = 1
"""

_DENSE_SERIES = f"""
SELECT *, max(annee) FILTER (valeur IS NOT NULL) OVER ({_SERIES_WINDOW}) AS year_before,
       min(annee) FILTER (valeur IS NOT NULL) OVER ({_SERIES_WINDOW} DESC) AS year_after,
       last_value(valeur IGNORE NULLS) OVER ({_SERIES_WINDOW}) AS value_before,
       last_value(valeur IGNORE NULLS) OVER ({_SERIES_WINDOW} DESC) AS value_after
FROM (
    SELECT a.*, b.valeur, b.annee IS NOT NULL AS has_row
    FROM (
        SELECT pays_code, indicateur_code, unnest(generate_series(min(annee), max(annee))) AS annee
        FROM ({PANEL_VALUES}) GROUP BY 1, 2
    ) a LEFT JOIN ({PANEL}) b ON {_SERIES_JOIN_CONDITION} AND a.annee = b.annee
)
"""

SERIES_GAPS = f"""
SELECT pays_code, indicateur_code, min(annee) AS gap_start, max(annee) AS gap_end,
       count(*) FILTER (has_row) AS n_null, count(*) FILTER (NOT has_row) AS n_absent
FROM ({_DENSE_SERIES}) WHERE valeur IS NULL GROUP BY pays_code, indicateur_code, year_before
"""

SERIES_GAP_FILL = f"""
SELECT pays_code, indicateur_code, annee, valeur IS NOT NULL AS observed, value_before AS carried,
       coalesce(
           valeur, value_before + (value_after - value_before) * (annee - year_before) / (year_after - year_before)
       ) AS interpolated
FROM ({_DENSE_SERIES})
"""

ROLLING_FIVE_YEAR_STATS = f"""
SELECT a.pays_code, a.indicateur_code, a.annee, count(b.valeur) AS n_values, avg(b.valeur) AS mean_value,
       min(b.valeur) AS min_value, max(b.valeur) AS max_value
FROM ({PANEL}) a JOIN ({PANEL}) b ON {_SERIES_JOIN_CONDITION} AND b.annee BETWEEN a.annee - 4 AND a.annee
GROUP BY 1, 2, 3
"""

DECADE_COMPOUND_GROWTH = f"""
SELECT pays_code, indicateur_code, annee // 10 * 10 AS decade, min(annee) AS first_annee,
       max(annee) AS last_annee, arg_min(valeur, annee) AS first_valeur, arg_max(valeur, annee) AS last_valeur,
       100 * (pow(last_valeur / first_valeur, 1 / (last_annee - first_annee)) - 1) AS growth_pct
FROM ({PANEL}) WHERE valeur > 0 GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SERIES_OUTLIERS = f"""
SELECT *, abs(valeur - median_value) / mad AS score FROM (
    SELECT *, median(abs(valeur - median_value)) OVER (PARTITION BY pays_code, indicateur_code) AS mad FROM (
        SELECT *, median(valeur) OVER series AS median_value FROM ({PANEL_VALUES})
        WINDOW series AS (PARTITION BY pays_code, indicateur_code) QUALIFY count(*) OVER series >= 10
    )
) WHERE mad > 0 AND score > 10
"""

SERIES_TREND_FORECAST = f"""
SELECT pays_code, indicateur_code, ahead AS annee, n_values, mean_value + slope * (ahead - mean_year) AS forecast
FROM (
    SELECT pays_code, indicateur_code, count(*) AS n_values, avg(valeur) AS mean_value, avg(annee) AS mean_year,
           regr_slope(valeur, annee) AS slope, unnest(generate_series(max(annee) + 1, max(annee) + 3)) AS ahead
    FROM ({PANEL_VALUES}) GROUP BY 1, 2 HAVING count(*) >= 5
)
"""
