"""Brute-force DuckDB reference queries for :mod:`almanark.queries.comparisons`."""

from almanark.catalogue import MEASURES
from almanark.queries.series_sql import PANEL_VALUES
from almanark.queries.warehouse_sql import FCT_INDICATEURS_ML, INT_INDICATEURS

_IS_COUNTRY = "pays_code IN (SELECT countryiso3code FROM country_register WHERE region IS NOT NULL)"

INDICATOR_YEAR_STATS = f"""
SELECT indicateur_code, annee, count(*) AS n_values, min(valeur) AS min_value,
       quantile_cont(valeur, 0.25) AS p25, quantile_cont(valeur, 0.5) AS p50, quantile_cont(valeur, 0.75) AS p75,
       max(valeur) AS max_value, avg(valeur) AS mean_value
FROM ({PANEL_VALUES}) GROUP BY 1, 2
"""

COUNTRY_RANKINGS = f"""
WITH ranked AS (
    SELECT indicateur_code, annee, pays_code, valeur,
           rank() OVER (PARTITION BY indicateur_code, annee ORDER BY valeur DESC) AS rank,
           count(*) OVER (PARTITION BY indicateur_code, annee) AS n_ranked
    FROM ({PANEL_VALUES}) WHERE indicateur_code IS NOT NULL AND {_IS_COUNTRY}
)
SELECT a.*, b.rank - a.rank AS places_gained
FROM ranked a LEFT JOIN ranked b
  ON a.indicateur_code = b.indicateur_code AND a.pays_code = b.pays_code AND a.annee = b.annee + 1
"""

INDICATOR_CORRELATIONS = f"""
WITH cells AS (UNPIVOT ({INT_INDICATEURS}) ON {", ".join(MEASURES)} INTO NAME measure VALUE x),
measures AS (SELECT unnest({list(MEASURES)}) AS measure),
found AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (pays_code, annee) GROUP BY 1, 2
)
SELECT a.measure AS measure_a, b.measure AS measure_b, coalesce(n, 0) AS n_pairs, correlation
FROM measures a JOIN measures b ON a.measure < b.measure
LEFT JOIN found ON found.measure_a = a.measure AND found.measure_b = b.measure
"""

BETWEEN_COUNTRY_INEQUALITY = f"""
WITH countries AS (
    SELECT annee, PIB_par_habitant AS x, Population AS w FROM ({INT_INDICATEURS})
    WHERE x > 0 AND w > 0 AND {_IS_COUNTRY}
),
pairs AS (
    SELECT annee, sum(a.w * b.w * abs(a.x - b.x)) AS spread FROM countries a JOIN countries b USING (annee) GROUP BY 1
)
SELECT annee, count(*) AS n_countries, sum(w) AS population, sum(w * x) / sum(w) AS mean_income,
       spread / (2 * population * population * mean_income) AS gini
FROM countries JOIN pairs USING (annee) GROUP BY annee, spread
"""

INCOME_MOBILITY = f"""
WITH placed AS (
    SELECT pays_code, annee,
           (1 + 5 * (rank() OVER (PARTITION BY annee ORDER BY PIB_par_habitant) - 1)
                // count(*) OVER (PARTITION BY annee))::INTEGER AS quintile
    FROM ({FCT_INDICATEURS_ML})
)
SELECT a.quintile AS from_quintile, b.quintile AS to_quintile, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS share
FROM placed a JOIN placed b ON a.pays_code = b.pays_code AND a.annee + 10 = b.annee GROUP BY 1, 2
"""

INCOME_CONVERGENCE = f"""
WITH incomes AS (
    SELECT pays_code, annee, ln(PIB_par_habitant) AS x FROM ({FCT_INDICATEURS_ML})
    WHERE PIB_par_habitant > 0 AND {_IS_COUNTRY}
)
SELECT a.annee AS start_annee, count(*) AS n_countries,
       covar_pop((b.x - a.x) / 10, a.x) / nullif(var_pop(a.x), 0) AS beta,
       stddev_pop(a.x) AS spread_before, stddev_pop(b.x) AS spread_after
FROM incomes a JOIN incomes b ON a.pays_code = b.pays_code AND a.annee + 10 = b.annee GROUP BY 1
"""

PROFILES = f"""
SELECT pays_code,
       coalesce((COLUMNS('^x') - avg(COLUMNS('^x')) OVER ()) / nullif(stddev_pop(COLUMNS('^x')) OVER (), 0), 0)
FROM (
    SELECT DISTINCT ON (pays_code)
           pays_code, ln(PIB_par_habitant) AS x1, Esperance_vie AS x2, Chomage AS x3, Acces_electricite AS x4
    FROM ({FCT_INDICATEURS_ML})
    WHERE PIB_par_habitant > 0 AND Esperance_vie + Chomage + Acces_electricite IS NOT NULL ORDER BY annee DESC
)
"""

PEER_COUNTRIES = f"""
WITH profiles (code, x1, x2, x3, x4) AS ({PROFILES})
SELECT pays_code, (row_number() OVER (PARTITION BY pays_code ORDER BY distance, peer_code))::INTEGER AS rank,
       peer_code, distance
FROM (
    SELECT a.code AS pays_code, b.code AS peer_code,
           sqrt((a.x1 - b.x1) ** 2 + (a.x2 - b.x2) ** 2 + (a.x3 - b.x3) ** 2 + (a.x4 - b.x4) ** 2) AS distance
    FROM profiles a JOIN profiles b ON a.code <> b.code
)
QUALIFY rank <= 5
"""

PEER_GROUPS = f"""
WITH RECURSIVE closest AS MATERIALIZED (SELECT pays_code, peer_code FROM ({PEER_COUNTRIES}) WHERE rank <= 3),
links AS (SELECT a.* FROM closest a JOIN closest b ON a.pays_code = b.peer_code AND a.peer_code = b.pays_code),
reached (start, pays_code) AS (
    SELECT pays_code, pays_code FROM ({PROFILES})
    UNION SELECT start, peer_code FROM reached JOIN links USING (pays_code)
)
SELECT start AS pays_code, min(reached.pays_code) AS group_code, count(*) AS group_size FROM reached GROUP BY start
"""
