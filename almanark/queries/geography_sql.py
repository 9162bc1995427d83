"""DuckDB reference queries for :mod:`almanark.queries.geography`."""

from almanark.queries.series_sql import PANEL_VALUES

REGIONAL_WEIGHTED_MEANS = f"""
WITH panel AS ({PANEL_VALUES})
SELECT trim(r.region, ' ') AS region, v.annee, v.indicateur_code, count(*) AS n_countries,
       sum(w.valeur) AS population, sum(w.valeur * v.valeur) / sum(w.valeur) AS weighted_mean
FROM panel v JOIN panel w USING (pays_code, annee) JOIN country_register r ON pays_code = r.countryiso3code
WHERE w.indicateur_code = 'SP.POP.TOTL' AND w.valeur > 0 AND trim(r.region, ' ') <> ''
GROUP BY 1, 2, 3
"""

AREA_ANCESTORS = """
WITH RECURSIVE walks (visited, link) AS (
    SELECT [countryiso3code], parent_code FROM country_register
    UNION ALL
    SELECT list_append(visited, link), parent_code FROM walks JOIN country_register ON link = countryiso3code
    WHERE NOT list_contains(visited, link)
)
SELECT visited[1] AS countryiso3code, visited[-1] AS ancestor_code, (len(visited) - 1)::INTEGER AS depth
FROM walks WHERE len(visited) > 1
"""

HIERARCHY_ROLLUP = f"""
WITH panel AS (SELECT * FROM ({PANEL_VALUES}) WHERE indicateur_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL')),
sums AS (
    SELECT ancestor_code, annee, indicateur_code, count(*) AS n_leaves, sum(valeur) AS leaf_sum
    FROM panel JOIN ({AREA_ANCESTORS}) a ON pays_code = a.countryiso3code
    ANTI JOIN country_register r ON pays_code = r.parent_code
    GROUP BY 1, 2, 3
)
SELECT s.*, valeur AS published, leaf_sum / nullif(valeur, 0) AS ratio
FROM sums s LEFT JOIN panel p
  ON s.ancestor_code = p.pays_code AND s.annee = p.annee AND s.indicateur_code = p.indicateur_code
"""

SUCCESSOR_SERIES_SPLICE = f"""
WITH RECURSIVE links AS (
    SELECT countryiso3code AS code, replaced_by FROM country_register WHERE replaced_by IS NOT NULL
),
walks (visited) AS (
    SELECT [code] FROM links
    UNION ALL
    SELECT list_append(visited, replaced_by) FROM walks JOIN links ON visited[-1] = code
    WHERE NOT list_contains(visited, replaced_by)
),
finished AS (SELECT visited FROM walks ANTI JOIN links ON visited[-1] = code)
SELECT coalesce(visited[-1], pays_code) AS current_code, annee, indicateur_code, valeur, pays_code AS source_code,
       coalesce(len(visited) - 1, 0)::INTEGER AS hops
FROM ({PANEL_VALUES}) LEFT JOIN finished ON pays_code = visited[1]
QUALIFY row_number() OVER (PARTITION BY current_code, annee, indicateur_code ORDER BY hops, pays_code) = 1
"""
