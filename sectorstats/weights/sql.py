"""What the weight jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from sectorstats.operators.sql import (
    HORIZONTAL_SECTORS,
    IS_YEAR,
    MEMBER_GEOS,
    YEAR,
    has_dims,
    sector_in,
)

_SECTORS = f"(SELECT unnest({HORIZONTAL_SECTORS.split()}) AS horizontal_code)"
_COEFFICIENT = (
    "(CASE year WHEN 2023 THEN 0.7 WHEN 2022 THEN 0.2 WHEN 2021 THEN 0.1 END)::DOUBLE"
)
_BLEND = f"sum({_COEFFICIENT} * weight) / sum({_COEFFICIENT})"
_RESOLVED_TYPE = """CASE data_type
    WHEN 'employment' THEN 'persons_employed' WHEN 'value_added' THEN 'turnover' ELSE data_type END"""
_STORED_MATRIX = """(
    SELECT row_no, weight_type, country_code, country_name, ref_year AS year, horizontal_code, weight, primary_codes
    FROM weight_store)"""


def normalize_code_list(text: str) -> str:
    items = rf"[regexp_replace(item, '^\s+|\s+$', '', 'g') FOR item IN string_split({text}, ',')]"
    return f"coalesce(array_to_string(list_sort(list_distinct([code FOR code IN {items} IF code != ''])), ', '), '')"


MEMBER_SUMS = f"""
SELECT weight_type, geo, ref_year AS year, horizontal_nace AS horizontal_code, sum(share) AS weight,
       string_agg(primary_nace, ',') AS primary_codes
FROM (SELECT *, unnest(['turnover', 'persons_employed', 'employees_fte', 'enterprises']) AS weight_type,
             unnest([turnover_weight, persons_employed_weight, employees_fte_weight, enterprises_weight]) AS share
      FROM weight_shares)
WHERE geo IN {MEMBER_GEOS} AND ref_year IS NOT NULL AND {sector_in(HORIZONTAL_SECTORS, "horizontal_nace")}
GROUP BY ALL"""

SHARE_WEIGHTS = f"""
SELECT * FROM ({MEMBER_SUMS}) WHERE year != 2024
UNION ALL
SELECT weight_type, geo, 2024, horizontal_code, {_BLEND}, string_agg(primary_codes, ',')
FROM ({MEMBER_SUMS}) WHERE year BETWEEN 2021 AND 2023 AND weight > 0
GROUP BY weight_type, geo, horizontal_code"""

BUILT_MATRIX = f"""
SELECT weight_type, geo AS country_code, area_name AS country_name, year, horizontal_code,
       coalesce(weight, 0) AS weight, {normalize_code_list("primary_codes")} AS primary_codes
FROM (FROM (SELECT unnest(['turnover', 'persons_employed', 'employees_fte', 'enterprises', 'other']) AS weight_type),
           (SELECT ref_year AS year FROM weight_shares WHERE ref_year IS NOT NULL UNION SELECT 2024),
           (FROM areas WHERE is_member), {_SECTORS})
LEFT JOIN ({SHARE_WEIGHTS}) USING (weight_type, geo, year, horizontal_code)"""

REFRESHED_MATRIX = f"""
WITH kept AS (
    SELECT * REPLACE (coalesce(primary_codes, '') AS primary_codes) FROM {_STORED_MATRIX}
    WHERE weight_type NOT IN ('value_added', 'Value Added', 'other', 'Other')),
matrix AS (
    FROM kept UNION ALL
    SELECT DISTINCT NULL, 'other', country_code, country_name, year, horizontal_code, 0, '' FROM kept),
triples AS (
    SELECT DISTINCT weight_type, country_code, country_name, horizontal_code FROM matrix
    WHERE year != 2024 AND (country_code || country_name || horizontal_code) IS NOT NULL),
blended AS (
    SELECT weight_type, country_code, horizontal_code, {_BLEND} AS weight, string_agg(primary_codes, ',') AS codes
    FROM (FROM matrix
          QUALIFY row_number() OVER (PARTITION BY weight_type, country_code, horizontal_code, year ORDER BY row_no) = 1)
    WHERE year BETWEEN 2021 AND 2023 AND weight > 0
    GROUP BY ALL)
SELECT * FROM matrix WHERE year != 2024 OR weight_type NOT IN (SELECT weight_type FROM triples)
UNION ALL
SELECT NULL, weight_type, country_code, country_name, 2024, horizontal_code, coalesce(weight, 0), {normalize_code_list("codes")}
FROM triples LEFT JOIN blended USING (weight_type, country_code, horizontal_code)"""

RESOLVED_EDITS = f"""
SELECT DISTINCT edit_id, {_RESOLVED_TYPE} AS weight_type,
       coalesce((SELECT min(geo) FROM areas WHERE is_member AND area_name = country), country) AS country_code,
       ref_year AS year, nace_code AS horizontal_code, weight, edited_at
FROM weight_edits WHERE NOT {sector_in("C31 F M71 N81", "nace_code")}"""

EDITED_MATRIX = f"""
WITH winners AS (
    FROM ({RESOLVED_EDITS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY weight_type, country_code, year, horizontal_code ORDER BY edited_at DESC, edit_id DESC))
SELECT row_no, weight_type, country_code,
       if(row_no IS NULL, coalesce(area_name, country_code), country_name) AS country_name, year, horizontal_code,
       if(edit_id IS NULL, stored.weight, winners.weight) AS weight,
       if(row_no IS NULL, '', primary_codes) AS primary_codes,
       CASE WHEN row_no IS NULL THEN 'inserted' WHEN edit_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM {_STORED_MATRIX} stored FULL JOIN winners USING (weight_type, country_code, year, horizontal_code)
LEFT JOIN (FROM areas WHERE is_member) ON geo = winners.country_code"""

MATRIX_WITH_TYPE_REPLACED = f"""
SELECT * FROM {_STORED_MATRIX} WHERE weight_type != 'persons_employed'
UNION ALL
SELECT NULL, weight_type, geo, area_name, year, horizontal_code, coalesce(weight, 0), NULL
FROM ({MEMBER_SUMS}) JOIN areas USING (geo) WHERE weight_type = 'persons_employed'"""

SELECTED_TYPES = f"""
SELECT data_type AS requested, stored.*
FROM (SELECT unnest(['employment', 'value_added', 'Value Added', 'Exports', 'imports']) AS data_type)
JOIN {_STORED_MATRIX} stored ON weight_type = {_RESOLVED_TYPE}"""

WEIGHT_TEMPLATE = f"""
SELECT 'persons_employed' AS weight_type,
       coalesce((SELECT min(geo) FROM areas WHERE is_member AND area_name = country_name), '') AS country_code,
       country_name, year, horizontal_code, 0::DOUBLE AS weight, '' AS primary_codes
FROM (SELECT DISTINCT country_name FROM weight_store WHERE country_name IS NOT NULL),
     (SELECT unnest([2025, 2026]) AS year), {_SECTORS}"""

LOOKED_UP_WEIGHTS = f"""
WITH keys AS (SELECT DISTINCT edit_id, {_RESOLVED_TYPE} AS weight_type, country, ref_year, nace_code FROM weight_edits),
matches AS (
    SELECT edit_id, row_no, weight, coalesce(country_name = country, false) AS by_name
    FROM keys JOIN (SELECT *, horizontal_code AS nace_code FROM weight_store) USING (weight_type, ref_year, nace_code)
    WHERE {sector_in(HORIZONTAL_SECTORS, "nace_code")} AND country IN (country_name, country_code)
    QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY by_name DESC, row_no) = 1)
SELECT edit_id, weight_type, CASE
           WHEN {sector_in("C31 F M71 N81", "nace_code")} THEN 'core'
           WHEN NOT {sector_in(HORIZONTAL_SECTORS, "nace_code")} THEN 'unknown_sector'
           WHEN weight_type NOT IN (SELECT weight_type FROM weight_store) THEN 'unknown_type'
           WHEN by_name THEN 'by_name' WHEN NOT by_name THEN 'by_code' ELSE 'missing' END AS status,
       row_no, if({sector_in("C31 F M71 N81", "nace_code")}, 1, weight) AS weight
FROM keys LEFT JOIN matches USING (edit_id)"""

STORED_WEIGHTS = f"""
SELECT weight_type, geo, year, horizontal_code,
       first(weight ORDER BY by_code, country_code NULLS LAST, row_no) AS weight
FROM (SELECT *, unnest([country_name, country_code]) AS geo, unnest([false, true]) AS by_code FROM ({REFRESHED_MATRIX}))
WHERE {sector_in(HORIZONTAL_SECTORS, "horizontal_code")}
GROUP BY ALL"""


def _weighted_observations_sql(weights: str) -> str:
    return f"""
WITH classified AS (
    SELECT cube_code, dims, nace_r2, geo, {YEAR} AS year,
           CASE WHEN {has_dims("unit=THS_PER")} THEN 'persons_employed' WHEN {has_dims("indic_sb=V12110")} THEN 'turnover'
                WHEN {has_dims("indic_sb=V11110")} OR {has_dims("unit=PC_ENT")} THEN 'enterprises'
                ELSE 'other' END AS weight_type,
           CASE WHEN {sector_in("C31 F F41 F42 F43 M71 N81")} THEN 'full'
                WHEN {sector_in(HORIZONTAL_SECTORS)} THEN 'horizontal' ELSE 'unknown' END AS sector_class,
           obs_value
    FROM observations WHERE {IS_YEAR})
SELECT *, obs_value * weight AS weighted_value
FROM (SELECT c.*, if(sector_class = 'full', 1, m.weight) AS weight
      FROM classified c LEFT JOIN ({weights}) m
        ON m.weight_type = c.weight_type AND m.geo = c.geo AND m.year = c.year AND horizontal_code = nace_r2)"""


WEIGHTED_OBSERVATIONS = _weighted_observations_sql(
    f"SELECT *, country_code AS geo FROM ({BUILT_MATRIX})"
)
OBSERVATIONS_BY_STORED_WEIGHTS = _weighted_observations_sql(STORED_WEIGHTS)

INHERITED_WEIGHTS = f"""
WITH RECURSIVE chain(geo, source_geo, distance) AS (
    SELECT geo, geo, 0 FROM areas WHERE is_member
    UNION ALL
    SELECT chain.geo, parent_geo, distance + 1 FROM chain JOIN areas ON areas.geo = source_geo
    WHERE parent_geo IN (SELECT geo FROM areas)),
own AS (
    SELECT geo AS source_geo, ref_year AS year, horizontal_nace AS horizontal_code, sum(turnover_weight) AS weight
    FROM weight_shares WHERE ref_year IS NOT NULL AND {sector_in(HORIZONTAL_SECTORS, "horizontal_nace")}
    GROUP BY ALL HAVING weight > 0)
SELECT geo, year, horizontal_code, weight, source_geo, distance FROM chain JOIN own USING (source_geo)
QUALIFY distance = min(distance) OVER (PARTITION BY geo, year, horizontal_code)"""

ROLLED_FORWARD_WEIGHTS = f"""
WITH RECURSIVE steps(weight_type, geo, horizontal_code, year, weight, before, before_that) AS (
    SELECT weight_type, geo, horizontal_code, 2023,
           max(weight) FILTER (year = 2023), max(weight) FILTER (year = 2022), max(weight) FILTER (year = 2021)
    FROM ({MEMBER_SUMS}) WHERE year BETWEEN 2021 AND 2023 AND weight > 0 GROUP BY weight_type, geo, horizontal_code
    UNION ALL
    SELECT weight_type, geo, horizontal_code, year + 1,
           list_sum([7 * weight, 2 * before, before_that])
               / list_sum([7 * sign(weight), 2 * sign(before), sign(before_that)]),
           weight, before
    FROM steps WHERE year < 2030)
SELECT weight_type, geo, horizontal_code, year, weight FROM steps WHERE year > 2023"""
