"""What the checks return, stated independently in DuckDB SQL. The tests compare the two."""

from sectorstats.indicators.sql import persons_employed_sql, weighted
from sectorstats.operators.sql import (
    CELL_KEY,
    HORIZONTAL_SECTORS,
    IS_DIVISION,
    IS_TURNOVER,
    IS_YEAR,
    MEMBER_GEOS,
    YEAR,
    HAS_YEARLY_VALUE,
    dim,
    sector_in,
)
from sectorstats.weights.sql import EDITED_MATRIX, MEMBER_SUMS, normalize_code_list

_MAX_VALUE_PER_CELL = f"(SELECT {CELL_KEY}, max(obs_value) AS obs_value FROM observations WHERE obs_value IS NOT NULL GROUP BY ALL)"
_STORED_WEIGHTS = "SELECT *, ref_year AS year FROM weight_store"


def _deduplicate_weights(matrix: str) -> str:
    return f"""
        SELECT weight_type, country_code AS geo, year, horizontal_code,
               coalesce(first(weight ORDER BY row_no), 0) AS weight
        FROM ({matrix}) GROUP BY ALL"""


CONSTRUCTION_VS_DIVISIONS = f"""
SELECT cube_code, dims, geo, time_period, max(obs_value) FILTER (nace_r2 = 'F') AS published,
       sum(obs_value) FILTER ({IS_DIVISION}) AS children_sum, (count(*) FILTER ({IS_DIVISION}))::INT AS n_children,
       CASE WHEN n_children = 0 THEN 'parent_only' WHEN n_children < 3 THEN 'incomplete'
            WHEN published IS NULL THEN 'children_only'
            WHEN abs(published - children_sum) > 0.200000001 + abs(published) / 100 THEN 'differs'
            ELSE 'agrees' END AS status
FROM {_MAX_VALUE_PER_CELL}
WHERE cube_code IN ('lfsa_egan22d', 'sbs_sc_con_r2', 'DS-900101') AND {sector_in("F F41 F42 F43")}
GROUP BY cube_code, dims, geo, time_period"""

MISMATCHED_TOTALS = f"""
WITH cells AS (
    SELECT *, string_split(dims, ';') AS pairs FROM {_MAX_VALUE_PER_CELL}
    WHERE cube_code IN ('lfsa_egan22d', 'lfsa_etgan2', 'sbs_sc_con_r2', 'sbs_sc_ind_r2')),
rules(dimension, total, members) AS (VALUES
    ('sex', 'sex=T', ['M', 'F']), ('age', 'age=Y_GE15', ['Y15-24', 'Y25-49', 'Y50-64', 'Y_GE65']),
    ('size_emp', 'size_emp=TOTAL', ['0-9', '10-19', '20-49', '50-249', 'GE250'])),
sought AS (
    SELECT *, array_to_string([if(p = total, dimension || '=' || member, p) FOR p IN pairs], ';') AS member_dims
    FROM cells JOIN (SELECT *, unnest(members) AS member FROM rules) ON list_contains(pairs, total))
SELECT t.cube_code, t.dims, t.nace_r2, t.geo, t.time_period, dimension, t.obs_value AS published,
       sum(m.obs_value) AS members_sum
FROM sought t LEFT JOIN cells m
  ON m.cube_code = t.cube_code AND m.dims = member_dims AND m.nace_r2 IS NOT DISTINCT FROM t.nace_r2
 AND m.geo = t.geo AND m.time_period = t.time_period
GROUP BY ALL
HAVING count(*) = count(m.obs_value) AND abs(published - members_sum) > 0.300000001 + abs(published) / 100"""

DOUBLE_COUNTED_TURNOVER = f"""
WITH cells AS (
    SELECT geo, {YEAR} AS year, nace_r2 AS nace_code, dims,
           count(*) AS n, sum(obs_value) AS total, max(obs_value) AS most
    FROM observations WHERE {IS_TURNOVER} AND {HAS_YEARLY_VALUE} GROUP BY ALL),
figures AS (
    SELECT geo, year, nace_code, sum(n)::BIGINT AS n_rows, count(*) AS n_cells, sum(total) AS summed_value,
           sum(most) FILTER (coalesce({dim("size_emp")}, 'TOTAL') = 'TOTAL') AS clean_value
    FROM cells GROUP BY ALL),
pairs AS (
    SELECT geo, year, nace_code, pair, split_part(pair, '=', 1) AS name, count(*) AS in_cells
    FROM (SELECT *, unnest(string_split(dims, ';')) AS pair FROM cells) GROUP BY ALL)
SELECT geo, year, nace_code, n_rows, n_cells,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name) FILTER (in_cells < n_cells), '') AS varying_dims,
       summed_value, clean_value
FROM figures JOIN pairs USING (geo, year, nace_code)
WHERE n_rows > 1
GROUP BY geo, year, nace_code, n_rows, n_cells, summed_value, clean_value"""

UNKNOWN_CODES = """
WITH pairs AS (
    SELECT cube_code, geo, split_part(pair, '=', 1) AS field, split_part(pair, '=', 2) AS code, CASE
        WHEN field = 'age' AND cube_code = 'trng_lfs_08b' THEN 'age_training' WHEN field IN ('sex', 'age') THEN field
        WHEN field = 'size_emp' THEN 'size' WHEN field = 'sizeclas' THEN 'innovation_size'
        WHEN field = 'isced11' THEN 'education' WHEN field = 'c_ctrl' THEN 'control'
        WHEN field = 'indic_is' AND cube_code = 'isoc_r_ci_in_en2' THEN 'internet'
        WHEN field = 'indic_is' AND cube_code = 'isoc_r_eb_ain2' THEN 'ai' END AS code_list
    FROM (SELECT *, unnest(string_split(dims, ';')) AS pair FROM observations)),
unknown_codes AS (
    SELECT cube_code, geo, field, code FROM pairs ANTI JOIN code_labels USING (code_list, code)
    WHERE code_list IS NOT NULL
    UNION ALL SELECT cube_code, geo, 'geo', geo FROM observations ANTI JOIN geo_labels USING (cube_code, geo)
    UNION ALL SELECT cube_code, geo, 'nace_r2', nace_r2 FROM observations
    WHERE nace_r2 IS NOT NULL AND nace_r2 NOT IN (SELECT nace_code FROM sectors)
    UNION ALL SELECT cube_code, geo, 'time_period', time_period FROM observations
    WHERE NOT regexp_full_match(time_period, '[0-9]{4}(-0[1-9]|-1[0-2]|-Q[1-4])?'))
SELECT cube_code, field, code, count(*) AS n_rows, count(DISTINCT geo) AS n_geos FROM unknown_codes GROUP BY ALL"""

SERIES_COVERAGE = f"""
WITH years AS (
    SELECT cube_code, dims, nace_r2, geo, {YEAR} AS year, count(obs_value) > 0 AS filled
    FROM observations WHERE {IS_YEAR} GROUP BY ALL)
SELECT cube_code, dims, nace_r2, geo, (count(*) FILTER (filled))::INT AS n_filled,
       (count(*) FILTER (NOT filled))::INT AS n_withheld, min(year) FILTER (filled) AS first_year,
       max(year) FILTER (filled) AS last_year, max(coalesce(year - before - 1, 0)) FILTER (filled) AS longest_gap
FROM (SELECT *, lag(year) OVER (PARTITION BY cube_code, dims, nace_r2, geo, filled ORDER BY year) AS before FROM years)
GROUP BY ALL"""

SERIES_OUTLIERS = f"""
SELECT *, median(obs_value) OVER series AS series_median FROM {_MAX_VALUE_PER_CELL} WHERE obs_value > 0
WINDOW series AS (PARTITION BY cube_code, dims, nace_r2, geo)
QUALIFY count(*) OVER series >= 4 AND (obs_value > 5.000001 * series_median OR obs_value * 5.000001 < series_median)"""

MATRIX_FINDINGS = f"""
WITH checked AS (
    SELECT *, {normalize_code_list("primary_codes")} AS tidy,
           row_number() OVER (PARTITION BY weight_type, country_code, ref_year, horizontal_code ORDER BY row_no) AS nth
    FROM weight_store LEFT JOIN (FROM areas WHERE is_member) ON geo = country_code)
SELECT row_no, finding, weight_type,
       CASE finding WHEN 'name_mismatch' THEN area_name WHEN 'untidy_codes' THEN tidy END AS suggestion
FROM (SELECT *, unnest([
          if(weight IS NULL, 'null_weight', NULL), if(weight < 0 OR weight > 1, 'out_of_range', NULL),
          if({sector_in(HORIZONTAL_SECTORS, "horizontal_code")}, NULL, 'unknown_sector'),
          if(geo IS NULL, 'unknown_country', NULL),
          if(geo IS NOT NULL AND country_name IS DISTINCT FROM area_name, 'name_mismatch', NULL),
          if(nth > 1 AND country_code IS NOT NULL AND horizontal_code IS NOT NULL, 'shadowed', NULL),
          if(primary_codes != tidy, 'untidy_codes', NULL)]) AS finding
      FROM checked)
WHERE finding IS NOT NULL"""

WEIGHT_DRIFT = f"""
SELECT weight_type, geo AS country_code, year, horizontal_code,
       CASE WHEN stored.weight IS NULL THEN 'source_only' WHEN summed.weight IS NULL THEN 'stored_only'
            ELSE 'differs' END AS status,
       stored.weight AS stored_weight, summed.weight AS source_weight
FROM ({_deduplicate_weights(_STORED_WEIGHTS)}) stored
FULL JOIN (SELECT * REPLACE (coalesce(weight, 0) AS weight) FROM ({MEMBER_SUMS})) summed
    USING (weight_type, geo, year, horizontal_code)
WHERE year != 2024 AND geo IN {MEMBER_GEOS} AND {sector_in(HORIZONTAL_SECTORS, "horizontal_code")}
  AND weight_type IN ('turnover', 'persons_employed', 'employees_fte', 'enterprises')
  AND coalesce(abs(stored.weight - summed.weight) > 0.010000001, true)"""

WEIGHT_COVERAGE = f"""
WITH sums AS (FROM ({MEMBER_SUMS}) WHERE weight_type = 'persons_employed'),
history AS (SELECT geo, horizontal_code, max(weight) AS best FROM sums WHERE year BETWEEN 2021 AND 2023 GROUP BY ALL),
judged AS (
    SELECT *, CASE
        WHEN geo NOT IN {MEMBER_GEOS} THEN 'not_member'
        WHEN year = 2024 THEN if(best > 0, 'extrapolated', 'no_history')
        WHEN year NOT IN (SELECT ref_year FROM weight_shares WHERE ref_year IS NOT NULL) THEN 'year_uncovered'
        WHEN weight IS NULL THEN 'no_shares' WHEN weight <= 0 THEN 'not_positive' ELSE 'weighted' END AS reason
    FROM (SELECT *, nace_r2 AS horizontal_code FROM {persons_employed_sql()} WHERE {sector_in(HORIZONTAL_SECTORS)})
    LEFT JOIN sums USING (geo, year, horizontal_code) LEFT JOIN history USING (geo, horizontal_code))
SELECT year, nace_r2 AS nace_code, reason, sum(n_rows)::BIGINT AS n_rows, count(DISTINCT geo) AS n_geos,
       sum(persons) AS persons
FROM judged GROUP BY ALL"""

EDIT_IMPACT = f"""
WITH before_edits AS {weighted(persons_employed_sql(), "persons_employed", "old_weight", _deduplicate_weights(_STORED_WEIGHTS))}
SELECT geo, year, sum(persons * old_weight) AS total_before, sum(persons * new_weight) AS total_after,
       (count(*) FILTER (old_weight != new_weight))::INT AS sectors_changed
FROM {weighted("before_edits", "persons_employed", "new_weight", _deduplicate_weights(EDITED_MATRIX))}
GROUP BY ALL"""

BACKTEST_ERRORS = f"""
WITH sums AS (FROM ({MEMBER_SUMS}) WHERE weight > 0),
cases AS (
    SELECT weight_type, geo, horizontal_code, now.year, now.weight, arg_max(earlier.weight, earlier.year) AS carry,
           sum([7, 2, 1][now.year - earlier.year] * earlier.weight) / sum([7, 2, 1][now.year - earlier.year]) AS blend
    FROM sums now JOIN sums earlier USING (weight_type, geo, horizontal_code)
    WHERE now.year - earlier.year BETWEEN 1 AND 3 GROUP BY ALL)
SELECT weight_type, horizontal_code, year, count(*) AS n_cases,
       avg(abs(blend - weight)) AS blend_mae, avg(abs(carry - weight)) AS carry_mae
FROM cases GROUP BY ALL"""
