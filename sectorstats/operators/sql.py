"""What the jobs on landed cells return, stated independently in DuckDB SQL. The tests compare the two.

The first few pieces are shared with the SQL of the other packages.
"""


def dim(name: str) -> str:
    return f"regexp_extract_all(dims, '(?:^|;){name}=([^;]*)', 1)[1]"


def has_dims(*pairs: str) -> str:
    return f"list_has_all(string_split(dims, ';'), {list(pairs)})"


def sector_in(codes: str, column: str = "nace_r2") -> str:
    return f"{column} IN ({', '.join(map(repr, codes.split()))})"


CELL_KEY = "cube_code, dims, nace_r2, geo, time_period"
YEAR = "try_cast(time_period[:4] AS INT)"
IS_YEAR = "regexp_full_match(time_period, '[0-9]{4}')"
HAS_YEARLY_VALUE = f"obs_value IS NOT NULL AND {IS_YEAR}"
EXACT_MEAN = (
    "round_even(sum(obs_value::DECIMAL(30, 6) * 100)::DOUBLE / count(*), 0) / 100"
)
MEMBER_GEOS = "(SELECT geo FROM areas WHERE is_member)"
HORIZONTAL_SECTORS = "C25 C28 C33 E36 E37 E38 E39 M69 M70 M72 N77 N78"
IS_DIVISION = sector_in("F41 F42 F43")

IS_EMPLOYMENT = f"""
    cube_code = 'lfsa_egan22d' AND {has_dims("unit=THS_PER")} AND {sector_in(f"{HORIZONTAL_SECTORS} C31 F41 F42 F43 M71 N81")}"""
HAS_SIZE_CLASSES = f"""
    (cube_code = 'sbs_sc_con_r2' AND {IS_DIVISION} OR cube_code = 'sbs_sc_ind_r2' AND {sector_in("C25 C28 C31 C33")})"""
IS_TURNOVER = f"""
    {has_dims("indic_sb=V12110")} AND ({HAS_SIZE_CLASSES}
    OR cube_code = 'sbs_na_1a_se_r2' AND {sector_in("E36 E37 E38 E39 M69 M70 M71 M72 N77 N78 N81")})"""
IS_GDP = f"cube_code = 'nama_10_gdp' AND {has_dims('na_item=B1GQ', 'unit=CP_MEUR')}"
IS_PRODUCTION = f"cube_code = 'sts_copr_m' AND {has_dims('unit=I21', 's_adj=SCA', 'indic_bt=PRD')} AND {IS_DIVISION}"

_NON_NULL_CELLS = (
    f"(SELECT {CELL_KEY}, obs_value FROM observations WHERE obs_value IS NOT NULL)"
)
_DIVISION_SUMS = f"""
SELECT cube_code, dims, 'F' AS nace_r2, geo, time_period, sum(obs_value) AS obs_value
FROM {_NON_NULL_CELLS} WHERE {IS_DIVISION} GROUP BY cube_code, dims, geo, time_period"""

REQUESTED_CELLS = f"""
WITH entries AS (
    SELECT request_id, unnest(params, recursive := true) FROM cube_requests
    UNION ALL SELECT request_id, 'nace_r2', unnest(nace_codes) FROM cube_requests),
wanted AS (
    SELECT request_id, list(DISTINCT dim || '=' || code) AS pairs, count(DISTINCT dim) AS n_dims,
           list(DISTINCT code) FILTER (dim = 'geo') AS geos
    FROM entries WHERE dim IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
per_area AS (
    SELECT *, unnest(coalesce(geos, (SELECT list(DISTINCT geo) FROM observations))) AS geo
    FROM cube_requests LEFT JOIN wanted USING (request_id)),
cells AS (
    SELECT *, string_split(dims, ';') || ['geo=' || geo, 'time=' || time_period, 'nace_r2=' || nace_r2] AS has
    FROM {_NON_NULL_CELLS})
SELECT request_id, {CELL_KEY}, obs_value
FROM per_area JOIN cells USING (cube_code, geo)
WHERE n_dims IS NULL OR len(list_intersect(pairs, has)) = n_dims"""

EMPLOYMENT_CUBE = f"""
WITH cells AS (FROM {_NON_NULL_CELLS} WHERE cube_code = 'lfsa_egan22d'),
pairs AS (
    SELECT dims, split_part(pair, '=', 1) AS name, split_part(pair, '=', 2) AS code
    FROM (SELECT DISTINCT dims, unnest(string_split(dims, ';')) AS pair FROM cells) WHERE pair != '')
SELECT codes.* EXCLUDE (dims), nace_r2, geo, time_period AS time, obs_value AS value
FROM cells LEFT JOIN (PIVOT pairs ON name USING first(code)) codes USING (dims)"""

PARENT_APPENDED = f"SELECT *, false AS derived FROM {_NON_NULL_CELLS} UNION ALL SELECT *, true FROM ({_DIVISION_SUMS})"

PARENT_CONSOLIDATED = f"""
SELECT * FROM {_NON_NULL_CELLS}
WHERE NOT coalesce({sector_in("F F41 F42 F43")}, false)
   OR cube_code NOT IN (SELECT cube_code FROM {_NON_NULL_CELLS} WHERE {IS_DIVISION})
UNION ALL {_DIVISION_SUMS}"""

ANNUAL_MEANS = f"""
SELECT cube_code, dims, nace_r2, geo, {YEAR} AS year, count(*) AS n_rows, count(DISTINCT time_period) AS n_periods,
       {EXACT_MEAN} AS annual_value
FROM {_NON_NULL_CELLS}
WHERE {dim("freq")} IN ('M', 'Q') AND regexp_matches(time_period, '^[0-9]{{4}}')
GROUP BY ALL"""

SECTOR_TREE_SUMS = f"""
WITH RECURSIVE above(nace_r2, nace_code) AS (
    SELECT nace_code, nace_code FROM sectors
    UNION SELECT nace_r2, parent_code FROM above JOIN sectors USING (nace_code)
    WHERE parent_code IN (SELECT nace_code FROM sectors)),
published AS (
    SELECT {CELL_KEY}, sum(obs_value) AS value FROM {_NON_NULL_CELLS}
    WHERE cube_code IN ('sbs_sc_con_r2', 'sbs_sc_ind_r2', 'sbs_na_1a_se_r2') GROUP BY ALL),
replaced AS (
    SELECT cube_code, dims, geo, time_period, nace_code AS nace_r2
    FROM published JOIN above USING (nace_r2) WHERE nace_code != above.nace_r2),
rolled AS (
    SELECT cube_code, dims, geo, time_period, nace_code, sum(value) AS rolled_value, count(*)::INT AS n_sources
    FROM published ANTI JOIN replaced USING ({CELL_KEY}) JOIN above USING (nace_r2) GROUP BY ALL)
SELECT rolled.*, value AS published
FROM rolled LEFT JOIN (SELECT *, nace_r2 AS nace_code FROM published)
    USING (cube_code, dims, geo, time_period, nace_code)"""

REVISED_CELLS = f"""
WITH winners AS (
    SELECT {CELL_KEY}, obs_value, revision_id FROM cell_revisions
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY released_at DESC, revision_id DESC) = 1)
SELECT * FROM winners WHERE obs_value IS NOT NULL
UNION ALL
SELECT {CELL_KEY}, obs_value, NULL FROM observations o
WHERE NOT EXISTS (
    FROM winners w
    WHERE w.cube_code = o.cube_code AND w.dims = o.dims AND w.nace_r2 IS NOT DISTINCT FROM o.nace_r2
      AND w.geo = o.geo AND w.time_period = o.time_period)"""
