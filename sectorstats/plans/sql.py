"""What the dataset jobs return, stated independently in DuckDB SQL. The tests compare the two.

Nothing here is taken from the catalog, so a slip in a definition shows. A dataset's statements read
``cells``, ``labels`` and ``weights``, which ``over`` binds.
"""

import re
from collections.abc import Callable

from sectorstats.operators.sql import (
    CELL_KEY,
    EXACT_MEAN,
    HAS_SIZE_CLASSES,
    HORIZONTAL_SECTORS,
    IS_DIVISION,
    IS_EMPLOYMENT,
    IS_GDP,
    IS_PRODUCTION,
    IS_TURNOVER,
    MEMBER_GEOS,
    REQUESTED_CELLS,
    REVISED_CELLS,
    YEAR,
    HAS_YEARLY_VALUE,
    dim,
    has_dims,
    sector_in,
)
from sectorstats.sources.sql import (
    RESPONSE_CLASSIFICATIONS,
    DECODED_CELLS,
    LATEST_CELLS,
    LATEST_LABELS,
    REQUEST_OUTCOMES,
)
from sectorstats.weights.sql import BUILT_MATRIX, SHARE_WEIGHTS

SECTORS = sorted(f"{HORIZONTAL_SECTORS} C31 F M71 N81".lower().split())
_ALL_SECTORS = " ".join(SECTORS).upper()
_IS_CORE = sector_in("C31 F M71 N81", "sector")
_SEX = ("sex", "sex")
_INNOVATION_SIZE = ("sizeclas", "innovation_size")


def over(
    statement: str,
    cells="FROM observations",
    labels="FROM geo_labels",
    weights=SHARE_WEIGHTS,
) -> str:
    return f"WITH cells AS ({cells}), labels AS ({labels}), weights AS ({weights}) SELECT * FROM ({statement})"


def _yearly_measure(value: str = "obs_value") -> str:
    """A measure: it turns the cells ``taken`` into cube_code, dims, nace_r2, geo, year, value and copies."""
    return f"""
        SELECT cube_code, dims, nace_r2, geo, {YEAR} AS year, {value} AS value, 1::BIGINT AS copies
        FROM taken WHERE {HAS_YEARLY_VALUE}"""


def _share_measure(wholes: str, on: str) -> str:
    return f"""
        SELECT parts.* REPLACE (if(
            whole = 0, sign(value) * 'inf'::DOUBLE,
            round_even(value / nullif(whole, 0) * 100 * 10000, 0) / 10000) AS value, n_wholes AS copies)
        FROM ({_yearly_measure()} AND geo IN {MEMBER_GEOS}) parts
        JOIN (SELECT {on}, obs_value AS whole, count(*) AS n_wholes
              FROM (SELECT *, {YEAR} AS year FROM {wholes} AND {HAS_YEARLY_VALUE}) GROUP BY ALL) USING ({on})
        WHERE NOT (parts.value = 0 AND whole = 0)"""


_PERSONS_MEASURE = _yearly_measure("round_even(obs_value * 1000, 0)")
_MILLIONS_MEASURE = _yearly_measure("round_even(obs_value / 1000 * 100, 0) / 100")
_MEAN_MEASURE = f"""
    SELECT cube_code, '' AS dims, nace_r2, geo, {YEAR} AS year, {EXACT_MEAN} AS value, 1::BIGINT AS copies
    FROM taken WHERE regexp_matches(time_period, '^[0-9]{{4}}') GROUP BY ALL"""


class _DatasetSql:
    """The statements of one dataset. A breakdown is given as column=(dimension, code list)."""

    def __init__(
        self, where, unit, weight_type="other", measure=_yearly_measure(), **breakdowns
    ):
        self.where = where
        self.unit = unit
        self.weight_type = weight_type
        self.measure = measure
        self.breakdowns = breakdowns

    def _labelled(self, taken: str) -> str:
        labels = "".join(
            f", (SELECT code_label FROM code_labels WHERE code_list = '{listed}' AND code = {dim(name)}) AS {column}"
            for column, (name, listed) in self.breakdowns.items()
        )
        return f"""
            WITH given AS (SELECT {CELL_KEY}, obs_value FROM cells WHERE {self.where} AND obs_value IS NOT NULL),
            taken AS ({taken})
            SELECT geo AS country_code, coalesce(geo_label, geo) AS country_name, year, nace_r2, value, copies {labels}
            FROM ({self.measure}) LEFT JOIN labels USING (cube_code, geo)"""

    def long(self) -> str:
        rows = self._labelled(f"""
            FROM given UNION ALL
            SELECT cube_code, dims, 'F', geo, time_period, sum(division ORDER BY nace_r2)
            FROM (SELECT {CELL_KEY}, sum(obs_value) AS division FROM given WHERE {IS_DIVISION} GROUP BY ALL)
            GROUP BY ALL""")
        return f"SELECT *, '{self.weight_type}' AS weight_type FROM ({rows})"

    def wide(self) -> str:
        key = ", ".join(["country_code", "country_name", "year", *self.breakdowns])
        columns = ", ".join(
            f"max({measure}) FILTER (sector = '{sector.upper()}') AS {measure}_{sector}"
            for sector in SECTORS
            for measure in ("weighted", "unweighted")
        )
        return f"""
            WITH sums AS (
                SELECT {key}, if({IS_DIVISION}, 'F', nace_r2) AS sector, sum(value * copies) AS unweighted
                FROM ({self._labelled("FROM given")}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
            weighted_sums AS (
                SELECT sums.*,
                       CASE WHEN {_IS_CORE} THEN unweighted
                            WHEN weight != 0 THEN unweighted * weight ELSE 0 END AS weighted
                FROM sums LEFT JOIN (FROM weights WHERE weight_type = '{self.weight_type}') w
                  ON w.geo = country_code AND w.year = sums.year AND horizontal_code = sector)
            SELECT {key}, {columns},
                   sum(weighted) AS total_weighted, sum(unweighted) AS total_unweighted, '{self.unit}' AS unit
            FROM weighted_sums GROUP BY {key}"""


def _cell_filter(cube: str, pairs: str, sectors: str = "F") -> str:
    return (
        f"cube_code = '{cube}' AND {sector_in(sectors)} AND {has_dims(*pairs.split())}"
    )


_FDI_DIMS = "stk_flow=NI fdi_item=DI__D__F currency=MIO_EUR counterp=IMM entity=TOTAL partner=WRL_REST"
_ENTERPRISE_PCT_ARGS = ("Percentage of enterprises", "enterprises")
_PERSONS_ARGS = ("Persons", "persons_employed", _PERSONS_MEASURE)

_DATASETS = {
    "employment_by_sex": _DatasetSql(
        f"{IS_EMPLOYMENT} AND {has_dims('age=Y_GE15')}", *_PERSONS_ARGS, sex=_SEX
    ),
    "employment_by_age_sex": _DatasetSql(
        IS_EMPLOYMENT, *_PERSONS_ARGS, sex=_SEX, age=("age", "age")
    ),
    "turnover": _DatasetSql(IS_TURNOVER, "EUR million", "turnover"),
    "enterprises_by_size": _DatasetSql(
        f"{HAS_SIZE_CLASSES} AND {has_dims('indic_sb=V11110')}",
        "Number",
        "enterprises",
        size_class=("size_emp", "size"),
    ),
    "training_participation": _DatasetSql(
        _cell_filter("trng_lfs_08b", "unit=PC"),
        "Percentage",
        sex=_SEX,
        age=("age", "age_training"),
    ),
    "rd_expenditure": _DatasetSql(
        _cell_filter(
            "rd_e_berdindr2", "unit=MIO_EUR", "C25 C28 C31 C33 F M71 M72 N77 N78 N81"
        ),
        "EUR million",
    ),
    "hours_worked": _DatasetSql(
        _cell_filter(
            "lfsa_ewhun2", "unit=HR wstatus=EMP worktime=TOTAL age=Y_GE15 sex=T"
        ),
        "Hours",
    ),
    "fdi_inward": _DatasetSql(_cell_filter("bop_fdi6_pos", _FDI_DIMS), "EUR million"),
    "investment_per_person": _DatasetSql(
        _cell_filter("nama_10_cp_a21", "na_item=NCS_EMP asset10=N11N unit=I20"),
        "Index (2020=100)",
    ),
    "ip_investment": _DatasetSql(
        _cell_filter("nama_10_a64_p5", "na_item=P51G asset10=N117G unit=CP_MEUR"),
        "EUR million",
    ),
    "education_level": _DatasetSql(
        _cell_filter("edat_lfs_9910", "unit=PC age=Y25-64"),
        "Percentage",
        sex=_SEX,
        education_level=("isced11", "education"),
    ),
    "temporary_employment": _DatasetSql(
        _cell_filter("lfsa_etgan2", "age=Y_GE15 unit=THS_PER"), *_PERSONS_ARGS, sex=_SEX
    ),
    "hazardous_waste": _DatasetSql(
        _cell_filter("env_wasgen", "hazard=HAZ waste=TOTAL unit=T"), "Tonnes"
    ),
    "ict_usage": _DatasetSql(
        _cell_filter("isoc_r_ci_cm_pn2", "unit=PC_EMP indic_is=P_IUSE size_emp=GE10"),
        "Percentage",
    ),
    "internet_access": _DatasetSql(
        _cell_filter("isoc_r_ci_in_en2", "unit=PC_ENT"),
        *_ENTERPRISE_PCT_ARGS,
        internet_access=("indic_is", "internet"),
    ),
    "ai_usage": _DatasetSql(
        _cell_filter("isoc_r_eb_ain2", "unit=PC_ENT"),
        *_ENTERPRISE_PCT_ARGS,
        ai_usage=("indic_is", "ai"),
    ),
    "data_analytics": _DatasetSql(
        _cell_filter("isoc_eb_dan2", "unit=PC_ENT indic_is=E_DAOWN"),
        *_ENTERPRISE_PCT_ARGS,
    ),
    "innovation_expenditure": _DatasetSql(
        _cell_filter("inn_cis13_exp", "unit=THS_EUR expend=INN", _ALL_SECTORS),
        "EUR million",
        measure=_MILLIONS_MEASURE,
        size_class=_INNOVATION_SIZE,
    ),
    "innovation_expenditure_pct": _DatasetSql(
        _cell_filter("inn_cis13_exp", "unit=PC_EXP expend=INN", _ALL_SECTORS),
        "Percentage of total expenditure",
        size_class=_INNOVATION_SIZE,
    ),
    "production_index": _DatasetSql(
        IS_PRODUCTION, "Index (2021=100)", measure=_MEAN_MEASURE
    ),
    "fats_value_added": _DatasetSql(
        _cell_filter("fats_activ", "indic_sbs=AV_MEUR", "C28 C33 F M72 N77"),
        "EUR million",
        controlling_country=("c_ctrl", "control"),
    ),
    "turnover_share_eu": _DatasetSql(
        IS_TURNOVER,
        "Percentage",
        "turnover",
        _share_measure("taken WHERE geo = 'EU27_2020'", "year, nace_r2"),
    ),
    "turnover_share_gdp": _DatasetSql(
        IS_TURNOVER,
        "Percentage",
        "turnover",
        _share_measure(f"cells WHERE {IS_GDP}", "geo, year"),
    ),
}

EMPLOYMENT_BY_SEX = over(_DATASETS["employment_by_sex"].wide())
EMPLOYMENT_BY_AGE_SEX = over(_DATASETS["employment_by_age_sex"].wide())
TURNOVER = over(_DATASETS["turnover"].wide())
ENTERPRISES_BY_SIZE = over(_DATASETS["enterprises_by_size"].wide())
TRAINING_PARTICIPATION = over(_DATASETS["training_participation"].wide())
RD_EXPENDITURE = over(_DATASETS["rd_expenditure"].wide())
HOURS_WORKED = over(_DATASETS["hours_worked"].wide())
FDI_INWARD = over(_DATASETS["fdi_inward"].wide())
INVESTMENT_PER_PERSON = over(_DATASETS["investment_per_person"].wide())
IP_INVESTMENT = over(_DATASETS["ip_investment"].wide())
EDUCATION_LEVEL = over(_DATASETS["education_level"].wide())
TEMPORARY_EMPLOYMENT = over(_DATASETS["temporary_employment"].wide())
HAZARDOUS_WASTE = over(_DATASETS["hazardous_waste"].wide())
ICT_USAGE = over(_DATASETS["ict_usage"].wide())
INTERNET_ACCESS = over(_DATASETS["internet_access"].wide())
AI_USAGE = over(_DATASETS["ai_usage"].wide())
DATA_ANALYTICS = over(_DATASETS["data_analytics"].wide())
INNOVATION_EXPENDITURE = over(_DATASETS["innovation_expenditure"].wide())
INNOVATION_EXPENDITURE_PCT = over(_DATASETS["innovation_expenditure_pct"].wide())
PRODUCTION_INDEX = over(_DATASETS["production_index"].wide())
FATS_VALUE_ADDED = over(_DATASETS["fats_value_added"].wide())
TURNOVER_SHARE_EU = over(_DATASETS["turnover_share_eu"].wide())
TURNOVER_SHARE_GDP = over(_DATASETS["turnover_share_gdp"].wide())


def _union_datasets(form: Callable[[_DatasetSql], str], values: str) -> str:
    def aligned(name: str, dataset: _DatasetSql) -> str:
        first, second, *_ = *dataset.breakdowns, "''", "''"
        return f"""
            SELECT '{name}' AS dataset, country_code, country_name, year,
                   {first} AS breakdown_1, {second} AS breakdown_2, {values}
            FROM ({form(dataset)})"""

    return " UNION ALL ".join(aligned(*entry) for entry in _DATASETS.items())


ROW_TOTALS = _union_datasets(_DatasetSql.wide, "total_weighted, total_unweighted, unit")

TOTALS_FROM_RESPONSES = over(
    ROW_TOTALS,
    f"FROM ({LATEST_CELLS}) WHERE geo IS NOT NULL AND time_period IS NOT NULL",
    LATEST_LABELS,
)

_SECTOR_VALUES = f"""
    unnest({_ALL_SECTORS.split()}) AS nace_code,
    unnest([{", ".join(f"weighted_{sector}" for sector in SECTORS)}]) AS weighted,
    unnest([{", ".join(f"unweighted_{sector}" for sector in SECTORS)}]) AS unweighted, unit"""

TIDY_DATASETS = over(
    f"FROM ({_union_datasets(_DatasetSql.wide, _SECTOR_VALUES)}) WHERE unweighted IS NOT NULL"
)

WEIGHTED_LONG_DATASETS = over(f"""
SELECT l.* EXCLUDE (nace_r2),
       CASE WHEN {sector_in("C31 F F41 F42 F43 M71 N81")} THEN 'full' ELSE 'horizontal' END AS sector_class,
       if(sector_class = 'full', 1, m.weight) AS weight,
       if(sector_class = 'full', obs_value, if(m.weight = 0, 0, obs_value * m.weight)) AS weighted_value
FROM ({_union_datasets(_DatasetSql.long, "nace_r2, nace_r2 AS nace_code, value AS obs_value, copies, weight_type")}) l
LEFT JOIN (SELECT *, horizontal_code AS nace_code FROM ({BUILT_MATRIX})) m
    USING (weight_type, country_code, year, nace_code)""")

EXPORTED_RECORDS = f"""
SELECT row_number() OVER (ORDER BY country_code, country_name, year, sex, age) AS record_no,
       country_code, country_name, year, sex, age, weighted_f, total_weighted, total_unweighted,
       2 * ({" + ".join(f"(unweighted_{sector} IS NULL)::INT" for sector in SECTORS)}) AS empty_fields
FROM ({EMPLOYMENT_BY_AGE_SEX})"""

_N_CHANGED = " + ".join(
    f"(old.unweighted_{sector} IS DISTINCT FROM new.unweighted_{sector})::INT"
    for sector in SECTORS
)

REVISED_ROWS = f"""
SELECT country_code, country_name, year, sex, age,
       CASE WHEN old.unit IS NULL THEN 'inserted' WHEN new.unit IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       {_N_CHANGED} AS sectors_changed,
       old.total_weighted AS old_weighted, new.total_weighted AS new_weighted,
       old.total_unweighted AS old_unweighted, new.total_unweighted AS new_unweighted
FROM ({EMPLOYMENT_BY_AGE_SEX}) old FULL JOIN ({over(_DATASETS["employment_by_age_sex"].wide(), REVISED_CELLS)}) new
USING (country_code, country_name, year, sex, age)
WHERE sectors_changed > 0"""

_AREA_FILTERS = {
    "turnover_share_eu": f"(geo IN {MEMBER_GEOS} OR geo = 'EU27_2020')",
    "turnover_share_gdp": f"geo IN {MEMBER_GEOS}",
}


def _dataset_filter(name: str, where: str) -> str:
    period = "[0-9]{4}(?s:.*)" if name == "production_index" else "[0-9]{4}"
    listed = (
        f"{dim(dimension)} IN (SELECT code FROM code_labels WHERE code_list = '{code_list}')"
        for dimension, code_list in _DATASETS[name].breakdowns.values()
    )
    return " AND ".join(
        [
            where,
            f"regexp_full_match(time_period, '{period}')",
            _AREA_FILTERS.get(name, "true"),
            *listed,
        ]
    )


_SLICES = [
    *((name, dataset.where) for name, dataset in _DATASETS.items()),
    ("turnover_share_gdp", IS_GDP),
]
_DATASET_FILTERS = [(name, _dataset_filter(name, where)) for name, where in _SLICES]

REVISIONS_PER_DATASET = f"""
WITH winners AS (
    FROM cell_revisions QUALIFY row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY released_at DESC, revision_id DESC) = 1)
SELECT dataset, count(*) AS n_cells, count(*) FILTER (obs_value IS NULL) AS n_withdrawn,
       count(DISTINCT geo) AS n_geos, max(released_at)::DATE AS last_release_day
FROM ({" UNION ALL ".join(f"SELECT '{name}' AS dataset, * FROM winners WHERE {where}" for name, where in _DATASET_FILTERS)})
GROUP BY dataset"""

LONG_ENTERPRISES = over(f"""
SELECT row_number() OVER (ORDER BY country_code, year, nace_r2, size_class NULLS LAST, value) AS row_no,
       country_code, country_name, year, size_class, nace_r2 AS nace_code, value AS obs_value
FROM ({_DATASETS["enterprises_by_size"].long()})""")

TRADE_CELLS = f"""
WITH taken AS (
    SELECT geo AS country_code, coalesce(geo_label, geo) AS country_name, {YEAR} AS year, {dim("flow")} AS flow,
           nace_r2, obs_value
    FROM observations LEFT JOIN geo_labels USING (cube_code, geo)
    WHERE cube_code = 'DS-900101' AND {has_dims("unit=MIO_EUR")} AND flow IS NOT NULL AND {HAS_YEARLY_VALUE}
      AND regexp_full_match(nace_r2, '[A-Z][0-9]*')),
sums AS (
    SELECT country_code, country_name, year, flow, if({IS_DIVISION}, 'F', nace_r2) AS sector,
           sum(obs_value) AS unweighted
    FROM taken WHERE nace_r2 != 'F' OR NOT EXISTS (FROM taken WHERE {IS_DIVISION}) GROUP BY ALL),
paired AS (SELECT *, if({_IS_CORE}, unweighted, 0) AS weighted FROM sums),
layout AS (
    SELECT sector, 3 + 2 * row_number() OVER (ORDER BY NOT {sector_in(_ALL_SECTORS, "sector")}, sector) AS first_column,
           ' value for NACE code ' || if(sector = 'F', 'F(F41,F42,F43)', sector) AS suffix
    FROM (SELECT sector FROM sums UNION SELECT unnest({_ALL_SECTORS.split()})))
SELECT country_code, country_name, year, flow, (first_column + unnest([0, 1]))::INT AS column_no,
       unnest(['Weighted', 'Unweighted']) || suffix AS column_name, unnest([weighted, unweighted]) AS cell_value
FROM paired JOIN layout USING (sector)
UNION ALL
SELECT country_code, country_name, year, flow, ((SELECT max(first_column) FROM layout) + unnest([2, 3]))::INT,
       unnest(['Total Weighted Value', 'Total Unweighted Value']), unnest([sum(weighted), sum(unweighted)])
FROM paired GROUP BY country_code, country_name, year, flow"""

_PAIRED_SECTORS = ", ".join(
    f"landed.weighted_{sector}, revised.unweighted_{sector}" for sector in SECTORS
)

PAIRED_ORIGINAL_AND_REVISED = f"""
SELECT country_code, country_name, year, sex, age, {_PAIRED_SECTORS},
       landed.total_weighted, revised.total_unweighted, landed.unit
FROM ({EMPLOYMENT_BY_AGE_SEX}) landed
LEFT JOIN ({over(_DATASETS["employment_by_age_sex"].wide(), REVISED_CELLS)}) revised
USING (country_code, country_name, year, sex, age)"""

_VALIDATED_REQUESTS = f"""
    SELECT o.*, requested_at, list_sort(list_distinct(string_split(query, '&'))) AS filters,
           coalesce(verdict IN ('ok', 'empty'), false) AS is_usable
    FROM ({REQUEST_OUTCOMES}) o JOIN cube_requests USING (request_id)
    LEFT JOIN (SELECT response_id, verdict FROM ({RESPONSE_CLASSIFICATIONS})) USING (response_id)"""


def _totals_for_requests(requests: str) -> str:
    return f"""
        WITH held AS MATERIALIZED (
            FROM cube_responses WHERE response_id IN (SELECT response_id FROM ({requests}) WHERE is_usable))
        FROM (WITH cube_responses AS (FROM held) FROM ({TOTALS_FROM_RESPONSES}))"""


RELEASE_TOTALS_COMPARISON = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, lag(request_id) OVER same IS NULL AS is_first, lead(request_id) OVER same IS NULL AS is_last,
           last(is_usable) OVER (same ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS is_replaced
    FROM ({_VALIDATED_REQUESTS})
    WINDOW same AS (PARTITION BY cube_code, endpoint, filters ORDER BY requested_at, request_id))
SELECT dataset, country_code, country_name, year, breakdown_1, breakdown_2,
       old.total_weighted AS old_weighted, old.total_unweighted AS old_unweighted,
       new.total_weighted AS new_weighted, new.total_unweighted AS new_unweighted
FROM ({_totals_for_requests("FROM ranked WHERE is_first")}) old
FULL JOIN ({_totals_for_requests("FROM ranked WHERE if(is_replaced, is_last, is_first)")}) new
USING (dataset, country_code, country_name, year, breakdown_1, breakdown_2)"""

SUPERSEDED_CELLS = f"""
WITH usable AS MATERIALIZED (
    SELECT DISTINCT j.request_id, response_id, received_at
    FROM ({_VALIDATED_REQUESTS}) j JOIN cube_responses USING (response_id) WHERE is_usable),
held AS MATERIALIZED (
    SELECT {CELL_KEY}, obs_value, response_id, received_at FROM ({DECODED_CELLS}) JOIN usable USING (response_id)
    WHERE geo IS NOT NULL AND time_period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY received_at DESC, response_id DESC, cell_index DESC) = 1),
selected AS (
    SELECT {CELL_KEY}, obs_value, response_id, received_at
    FROM (WITH observations AS (FROM held) FROM ({REQUESTED_CELLS})) JOIN usable USING (request_id)),
decided AS (
    SELECT {CELL_KEY}, obs_value AS held_value, max(response_id) FILTER (holds) AS value_response_id,
           last(response_id ORDER BY received_at, response_id) AS deciding_response_id
    FROM (SELECT *, true AS holds FROM held UNION ALL SELECT *, false FROM selected) GROUP BY ALL)
SELECT {CELL_KEY}, if(value_response_id = deciding_response_id, 'current', 'withdrawn') AS status, held_value,
       value_response_id, deciding_response_id
FROM decided"""

_DATASET_CUBES = ", ".join(
    f"({list(_DATASETS).index(name)}, '{name}', '{cube}')"
    for name, where in _SLICES
    for cube in re.findall("cube_code = '([^']+)'", where)
)

TOTALS_UNTIL_FAILED_CUBE = f"""
WITH judged AS MATERIALIZED ({_VALIDATED_REQUESTS}),
cubes AS (
    SELECT cube_code, count(*) FILTER (NOT is_usable) AS n_failed,
           bool_or(is_usable) AND bool_and(is_usable OR contains(query, '&geo=')) AS is_whole
    FROM judged GROUP BY cube_code),
needs AS (
    SELECT turn, dataset, coalesce(sum(n_failed), 0)::BIGINT AS failed_requests,
           min(if(bool_and(is_whole IS TRUE), NULL, turn)) OVER () AS stop
    FROM (VALUES {_DATASET_CUBES}) AS wanted (turn, dataset, cube_code) LEFT JOIN cubes USING (cube_code)
    GROUP BY turn, dataset),
statuses AS (SELECT *, CASE WHEN turn = stop THEN 'failed' WHEN turn > stop THEN 'not_run' ELSE 'saved' END AS status
             FROM needs)
SELECT s.dataset, t.* EXCLUDE (dataset), status, failed_requests
FROM statuses s LEFT JOIN ({_totals_for_requests("FROM judged")}) t ON t.dataset = s.dataset AND status = 'saved'"""
