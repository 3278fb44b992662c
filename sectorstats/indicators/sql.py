"""Independent DuckDB SQL reference queries for the indicator jobs. Tests compare the job output against them."""

from sectorstats.operators.sql import (
    HORIZONTAL_SECTORS,
    IS_DIVISION,
    IS_EMPLOYMENT,
    IS_GDP,
    IS_PRODUCTION,
    IS_TURNOVER,
    MEMBER_GEOS,
    YEAR,
    HAS_YEARLY_VALUE,
    dim,
    has_dims,
    sector_in,
)
from sectorstats.plans import sql as datasets
from sectorstats.weights.sql import SHARE_WEIGHTS


def persons_employed_sql(source_table: str = "observations") -> str:
    return f"""(
        SELECT geo, {YEAR} AS year, nace_r2, sum(round_even(obs_value * 1000, 0)) AS persons, count(*) AS n_rows
        FROM {source_table} WHERE {IS_EMPLOYMENT} AND {has_dims("sex=T", "age=Y_GE15")} AND {HAS_YEARLY_VALUE} GROUP BY ALL)"""


def weighted(
    source_sql: str,
    weight_type: str,
    weight_col: str = "weight",
    weights_sql: str = SHARE_WEIGHTS,
) -> str:
    return f"""(
        SELECT f.*, if({sector_in("C31 F41 F42 F43 M71 N81")}, 1, coalesce(w.weight, 0)) AS {weight_col}
        FROM {source_sql} f LEFT JOIN (FROM ({weights_sql}) WHERE weight_type = '{weight_type}') w
          ON w.geo = f.geo AND w.year = f.year AND horizontal_code = nace_r2)"""


def _code_label_sql(code_list: str, code: str) -> str:
    return f"(SELECT code_label FROM code_labels WHERE code_list = '{code_list}' AND code = '{code}')"


def _turnover_percent_sql(denominator: str) -> str:
    return f"""if({denominator} = 0, nullif(sign(turnover), 0) * 'inf'::DOUBLE,
                  round_even(turnover / nullif({denominator}, 0) * 100 * 10000, 0) / 10000)"""


_TURNOVER_SUBQUERY = f"""(
    SELECT geo, {YEAR} AS year, nace_r2, sum(obs_value) AS turnover FROM observations
    WHERE {IS_TURNOVER} AND coalesce({dim("size_emp")}, 'TOTAL') = 'TOTAL' AND {HAS_YEARLY_VALUE} GROUP BY ALL)"""

_WEIGHTED_COLUMN_PAIRS = ", ".join(
    f"[f.weighted_{sector}, t.weighted_{sector}]" for sector in datasets.SECTORS
)

FEMALE_SHARE = f"""
WITH employment AS ({datasets.EMPLOYMENT_BY_SEX}),
paired AS (
    SELECT country_code, country_name, year, [p FOR p IN [{_WEIGHTED_COLUMN_PAIRS}] IF list_count(p) = 2] AS pairs,
           f.weighted_f / nullif(t.weighted_f, 0) * 100 AS narrow_female_pct
    FROM employment f JOIN employment t USING (country_code, country_name, year)
    WHERE f.sex = {_code_label_sql("sex", "F")} AND t.sex = {_code_label_sql("sex", "T")})
SELECT country_code, country_name, year, len(pairs)::INT AS n_sectors,
       coalesce(list_sum([p[1] FOR p IN pairs]), 0) AS women, coalesce(list_sum([p[2] FOR p IN pairs]), 0) AS persons,
       women / nullif(persons, 0) * 100 AS female_pct, narrow_female_pct
FROM paired"""

EMPLOYMENT_GROWTH = f"""
WITH figures AS {weighted(persons_employed_sql(), "persons_employed")}
SELECT geo, now.year, count(*)::INT AS n_sectors,
       sum(now.persons * now.weight) AS total_now, sum(earlier.persons * earlier.weight) AS total_before,
       total_now / nullif(total_before, 0) * 100 AS growth_index,
       sum(now.persons * earlier.weight) / nullif(total_before, 0) * 100 AS volume_index
FROM figures now JOIN figures earlier USING (geo, nace_r2)
WHERE earlier.year = now.year - 1
GROUP BY geo, now.year"""

MOST_SPECIALISED = f"""
WITH shares AS (
    SELECT *, persons / sum(persons) OVER area AS area_share FROM {persons_employed_sql()} WHERE geo IN {MEMBER_GEOS}
    WINDOW area AS (PARTITION BY geo, year) QUALIFY sum(persons) OVER area >= 10000)
SELECT year, nace_r2 AS nace_code, (row_number() OVER (sector ORDER BY area_share DESC, geo))::INT AS place,
       geo, persons, area_share,
       area_share / nullif(sum(persons) OVER sector / sum(persons) OVER (PARTITION BY year), 0) AS location_quotient
FROM shares
WINDOW sector AS (PARTITION BY year, nace_r2)
QUALIFY place <= 10 AND persons > 0"""

TURNOVER_PER_PERSON = f"""
SELECT geo, year, count(*)::INT AS n_sectors, sum(t.turnover * t.weight) AS turnover,
       sum(p.persons * p.weight) AS persons,
       sum(t.turnover * t.weight) * 1000000 / nullif(sum(p.persons * p.weight), 0) AS eur_per_person
FROM {weighted(_TURNOVER_SUBQUERY, "turnover")} t JOIN {weighted(persons_employed_sql(), "persons_employed")} p USING (geo, year, nace_r2)
WHERE geo IN {MEMBER_GEOS}
GROUP BY geo, year"""

TURNOVER_SHARES = f"""
WITH figures AS (
    FROM {_TURNOVER_SUBQUERY} UNION ALL SELECT geo, year, 'F', sum(turnover) FROM {_TURNOVER_SUBQUERY} WHERE {IS_DIVISION} GROUP BY ALL)
SELECT geo, year, nace_r2 AS nace_code, turnover, {_turnover_percent_sql("whole")} AS eu_share, {_turnover_percent_sql("gdp")} AS gdp_share
FROM figures
LEFT JOIN (SELECT year, nace_r2, turnover AS whole FROM figures WHERE geo = 'EU27_2020') USING (year, nace_r2)
LEFT JOIN (SELECT geo, {YEAR} AS year, max(obs_value) AS gdp
           FROM observations WHERE {IS_GDP} AND {HAS_YEARLY_VALUE} GROUP BY ALL)
    USING (geo, year)
WHERE geo IN {MEMBER_GEOS}"""

PRODUCTION_MOMENTUM = f"""
WITH months AS (
    SELECT geo, nace_r2 AS nace_code, time_period, avg(obs_value) AS index_value,
           {YEAR} * 12 + try_cast(time_period[6:] AS INT) AS month_no
    FROM observations
    WHERE {IS_PRODUCTION} AND obs_value IS NOT NULL AND regexp_full_match(time_period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
    GROUP BY geo, nace_r2, time_period)
SELECT geo, nace_code, now.time_period, now.index_value,
       (count(*) FILTER (now.month_no - earlier.month_no < 12))::INT AS n_months,
       avg(earlier.index_value) FILTER (now.month_no - earlier.month_no < 12) AS trailing_mean,
       now.index_value / nullif(max(earlier.index_value) FILTER (now.month_no - earlier.month_no = 12), 0)
           * 100 AS yoy_index
FROM months now JOIN months earlier USING (geo, nace_code)
WHERE now.month_no - earlier.month_no BETWEEN 0 AND 12
GROUP BY geo, nace_code, now.time_period, now.index_value"""

AREA_SCORECARD = f"""
WITH shown AS (
    SELECT 'hours_worked' AS dataset, * FROM ({datasets.HOURS_WORKED})
    UNION ALL BY NAME SELECT 'investment_per_person' AS dataset, * FROM ({datasets.INVESTMENT_PER_PERSON})
    UNION ALL BY NAME SELECT 'ict_usage' AS dataset, * FROM ({datasets.ICT_USAGE})
    UNION ALL BY NAME SELECT 'data_analytics' AS dataset, * FROM ({datasets.DATA_ANALYTICS})
    UNION ALL BY NAME SELECT 'ai_usage' AS dataset, * FROM ({datasets.AI_USAGE})
    WHERE ai_usage = {_code_label_sql("ai", "E_AI_TANY")}
    UNION ALL BY NAME SELECT 'training_participation' AS dataset, * FROM ({datasets.TRAINING_PARTICIPATION})
    WHERE sex = {_code_label_sql("sex", "T")} AND age = {_code_label_sql("age_training", "Y18-74")})
SELECT dataset, country_code AS geo, year, round(unweighted_f, 8) AS figure,
       rank() OVER (peers ORDER BY figure DESC) AS place, count(*) OVER peers AS n_peers,
       median(figure) OVER peers AS peer_median
FROM shown WHERE country_code IN {MEMBER_GEOS}
WINDOW peers AS (PARTITION BY dataset, year)
QUALIFY year = max(year) OVER (PARTITION BY dataset, country_code)"""

_PERSONS_AND_TURNOVER_SUBQUERY = f"""(
    SELECT 'persons' AS measure, geo, year, nace_r2, persons AS value, weight
    FROM {weighted(persons_employed_sql(), "persons_employed")}
    UNION ALL SELECT 'turnover', geo, year, nace_r2, turnover, weight FROM {weighted(_TURNOVER_SUBQUERY, "turnover")})"""

_PRIMARY_SECTORS = "C31 F41 F42 F43 M71 N81"

FOOTPRINT_BY_PRIMARY_SECTOR = f"""
WITH given AS (
    SELECT unnest(['persons', 'turnover']) AS measure, geo, ref_year AS year, horizontal_nace AS nace_r2,
           if({sector_in(_PRIMARY_SECTORS, "primary_nace")}, primary_nace, 'unassigned') AS served,
           unnest([persons_employed_weight, turnover_weight]) AS share
    FROM weight_shares WHERE ref_year != 2024 AND {sector_in(HORIZONTAL_SECTORS, "horizontal_nace")}),
counted AS (
    SELECT measure, geo, year, nace_r2, [0.1, 0.2, 0.7][year - 2020]::DOUBLE AS coefficient
    FROM given WHERE year BETWEEN 2021 AND 2023 GROUP BY measure, geo, year, nace_r2 HAVING sum(share) > 0),
parts AS (SELECT *, coefficient / sum(coefficient) OVER (PARTITION BY measure, geo, nace_r2) AS part FROM counted),
shares AS (
    SELECT measure, geo, year, nace_r2, served, sum(share) AS share FROM given GROUP BY ALL
    UNION ALL
    SELECT measure, geo, 2024, nace_r2, served, sum(share * part)
    FROM given JOIN parts USING (measure, geo, year, nace_r2) GROUP BY measure, geo, nace_r2, served)
SELECT measure, geo, year, served AS primary_nace, sum(if(nace_r2 = served, value, 0)) AS direct,
       coalesce(sum(value * share), 0) AS indirect
FROM (SELECT *, unnest({[*_PRIMARY_SECTORS.split(), "unassigned"]}) AS served FROM {_PERSONS_AND_TURNOVER_SUBQUERY} WHERE geo IN {MEMBER_GEOS})
LEFT JOIN shares USING (measure, geo, year, nace_r2, served)
GROUP BY ALL"""

WEIGHTED_AGGREGATE = f"""
WITH figures AS (
    SELECT *, geo IN (SELECT geo FROM areas WHERE is_member AND parent_geo IS NULL) AS is_country FROM {_PERSONS_AND_TURNOVER_SUBQUERY})
SELECT measure, year, nace_r2 AS nace_code, count(*) FILTER (is_country) AS n_countries,
       sum(value) FILTER (is_country) AS countries_value,
       sum(value * weight) FILTER (is_country) AS countries_weighted,
       if({sector_in(_PRIMARY_SECTORS)}, 1, countries_weighted / nullif(countries_value, 0)) AS implied_weight,
       max(value) FILTER (geo = 'EU27_2020') AS published, published * implied_weight AS aggregate_weighted
FROM figures WHERE is_country OR geo = 'EU27_2020'
GROUP BY measure, year, nace_r2"""

TEMPORARY_EMPLOYEES = f"""
SELECT country_code, e.country_name, year, sex, t.total_unweighted AS temporary_employees, e.unweighted_f AS persons,
       temporary_employees / nullif(persons, 0) * 100 AS temporary_pct
FROM ({datasets.EMPLOYMENT_BY_SEX}) e JOIN ({datasets.TEMPORARY_EMPLOYMENT}) t USING (country_code, year, sex)
WHERE persons IS NOT NULL"""
