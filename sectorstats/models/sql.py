"""What the trend job returns, stated independently in DuckDB SQL. The tests compare the two."""

from sectorstats.operators.sql import IS_YEAR, YEAR

SERIES_TRENDS = f"""
SELECT cube_code, dims, nace_r2, geo, count(*)::INT AS n_years, max(year) + 1 AS next_year,
       exp(regr_slope(level, year)) AS growth_factor,
       exp(regr_intercept(level, year) + regr_slope(level, year) * next_year) AS nowcast
FROM (SELECT cube_code, dims, nace_r2, geo, {YEAR} AS year, ln(avg(obs_value)) AS level
      FROM observations WHERE obs_value > 0 AND {IS_YEAR} GROUP BY ALL)
GROUP BY cube_code, dims, nace_r2, geo
HAVING n_years >= 4"""
