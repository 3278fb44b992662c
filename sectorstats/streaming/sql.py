"""Independent DuckDB reference queries for the streaming jobs. Tests compare the final tables against them.

The reference query for the latest cells is ``sources.sql.LATEST_CELLS``.
"""

from sectorstats.indicators.sql import persons_employed_sql, weighted
from sectorstats.operators.sql import REVISED_CELLS
from sectorstats.weights.sql import RESOLVED_EDITS

EMPLOYMENT_TOTALS = f"""
SELECT geo, year, sum(persons * weight) AS total_weighted, sum(persons) AS total_unweighted
FROM {weighted(persons_employed_sql(f"({REVISED_CELLS})"), "persons_employed")}
GROUP BY ALL"""

WEIGHT_HISTORY = f"""
SELECT edit_id, weight_type, country_code, year, horizontal_code AS nace_code, weight,
       (row_number() OVER edits)::INT AS version, lead(edit_id) OVER edits AS replaced_by
FROM ({RESOLVED_EDITS})
WINDOW edits AS (PARTITION BY weight_type, country_code, year, horizontal_code ORDER BY edited_at, edit_id)"""

RELEASE_COUNTS = """
SELECT cube_code, released_at::DATE AS release_day, count(*) AS n_revisions,
       count(*) FILTER (obs_value IS NULL) AS n_withdrawn,
       count(*) FILTER (received_at > released_at + INTERVAL 24 HOURS) AS n_late,
       floor(max(epoch_us(received_at) - epoch_us(released_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM cell_revisions)
GROUP BY ALL"""
