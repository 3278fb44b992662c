"""Compare jobs that have a SQL equivalent against DuckDB, using dirty sample data and adversarial inputs."""

import pytest
from sectorstats.sources import sql as source_sql
from sectorstats.streaming import jobs as stream_jobs
from sectorstats.streaming import sql as stream_sql
from tests.compare import assert_matches_sql

STREAM_JOBS = [
    (stream_jobs.stream_cube_decode, source_sql.LATEST_CELLS),
    (stream_jobs.stream_weighted_employment, stream_sql.EMPLOYMENT_TOTALS),
    (stream_jobs.stream_weight_history, stream_sql.WEIGHT_HISTORY),
    (stream_jobs.stream_release_monitor, stream_sql.RELEASE_COUNTS),
]


@pytest.mark.parametrize(
    ("job", "statement"), STREAM_JOBS, ids=[job.__name__ for job, _ in STREAM_JOBS]
)
def test_streaming_job_matches_sql_on_shuffled_batches(
    spark, rough_data, job, statement
):
    assert_matches_sql(job(spark, rough_data, files_per_batch=1), statement, rough_data)
