from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from sectorstats.session import build_session
from sectorstats.sources.tables import SCHEMAS
from sectorstats.storage import TableFolder
from tests.builders import TableBuilder
from tests.compare import data_dir
from tests.hostile_tables import generate_adversarial_rows

# Nullable columns, and tables that may contain duplicate rows.
_NULLABLE_COLUMNS = {
    "observations": ["nace_r2", "obs_value"],
    "cell_revisions": ["nace_r2", "obs_value"],
    "cube_requests": ["params", "nace_codes"],
    "cube_responses": ["http_status", "body"],
    "areas": ["parent_geo"],
    "weight_shares": [
        "primary_nace",
        "geo",
        "ref_year",
        "horizontal_nace",
        "turnover_weight",
        "enterprises_weight",
    ],
    "weight_store": [
        "country_code",
        "country_name",
        "horizontal_code",
        "weight",
        "primary_codes",
    ],
    "weight_edits": ["weight"],
}
_TABLES_ALLOWING_DUPLICATES = [
    "observations",
    "cell_revisions",
    "cube_responses",
    "weight_shares",
    "weight_edits",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory):
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def build(spark: SparkSession, tmp_path: Path) -> TableBuilder:
    return TableBuilder(spark, tmp_path / "input")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_values = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample tables with extra nulls and duplicate rows, in random order and split into two files each."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")
        row_indices = np.arange(len(table))
        # Rows that share an ID are exact duplicates and must remain identical.
        ids = (
            table[0].to_numpy()
            if table.column_names[0].endswith("_id")
            else row_indices
        )
        for column in _NULLABLE_COLUMNS.get(name, []):
            null_mask = np.isin(ids, rng.choice(ids, len(ids) // 100))
            masked_values = pc.if_else(
                null_mask, pa.scalar(None, table[column].type), table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, masked_values
            )
        if name in _TABLES_ALLOWING_DUPLICATES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 20)]
            )
        (folder / f"{name}.parquet").mkdir()
        for file_no, part_indices in enumerate(
            np.array_split(rng.permutation(row_indices), 2)
        ):
            pq.write_table(
                table.take(part_indices),
                folder / f"{name}.parquet" / f"{file_no}.parquet",
            )
    return str(folder)


@pytest.fixture(scope="session")
def hostile_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return TableBuilder(spark, tmp_path_factory.mktemp("hostile")).files(
        **generate_adversarial_rows(seed=1)
    )
