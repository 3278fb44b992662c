"""Jobs that build, maintain and apply weights. Inputs are read from ``data_dir``; outputs go under ``output_dir``."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.operators.areas import members
from sectorstats.sources.share_csv import load_shares_from_folder
from sectorstats.sources.tables import read_or_default
from sectorstats.storage import output_folder
from sectorstats.weights.apply import (
    WEIGHTED_CELL_COLUMNS,
    assign_weight_types,
    apply_cell_weights,
)
from sectorstats.weights.colocated import ColocatedRowStore
from sectorstats.weights.edits import upsert_edits
from sectorstats.weights.gaps import inherit_from_ancestors, roll_forward
from sectorstats.weights.lookup import look_up
from sectorstats.weights.matrix import (
    to_matrix_schema,
    build_weight_template,
    resolve_type,
)
from sectorstats.weights.shares import sum_shares
from sectorstats.weights.store import WeightStore

log = logging.getLogger(__name__)


def weight_matrix_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Build the complete matrix from ``weight_shares``, or from the CSV files in ``csv_folder``, and save it."""
    output = output_folder(spark, output_dir)
    if csv_folder:
        shares = load_shares_from_folder(csv_folder, output)
    else:
        shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    return WeightStore(output).save_built(shares, areas)


def weight_matrix_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the manually edited ``weight_store`` and overwrite the saved matrix with the result."""
    stored_matrix = spark.read.parquet(f"{data_dir}/weight_store.parquet")
    return WeightStore(output_folder(spark, output_dir)).save_refreshed(stored_matrix)


def weight_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``weight_edits`` into ``weight_store`` and overwrite the saved matrix with the result."""
    stored_matrix = spark.read.parquet(f"{data_dir}/weight_store.parquet")
    edits = spark.read.parquet(f"{data_dir}/weight_edits.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    merged = upsert_edits(to_matrix_schema(stored_matrix), edits, areas)
    return WeightStore(output_folder(spark, output_dir)).save(merged)


def weight_type_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weight_type: str = "employment",
) -> DataFrame:
    """Overwrite one weight type in the saved matrix with the members' summed shares, and return the matrix.

    If no saved matrix exists, it is first initialized from ``weight_store``.
    """
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    store = WeightStore(output_folder(spark, output_dir))
    if not store.exists():
        store.save(
            to_matrix_schema(spark.read.parquet(f"{data_dir}/weight_store.parquet"))
        )
    resolved_type = resolve_type(weight_type)
    share_sums = sum_shares(shares, [resolved_type]).join(members(areas), "geo")
    weights = share_sums.withColumnsRenamed(
        {"geo": "country_code", "area_name": "country_name", resolved_type: "weight"}
    )
    weights = weights.fillna({"weight": 0.0})
    return store.replace_type(weight_type, weights)


def weight_type_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = (
        "employment",
        "value_added",
        "Value Added",
        "Exports",
        "imports",
    ),
) -> DataFrame:
    """Save ``weight_store`` by weight type, then load the type each name resolves to, labeled in ``requested``."""
    stored_matrix = spark.read.parquet(f"{data_dir}/weight_store.parquet")
    store = WeightStore(output_folder(spark, output_dir))
    store.save(to_matrix_schema(stored_matrix))
    log.info("the saved matrix has the types %s", store.types())
    return reduce(
        DataFrame.union,
        (
            store.load(name).select(F.lit(name).alias("requested"), "*")
            for name in names
        ),
    )


def weight_template(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weight_type: str = "employment",
    years: Sequence[int] = (2025, 2026),
) -> DataFrame:
    """Build an all-zero template for the area names in ``weight_store`` and save it as a matrix under ``template``."""
    stored_matrix = spark.read.parquet(f"{data_dir}/weight_store.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    template = build_weight_template(
        to_matrix_schema(stored_matrix), areas, weight_type, years
    )
    return WeightStore(output_folder(spark, output_dir).folder("template")).save(
        template
    )


def weight_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the stored weight for each edit's key, or the reason the lookup failed. The edits are not applied."""
    edits = spark.read.parquet(f"{data_dir}/weight_edits.parquet")
    stored_matrix = spark.read.parquet(f"{data_dir}/weight_store.parquet")
    keys = edits.select(
        "edit_id", "country", "ref_year", "data_type", "nace_code"
    ).distinct()
    result = look_up(keys, to_matrix_schema(stored_matrix), strict)
    return result.select("edit_id", "weight_type", "status", "row_no", "weight")


def apply_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yearly observation with its weight and weighted value, both null outside the matrix's grid."""
    observations = spark.read.parquet(f"{data_dir}/observations.parquet")
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    return apply_cell_weights(observations, shares, areas)


def apply_stored_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Apply the saved, manually edited matrix to each yearly observation. Designed to be rerun after each edit.

    The first run, or any run with ``force``, writes the observations to a bucketed table. Later runs join them to the
    current weights without a shuffle. If no saved matrix exists, ``weight_store`` is refreshed and saved first.
    """
    output = output_folder(spark, output_dir)
    weight_store = WeightStore(output)
    row_store = ColocatedRowStore(output)
    if not weight_store.exists():
        weight_store.save_refreshed(
            spark.read.parquet(f"{data_dir}/weight_store.parquet")
        )
    if force or not row_store.exists():
        row_store.save(
            assign_weight_types(spark.read.parquet(f"{data_dir}/observations.parquet"))
        )
    return row_store.weighted().select(*WEIGHTED_CELL_COLUMNS)


def weight_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members' turnover weights, filling missing ones from the nearest ancestor area."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    return inherit_from_ancestors(shares, areas)


def weight_roll_forward(
    spark: SparkSession, data_dir: str, last_year: int = 2030
) -> DataFrame:
    """Extrapolate weights year by year from 2024 through ``last_year``."""
    shares = spark.read.parquet(f"{data_dir}/weight_shares.parquet")
    areas = read_or_default(spark, data_dir, "areas")
    return roll_forward(shares, areas, last_year)
