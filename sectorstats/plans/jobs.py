"""Jobs for multiple datasets or alternative output formats. Each reads from ``data_dir`` and writes under ``output_dir``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import SHARE_TYPES
from sectorstats.functions import count_true
from sectorstats.indicators.processors import Processor, list_indicators
from sectorstats.operators.headers import rename_from_headers
from sectorstats.operators.ordering import add_csv_row_numbers, add_parquet_row_numbers
from sectorstats.operators.reshape import (
    sector_column,
    list_sectors,
    unpivot_sectors,
    union_totals,
    to_wide,
    to_wide_paired,
    unpivot_values,
)
from sectorstats.operators.revisions import merge_revisions
from sectorstats.operators.slicing import Slice
from sectorstats.plans import catalog
from sectorstats.plans.build import (
    build_long_rows,
    build_long_table,
    union_long_tables,
    build_wide_table,
)
from sectorstats.plans.dataset import Breakdown, Dataset
from sectorstats.plans.dataset_jobs import publish_dataset
from sectorstats.plans.export import export_table
from sectorstats.plans.fetch_plan import plan_requests
from sectorstats.plans.full_run import run_pipeline
from sectorstats.plans.publish import DatasetStore, stage_inputs_by_cube
from sectorstats.plans.refresh import refresh_dataset, summarize_revisions
from sectorstats.session import estimate_num_partitions
from sectorstats.sources.requests import endpoint, query_string
from sectorstats.sources.tables import InputTables
from sectorstats.storage import materialized, output_folder, result_of
from sectorstats.storage.folders import new_scratch_path
from sectorstats.weights.apply import apply_share_weights, apply_weights
from sectorstats.weights.shares import weights_from_shares

# A custom dataset outside the catalog. It has no sector list, so every well-formed sector code in the data gets columns.
TRADE = Dataset(
    "trade",
    Slice(
        {"DS-900101": None},
        {"unit": "MIO_EUR"},
        where=[lambda: F.col("nace_r2").rlike(r"^[A-Z][0-9]*\z")],
    ),
    unit="EUR million",
    breakdowns=[Breakdown("flow", "flow")],
    display_headers=True,
)


def publish_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_only: bool = True,
) -> DataFrame:
    """Build the weight matrix and all datasets from raw responses and shares, and return the saved row totals.

    If ``extract_only`` is false, the built-in indicators are computed as well.
    """
    output = output_folder(spark, output_dir)
    run_pipeline(InputTables(spark, data_dir), output, extract_only=extract_only)
    return union_totals(DatasetStore(output).read_all())


def dataset_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return all saved datasets, or only ``name``, unpivoted to one row per populated sector.

    Missing datasets are first published from the ingested observations.
    """
    output = output_folder(spark, output_dir)
    run_pipeline(
        InputTables(spark, data_dir), output, from_answers=False, extract_only=True
    )
    store = DatasetStore(output)
    return unpivot_sectors(
        store.read_all() if name is None else {name: store.read(name)}
    )


def run_registered_processors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processors: Mapping[str, Processor] | None = None,
) -> DataFrame:
    """Run the processors (the built-in ones by default) on the saved datasets and list the saved indicators.

    Missing datasets are first published from the ingested observations.
    """
    output = output_folder(spark, output_dir)
    run_pipeline(
        InputTables(spark, data_dir), output, from_answers=False, processors=processors
    )
    return list_indicators(output)


def custom_dataset_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: Dataset = TRADE,
) -> DataFrame:
    """Publish a user-defined dataset and return each non-null value of the saved table with its column name."""
    return rename_from_headers(
        unpivot_values(
            publish_dataset(dataset, spark, data_dir, output_dir), len(dataset.key)
        )
    )


def standardize_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: Dataset = catalog.ENTERPRISES_BY_SIZE,
) -> DataFrame:
    """Write a dataset in sorted long format to ``long/<name>`` and return it with row numbers."""
    table = output_folder(spark, output_dir).folder("long").table(dataset.name)
    saved_df = table.save(build_long_table(dataset, InputTables(spark, data_dir)))
    return add_parquet_row_numbers(saved_df).select(
        F.col("position").alias("row_no"), *saved_df.columns
    )


def weighted_long_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all built-in datasets in long format with their weights. Missing weights are null here, not 0.

    Each row represents ``copies`` identical rows; the count exceeds 1 only in the two share datasets.
    """
    tables = InputTables(spark, data_dir)
    # The result reads from the staged cells, which avoids materializing the larger long tables.
    staged_tables = stage_inputs_by_cube(
        tables, catalog.DATASETS, new_scratch_path(spark)
    )
    long_df = union_long_tables(catalog.DATASETS, staged_tables)
    num_partitions = estimate_num_partitions(
        spark, staged_tables["observations"].count()
    )
    share_types = [
        share_type
        for share_type in SHARE_TYPES
        if any(dataset.weight_type == share_type for dataset in catalog.DATASETS)
    ]
    return apply_share_weights(
        long_df,
        tables["weight_shares"],
        tables["areas"],
        share_types,
        "country_code",
        min_buckets=num_partitions,
    )


def reshape_to_wide(
    spark: SparkSession, data_dir: str, dataset: Dataset = catalog.ENTERPRISES_BY_SIZE
) -> DataFrame:
    """Weight a dataset's long table and pivot it to wide format, using steps that work on any long table."""
    tables = InputTables(spark, data_dir)
    weights_df = weights_from_shares(tables["weight_shares"], tables["areas"])
    weighted_df = apply_weights(
        materialized(build_long_table(dataset, tables)),
        weights_df,
        dataset.weight_type,
        geo="country_code",
    )
    return to_wide(weighted_df, dataset.breakdown_columns, dataset.unit)


def pivot_paired(
    spark: SparkSession, data_dir: str, dataset: Dataset = catalog.EMPLOYMENT_BY_AGE_SEX
) -> DataFrame:
    """Pivot two long tables into one wide table: weighted original values alongside unweighted revised values."""
    tables = InputTables(spark, data_dir)
    weights_df = weights_from_shares(tables["weight_shares"], tables["areas"])
    cells_df, revisions_df = (
        tables[name].where(dataset.reads) for name in ("observations", "cell_revisions")
    )
    original_df = result_of(spark, lambda: build_long_rows(dataset, tables))
    revised_tables = tables.replace(
        observations=merge_revisions(cells_df, revisions_df)
    )
    revised_df = result_of(spark, lambda: build_long_rows(dataset, revised_tables))

    weighted_df = apply_weights(
        original_df, weights_df, dataset.weight_type, geo="country_code"
    )
    weighted_df = weighted_df.withColumn(
        "obs_value", F.col("weighted_value") * F.col("copies")
    )
    unweighted_df = revised_df.withColumn(
        "obs_value", F.col("obs_value") * F.col("copies")
    )
    return to_wide_paired(
        weighted_df, unweighted_df, dataset.breakdown_columns, dataset.unit
    )


def dataset_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: Dataset = catalog.EMPLOYMENT_BY_AGE_SEX,
) -> DataFrame:
    """Export a dataset to ``csv/<name>`` as sorted CSV with display headers, and return a summary of each record."""
    wide_df = build_wide_table(dataset, InputTables(spark, data_dir)).orderBy(
        *dataset.key
    )
    exported_df = rename_from_headers(
        export_table(output_folder(spark, output_dir), dataset.name, wide_df).read()
    )
    measures = dataset.measures
    value_cols = (
        F.col(sector_column(measure, sector))
        for sector in list_sectors(exported_df)
        for measure in measures
    )
    null_count = count_true(value_col.isNull() for value_col in value_cols)
    total_cols = (f"total_{measure}" for measure in measures)
    summary_df = exported_df.select(
        *dataset.key, "weighted_f", *total_cols, null_count.alias("empty_fields")
    )
    return add_csv_row_numbers(summary_df).select(
        F.col("position").alias("record_no"), *summary_df.columns
    )


def revision_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: Dataset = catalog.EMPLOYMENT_BY_AGE_SEX,
) -> DataFrame:
    """Merge the source revisions into a saved dataset, and return the published rows that changed.

    If the dataset is not saved yet, it is published from the unrevised cells first.
    """
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    store = DatasetStore(output)
    store.publish(store.missing([dataset]), tables)
    return refresh_dataset(dataset, tables, output)


def stale_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the built-in datasets whose source cells have been revised but that a restarted run would still reuse.

    With ``output_dir``, only datasets saved there and not refreshed since the revisions are listed. Without it,
    every dataset is treated as not yet refreshed.
    """
    output = None if output_dir is None else output_folder(spark, output_dir)
    return summarize_revisions(catalog.DATASETS, InputTables(spark, data_dir), output)


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests, one per slice and area, needed to fetch the source data for all built-in datasets."""
    tables = InputTables(spark, data_dir)
    requests_df = plan_requests(
        catalog.DATASETS, tables["code_labels"], tables["areas"]
    )
    return requests_df.select(
        "request_id",
        "cube_code",
        endpoint().alias("endpoint"),
        query_string().alias("query"),
    )
