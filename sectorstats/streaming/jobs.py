"""Streaming jobs. Each one ingests the files available in ``data_dir`` and returns its output table.

When rerun with the same ``output_dir``, a job processes only new files. ``files_per_batch`` splits a backlog
into several micro-batches, and a trigger ``interval`` such as "1 minute" keeps the job running.

Each micro-batch writes only changed rows, using Spark's state store to track what it needs. Late data must never
be dropped, so there is no watermark, and the state store is RocksDB unless the session configures another provider.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import CELL_SORT_KEY, CELL_KEY, DETAILED_SECTORS
from sectorstats.functions import is_year, year_of
from sectorstats.indicators.sector_figures import ALL_EMPLOYED, with_weight
from sectorstats.operators.joins import matching, prune_for_join
from sectorstats.operators.ordering import add_row_numbers
from sectorstats.sources import jsonstat
from sectorstats.sources.tables import InputTables
from sectorstats.storage import materialized, output_folder
from sectorstats.streaming.change_log import ChangeLog
from sectorstats.weights.edits import resolve_edits
from sectorstats.weights.matrix import MATRIX_KEY
from sectorstats.weights.shares import weights_from_shares

# A revision is late if it arrives more than this long after its release.
_MAX_LATENESS_SECONDS = 24 * 3600


def stream_cube_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode incoming responses and maintain each cell's latest value and version count.

    Responses are deduplicated by ID in the state store, so each is decoded once. Cells are written to
    ``newest_cells``, and failed or malformed responses to ``quarantined_answers``.
    """
    output = output_folder(spark, output_dir)
    quarantine = ChangeLog(
        output, "quarantined_answers", lambda df: df.drop("batch_no")
    )
    latest_version = F.max(
        F.struct("received_at", "response_id", "cell_index", "obs_value")
    ).alias("newest")

    def merge_cell_versions(versions_df: DataFrame) -> DataFrame:
        per_cell_df = versions_df.groupBy(*CELL_SORT_KEY).agg(
            latest_version, F.sum("n_versions").alias("n_versions")
        )
        return per_cell_df.select(*CELL_KEY, "newest.*", "n_versions")

    def decode_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
        documents_df = materialized(jsonstat.parse_responses(batch_df))
        quarantine.add(jsonstat.get_invalid_responses(documents_df), batch_no)
        # Deduplicate within each response: a repeated code yields duplicate cells, which count as one version.
        per_response_df = (
            jsonstat.decode_cells(documents_df)
            .groupBy(*CELL_SORT_KEY, "response_id")
            .agg(latest_version)
        )
        return merge_cell_versions(
            per_response_df.select(*CELL_KEY, "newest.*", F.lit(1).alias("n_versions"))
        )

    responses_df = (
        InputTables(spark, data_dir)
        .stream("cube_responses", files_per_batch)
        .dropDuplicates(["response_id"])
    )
    cells_df = ChangeLog(output, "newest_cells", merge_cell_versions).follow(
        responses_df, decode_batch, interval
    )
    return cells_df.select(*CELL_KEY, "obs_value", "response_id", "n_versions")


def stream_weighted_employment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute employment totals from the ingested observations and update them as revisions arrive.

    The state holds each sector's base value and latest revision per area, year and ``dims``. Withdrawals are kept
    as tombstones, so an older, out-of-order revision cannot restore the cell. ``employment_totals`` uses the same
    key, so an area broken down by an additional dimension has several subtotals and does not become a hot key.
    """
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    group_keys = ["geo", "year", "dims"]

    # Snapshot the weights so that subtotals from different runs are consistent.
    weights_table = output.table("employment_weights", cluster_by=["geo"])
    if not weights_table.exists():
        weights_table.save(
            weights_from_shares(
                tables["weight_shares"], tables["areas"], ["persons_employed"]
            )
        )

    def aggregate_sector_employment(sector: str) -> Column:
        persons = F.rint(F.col("obs_value") * 1000)
        is_sector = F.col("nace_r2") == sector
        is_revision = F.col("revision_id").isNotNull()
        latest = F.max(
            F.when(
                is_sector & is_revision,
                F.struct("released_at", "revision_id", persons.alias("persons")),
            )
        )
        current = F.when(
            latest.isNull(), F.sum(F.when(is_sector & ~is_revision, persons))
        ).otherwise(latest["persons"])
        return F.struct(F.lit(sector).alias("nace_code"), current.alias("persons"))

    def compute_subtotals(batch_df: DataFrame, batch_no: int) -> DataFrame:
        batch_df = materialized(batch_df)
        weights_df = matching(
            prune_for_join(weights_table.read(), batch_df, "geo"),
            batch_df,
            ["geo", "year"],
        )
        weighted_df = with_weight(
            batch_df.select(*group_keys, F.inline("sectors")),
            weights_df,
            "persons_employed",
            may_be_hot=True,
        )
        return weighted_df.groupBy(*group_keys).agg(
            F.sum(F.col("persons") * F.col("weight")).alias("total_weighted"),
            F.sum("persons").alias("total_unweighted"),
        )

    def get_latest_subtotals(subtotals_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(column, "batch_no").alias(column)
            for column in ("total_weighted", "total_unweighted")
        )
        return subtotals_df.groupBy(*group_keys).agg(*agg_exprs)

    sector_employment_df = (
        tables.stream("observations")
        .unionByName(
            tables.stream("cell_revisions", files_per_batch), allowMissingColumns=True
        )
        .where(ALL_EMPLOYED.condition & is_year())
        .withColumn("year", year_of())
        .groupBy(*group_keys)
        .agg(
            F.array(*map(aggregate_sector_employment, DETAILED_SECTORS)).alias(
                "sectors"
            )
        )
    )
    return (
        ChangeLog(output, "employment_totals", get_latest_subtotals)
        .follow(sector_employment_df, compute_subtotals, interval)
        .where(F.col("total_unweighted").isNotNull())
        .groupBy("geo", "year")
        .agg(
            F.sum("total_weighted").alias("total_weighted"),
            F.sum("total_unweighted").alias("total_unweighted"),
        )
    )


def stream_weight_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a version history of every edited weight, handling out-of-order edits.

    A late edit renumbers the subsequent versions of its weight. These may not fit in one state store entry, so
    each batch looks them up in ``weight_history`` and upserts the new or changed versions.
    """
    tables = InputTables(spark, data_dir)
    edit_columns = ["edit_id", *MATRIX_KEY, "weight", "edited_at"]

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(column, "batch_no").alias(column)
            for column in ("version", "replaced_by")
        )
        return versions_df.groupBy(*edit_columns).agg(*agg_exprs)

    history = ChangeLog(
        output_folder(spark, output_dir),
        "weight_history",
        get_latest_versions,
        ["country_code"],
    )

    def assign_versions(edits_df: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(edits_df, MATRIX_KEY, ["edited_at", "edit_id"])
        versions_df = numbered_df.select(
            *edit_columns, F.col("position").cast("int").alias("version")
        )
        successors_df = versions_df.select(
            *MATRIX_KEY,
            (F.col("version") - 1).alias("version"),
            F.col("edit_id").alias("replaced_by")
        )
        return versions_df.join(successors_df, [*MATRIX_KEY, "version"], "left").select(
            *edit_columns, "version", "replaced_by"
        )

    def compute_version_changes(batch_df: DataFrame, batch_no: int) -> DataFrame:
        edits_df = resolve_edits(materialized(batch_df), tables["areas"]).select(
            *edit_columns
        )
        if batch_no <= 0:
            return assign_versions(edits_df)
        history_df = prune_for_join(
            history.saved.read(), edits_df, "country_code"
        ).where(F.col("batch_no") < batch_no)
        existing_df = materialized(
            get_latest_versions(matching(history_df, edits_df, MATRIX_KEY))
        )
        return assign_versions(
            edits_df.union(existing_df.select(*edit_columns))
        ).subtract(existing_df)

    raw_edits_df = tables.stream("weight_edits", files_per_batch).dropDuplicates(
        ["edit_id"]
    )
    versions_df = history.follow(raw_edits_df, compute_version_changes, interval)
    return versions_df.drop("edited_at").withColumnRenamed(
        "horizontal_code", "nace_code"
    )


def stream_release_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per cube and release day to detect stale datasets.

    Revisions are deduplicated by ID in the state store, so each counts once in ``release_counts``, however late it is.
    """

    def merge_daily_counts(counts_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column)
            for column in ("n_revisions", "n_withdrawn", "n_late")
        )
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return counts_df.groupBy("cube_code", "release_day").agg(*sums, max_delay)

    def count_revisions(batch_df: DataFrame, batch_no: int) -> DataFrame:
        delay_seconds = (
            (F.col("received_at") - F.col("released_at"))
            .cast("interval second")
            .cast("decimal(19, 6)")
        )
        return batch_df.groupBy(
            "cube_code", F.col("released_at").cast("date").alias("release_day")
        ).agg(
            F.count("*").alias("n_revisions"),
            F.count_if(F.col("obs_value").isNull()).alias("n_withdrawn"),
            F.count_if(delay_seconds > _MAX_LATENESS_SECONDS).alias("n_late"),
            F.floor(F.max(delay_seconds)).cast("long").alias("max_delay_seconds"),
        )

    revisions_df = (
        InputTables(spark, data_dir)
        .stream("cell_revisions", files_per_batch)
        .dropDuplicates(["revision_id"])
    )
    return ChangeLog(
        output_folder(spark, output_dir), "release_counts", merge_daily_counts
    ).follow(revisions_df, count_revisions, interval)
