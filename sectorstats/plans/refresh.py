"""Incrementally refresh a saved dataset from source revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.functions import is_year, year_of
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.operators.joins import lookup_join, matching
from sectorstats.operators.reshape import (
    UNWEIGHTED,
    WEIGHTED,
    null_unless_has_unweighted,
    sector_column,
    list_sectors,
)
from sectorstats.operators.revisions import merge_revisions, get_latest_revisions
from sectorstats.plans.build import build_wide_table
from sectorstats.plans.dataset import Dataset, get_cube_codes
from sectorstats.plans.fetch_plan import MAX_LISTED_CODES
from sectorstats.plans.full_run import DECODED_TABLES
from sectorstats.plans.publish import DatasetStore
from sectorstats.sources.tables import InputTables
from sectorstats.storage import TableFolder, materialized, scratch_scope
from sectorstats.weights.store import WeightStore

# Folder that tracks the revision IDs already merged into each refreshed dataset.
_MERGED_REVISIONS = "merged_revisions"


def _dataset_cell_filter(
    dataset: Dataset, listed_codes: Sequence[tuple[str, str]]
) -> Column:
    """Build a predicate for the cells that can affect a dataset, based on slice, period, breakdown codes and area."""
    predicate = dataset.cells.condition & dataset.measure.valid_period()
    for breakdown in dataset.breakdowns:
        if breakdown.code_list:
            predicate &= breakdown.code.isin(
                [
                    code
                    for code_list, code in listed_codes
                    if code_list == breakdown.code_list
                ]
            )
    for cell_slice in dataset.measure.further_cells:
        predicate |= cell_slice.condition & is_year()
    if dataset.measure.members_only:
        predicate &= F.col("is_member") | (
            F.col("geo") == F.lit(dataset.measure.aggregate_geo)
        )
    return predicate


def summarize_revisions(
    datasets: Sequence[Dataset], tables: InputTables, output: TableFolder | None = None
) -> DataFrame:
    """Return the revised cell, withdrawn cell and area counts and the latest release date per affected dataset.

    If ``output`` is given, include only the datasets saved there and the revisions they have not merged yet.
    """
    listed_codes = collect_distinct_values(
        tables["code_labels"], F.struct("code_list", "code"), MAX_LISTED_CODES
    )
    affected_datasets = F.array_compact(
        F.array(
            *(
                F.when(_dataset_cell_filter(dataset, listed_codes), dataset.name)
                for dataset in datasets
            )
        )
    )
    latest_revisions = get_latest_revisions(
        tables["cell_revisions"].where(
            F.col("cube_code").isin(get_cube_codes(datasets))
        )
    )
    revised_cells = lookup_join(
        latest_revisions,
        tables["areas"].select("geo", "is_member"),
        ["geo"],
        "left",
        read_once=True,
    )
    revised_cells = revised_cells.withColumn("dataset", F.explode(affected_datasets))

    if output is not None:
        store = DatasetStore(output)
        merged_ids = tables.spark.createDataFrame(
            [], "revision_id long, dataset string"
        )
        for name in store.names():
            merged_table = output.folder(_MERGED_REVISIONS).table(name)
            if (
                merged_table.exists()
                and store.made_from(name).get(_MERGED_REVISIONS)
                == merged_table.version()
            ):
                merged_ids = merged_ids.union(
                    merged_table.read().withColumn("dataset", F.lit(name))
                )
        revised_cells = revised_cells.where(F.col("dataset").isin(store.names())).join(
            merged_ids, merged_ids.columns, "left_anti"
        )

    return revised_cells.groupBy("dataset").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.col("obs_value").isNull()).alias("n_withdrawn"),
        F.count_distinct("geo").alias("n_geos"),
        F.max("released_at").cast("date").alias("last_release_day"),
    )


def diff_dataset_rows(
    dataset: Dataset, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the inserted, deleted and updated keys of a dataset, with their old and new totals."""
    compared_measure = UNWEIGHTED if dataset.with_unweighted else WEIGHTED
    sectors = sorted({*list_sectors(old_df), *list_sectors(new_df)})

    def select_diff_columns(wide_df: DataFrame, prefix: str) -> DataFrame:
        present_sectors = list_sectors(wide_df)
        values = (
            (
                sector_column(compared_measure, sector)
                if sector in present_sectors
                else F.lit(None)
            )
            for sector in sectors
        )
        return wide_df.select(
            *dataset.key,
            F.array(*values).alias(prefix),
            F.col("total_weighted").alias(f"{prefix}_weighted"),
            null_unless_has_unweighted(wide_df, F.col("total_unweighted")).alias(
                f"{prefix}_unweighted"
            ),
        )

    before, after = F.col("old"), F.col("new")
    changed_df = (
        select_diff_columns(old_df, "old")
        .join(select_diff_columns(new_df, "new"), dataset.key, "full")
        .where(~before.eqNullSafe(after))
    )
    is_same = F.zip_with(
        F.coalesce(before, F.array()),
        F.coalesce(after, F.array()),
        lambda a, b: a.eqNullSafe(b),
    )
    return changed_df.select(
        *dataset.key,
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
        .alias("action"),
        F.size(F.array_remove(is_same, True)).alias("sectors_changed"),
        "old_weighted",
        "new_weighted",
        "old_unweighted",
        "new_unweighted",
    )


def refresh_dataset(
    dataset: Dataset, tables: InputTables, output: TableFolder
) -> DataFrame:
    """Merge ``cell_revisions`` into a saved dataset, write the changed rows to ``changes/<name>`` and return them.

    Revisions apply to the cells the dataset was published from: either the decoded responses or ``observations``.
    Only the areas and years with a revision are recomputed, so republish the dataset instead if the weights have
    changed. If one area's cells can affect another area's rows, the whole dataset is recomputed.
    """
    store = DatasetStore(output)
    lineage = store.made_from(dataset.name)
    for name in lineage.keys() & DECODED_TABLES.keys():
        if output.table(name).version() != lineage[name]:
            raise ValueError(
                f"{name} has been replaced since {dataset.name} was published; force a run first"
            )
        tables = tables.replace(**{DECODED_TABLES[name]: output.read(name)})

    with scratch_scope(tables.spark):
        old_df, unaffected_df = store.read(dataset.name), None
        cells, revisions = (
            tables[name].where(dataset.reads)
            for name in ("observations", "cell_revisions")
        )
        if dataset.measure.is_local and dataset.has_fixed_columns:
            year = year_of().alias("year")
            revised_keys = revisions.select("geo", year).distinct()
            cells = matching(cells.select("*", year), revised_keys, ["geo", "year"])
            revised_keys = revised_keys.withColumnRenamed("geo", "country_code")
            old_df, unaffected_df = (
                old_df.join(revised_keys, revised_keys.columns, how)
                for how in ("left_semi", "left_anti")
            )

        revised_tables = tables.replace(observations=merge_revisions(cells, revisions))
        new_df = materialized(
            build_wide_table(dataset, revised_tables, WeightStore(output).weights())
        )
        # Write the dataset last: once it is replaced, a retry could no longer compute the diff.
        changes_df = (
            output.folder("changes")
            .table(dataset.name)
            .save(diff_dataset_rows(dataset, old_df, new_df))
        )
        merged_table = output.folder(_MERGED_REVISIONS).table(dataset.name)
        merged_table.save(revisions.select("revision_id").distinct())
        store.save(
            dataset,
            new_df if unaffected_df is None else new_df.unionByName(unaffected_df),
            lineage | {_MERGED_REVISIONS: merged_table.version()},
        )
    return changes_df
