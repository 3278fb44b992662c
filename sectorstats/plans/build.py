"""Build long and wide tables from dataset definitions."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sectorstats.codes import CELL_KEY, DIVISIONS, SHARE_TYPES
from sectorstats.functions import year_of
from sectorstats.operators.areas import (
    replace_codes_with_labels,
    members,
    join_area_names,
)
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.operators.hierarchy import append_parent
from sectorstats.operators.joins import matching
from sectorstats.operators.ordering import sort_and_explode_copies
from sectorstats.operators.reshape import (
    MAX_SECTORS,
    UNWEIGHTED,
    resolve_source_sectors,
    format_wide_table,
    pivot_sectors,
    sector_column,
    union_datasets,
)
from sectorstats.plans.dataset import Dataset, get_cube_codes
from sectorstats.session import run_concurrently
from sectorstats.sources.tables import InputTables
from sectorstats.weights.apply import apply_pivot_weights
from sectorstats.weights.matrix import resolve_type
from sectorstats.weights.shares import weights_from_shares


def _select_valid_cells(
    dataset: Dataset, tables: InputTables, skipped_metric: Observation | None = None
) -> DataFrame:
    cells = tables["observations"].where(
        dataset.cells.condition & F.col("obs_value").isNotNull()
    )
    cells = cells.select(*CELL_KEY, "obs_value")
    if skipped_metric is not None:
        cells = cells.observe(
            skipped_metric, F.count(F.when(~dataset.measure.valid_period(), True))
        )
    return cells.where(dataset.measure.valid_period())


def _apply_measure_and_labels(
    dataset: Dataset, cells: DataFrame, tables: InputTables, keep_unlisted: bool = False
) -> DataFrame:
    """Project cells to the standard columns, apply the dataset's measure and replace breakdown codes with labels."""
    values_df = cells.select(
        "cube_code",
        "geo",
        year_of().alias("year"),
        *(breakdown.code.alias(breakdown.column) for breakdown in dataset.breakdowns),
        F.col("nace_r2").alias("nace_code"),
        "obs_value",
    )
    values_df = dataset.measure.apply(values_df, tables)
    for breakdown in dataset.breakdowns:
        if breakdown.code_list:
            values_df = replace_codes_with_labels(
                values_df,
                breakdown.column,
                tables["code_labels"],
                breakdown.code_list,
                keep_unlisted,
            )
        elif not keep_unlisted:
            values_df = values_df.dropna(subset=breakdown.column)
    return values_df


def _get_dataset_geo_labels(dataset: Dataset, tables: InputTables) -> DataFrame:
    """Filter area names to the dataset's cubes, so they can be broadcast even when the full table is too large."""
    return tables["geo_labels"].where(F.col("cube_code").isin(*dataset.cells.cubes))


def build_long_rows(dataset: Dataset, tables: InputTables) -> DataFrame:
    """Build the unsorted rows for ``build_long_table``, with a share's duplicate pairs still counted in ``copies``."""
    cells = _select_valid_cells(dataset, tables)
    sectors = dataset.cells.sectors
    if sectors is None or not sectors.isdisjoint(DIVISIONS):
        cells = append_parent(cells)
    values_df = _apply_measure_and_labels(dataset, cells, tables, keep_unlisted=True)
    if dataset.measure.members_only:
        values_df = matching(values_df, members(tables["areas"]), ["geo"])
    return join_area_names(values_df, _get_dataset_geo_labels(dataset, tables)).select(
        *dataset.key, "nace_code", "obs_value", "copies"
    )


def build_long_table(dataset: Dataset, tables: InputTables) -> DataFrame:
    """Build the unweighted dataset with one row per source row, sorted by area, year, sector and breakdowns.

    Construction is added as the sum of its divisions before the measure is applied, so its share is a true
    ratio of sums. Other dimensions are dropped without aggregation; codes missing from the code list have no label.
    """
    breakdown_order = map(F.asc_nulls_last, dataset.breakdown_columns)
    return sort_and_explode_copies(
        build_long_rows(dataset, tables),
        ["country_code", "year", "nace_code", *breakdown_order, "obs_value"],
    )


def union_long_tables(datasets: Sequence[Dataset], tables: InputTables) -> DataFrame:
    """Union the unsorted long tables of several datasets, tagging each row with its dataset's ``weight_type``.

    Each row represents ``copies`` identical rows: a share computed against duplicate denominators appears once.
    """

    def build_with_weight_type(dataset: Dataset) -> DataFrame:
        return build_long_rows(dataset, tables).withColumn(
            "weight_type", F.lit(resolve_type(dataset.weight_type))
        )

    long_dfs = run_concurrently(
        tables.spark,
        *(partial(build_with_weight_type, dataset) for dataset in datasets),
    )
    return union_datasets(
        {
            dataset.name: (df, dataset.breakdown_columns)
            for dataset, df in zip(datasets, long_dfs)
        }
    )


def build_dataset_weights(dataset: Dataset, tables: InputTables) -> DataFrame | None:
    """Compute a dataset's weights directly from the shares, or return None if it needs no weights."""
    weight_type = resolve_type(dataset.weight_type)
    if not dataset.needs_weights:
        return None
    if weight_type not in SHARE_TYPES:
        raise ValueError(
            f"the shares have no type {weight_type}; pass {dataset.name} the weights of a stored matrix"
        )
    return weights_from_shares(tables["weight_shares"], tables["areas"], [weight_type])


def build_wide_table(
    dataset: Dataset,
    tables: InputTables,
    weights: DataFrame | None = None,
    skipped_metric: Observation | None = None,
) -> DataFrame:
    """Build the dataset in its published format, unsorted. ``weights`` defaults to those computed from the shares.

    The cells are pivoted first. This single partial aggregation handles skewed areas and duplicate rows,
    and leaves only a small fraction of the rows to join to names and weights.
    ``skipped_metric`` counts the rows dropped for a malformed period during the same scan.
    """
    values_df = _apply_measure_and_labels(
        dataset, _select_valid_cells(dataset, tables, skipped_metric), tables
    )
    sectors = dataset.cells.sectors
    if not dataset.has_fixed_columns:
        sectors_df = values_df.select("geo", "nace_code").distinct()
        sectors_df = (
            sectors_df.join(members(tables["areas"]), "geo", "left_semi")
            if dataset.measure.members_only
            else values_df
        )
        sectors = collect_distinct_values(sectors_df, "nace_code", MAX_SECTORS)
    sources = resolve_source_sectors(sectors)
    pivot_key = ["cube_code", "geo", "year", *dataset.breakdown_columns]
    pivoted_df = pivot_sectors(
        values_df,
        pivot_key,
        sources,
        {UNWEIGHTED: F.col("obs_value") * F.col("copies")},
    )
    if dataset.measure.members_only:
        pivoted_df = pivoted_df.join(members(tables["areas"]), "geo", "left_semi")
    pivoted_df = join_area_names(
        pivoted_df, _get_dataset_geo_labels(dataset, tables), may_be_hot=False
    )
    if len(dataset.cells.cubes) > 1 and sources:
        sums = (
            F.sum(sector_column(UNWEIGHTED, sector)).alias(
                f"{UNWEIGHTED}_{sector.lower()}"
            )
            for sector in sources
        )
        pivoted_df = pivoted_df.groupBy(*dataset.key).agg(*sums)

    if weights is None or not dataset.needs_weights:
        weights = build_dataset_weights(dataset, tables)
    weighted_df = apply_pivot_weights(pivoted_df, sources, weights, dataset.weight_type)
    return format_wide_table(
        weighted_df, dataset.key, sources, dataset.unit, dataset.measures
    )


def skipped_rows(datasets: Sequence[Dataset], cells: DataFrame) -> DataFrame:
    """The rows with a value that each ``dataset`` skips for a malformed period, found in one scan."""
    datasets_by_rule = defaultdict(list)
    for dataset in datasets:
        datasets_by_rule[dataset.measure.valid_period].append(dataset)
    violations = {rule: ~rule() for rule in datasets_by_rule}
    malformed_predicates = (
        F.col("cube_code").isin(get_cube_codes(group)) & violations[rule]
        for rule, group in datasets_by_rule.items()
    )
    skipped_by = (
        F.when(ds.cells.condition & violations[ds.measure.valid_period], ds.name)
        for ds in datasets
    )
    malformed_df = cells.where(
        F.col("obs_value").isNotNull() & reduce(or_, malformed_predicates)
    )
    return malformed_df.select(
        F.explode(F.array_compact(F.array(*skipped_by))).alias("dataset"),
        *CELL_KEY,
        "obs_value",
    )
