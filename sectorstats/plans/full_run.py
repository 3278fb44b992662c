"""End-to-end pipeline: decode API responses, resolve weights, publish datasets and compute indicators."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CROSS_SECTOR_KEY, CELL_KEY, CELL_LAYOUT
from sectorstats.indicators.processors import (
    Processor,
    get_built_in_processors,
    run_processors,
)
from sectorstats.operators.slicing import SLICE_COLUMNS
from sectorstats.operators.supersede import drop_superseded, reconcile_cells
from sectorstats.plans.catalog import DATASETS
from sectorstats.plans.dataset import Dataset
from sectorstats.plans.publish import DatasetStore, stage_inputs_by_cube, stage_weights
from sectorstats.session import (
    cube_partition_settings,
    repartition_by_cell_count,
    run_concurrently,
)
from sectorstats.sources import jsonstat
from sectorstats.sources.ingest import resolve_request_outcomes
from sectorstats.sources.requests import with_slices
from sectorstats.sources.tables import InputTables
from sectorstats.storage import TableFolder, materialized, scratch_folder, scratch_scope
from sectorstats.weights.blend import Blend
from sectorstats.weights.lookup import empty_weights
from sectorstats.weights.store import WeightStore

log = logging.getLogger(__name__)

# Maps each table written by the decode step to the input table it replaces.
DECODED_TABLES = {"cells": "observations", "geo_labels": "geo_labels"}


def _decode_valid_cells(documents_df: DataFrame) -> DataFrame:
    return jsonstat.decode_cells(documents_df).dropna(subset=["geo", "time_period"])


def _repartition_by_cell(cells_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Repartition decoded cells for aggregation, co-locating sectors because the datasets later pivot on them."""
    return repartition_by_cell_count(
        cells_df, CROSS_SECTOR_KEY, jsonstat.count_entries(documents_df)
    )


def _save_decoded(
    cells_df: DataFrame,
    documents_df: DataFrame,
    tables: InputTables,
    output: TableFolder,
) -> InputTables:
    saved_cells_df, labels_df, _ = run_concurrently(
        tables.spark,
        lambda: output.table("cells", **CELL_LAYOUT).save(cells_df),
        lambda: output.table("geo_labels").save(
            jsonstat.get_latest_labels(jsonstat.extract_area_labels(documents_df))
        ),
        lambda: output.table("quarantine").save(
            jsonstat.get_invalid_responses(documents_df)
        ),
    )
    return tables.replace(observations=saved_cells_df, geo_labels=labels_df)


def decode_answers(tables: InputTables, output: TableFolder) -> InputTables:
    """Save the latest cells and labels from ``cube_responses`` and return the input tables updated with them.

    Invalid responses are quarantined. A response flagged ``is_outdated`` by a fetch only contributes cells
    outside the slices that were fetched after it.
    """
    responses_df = tables["cube_responses"]
    with scratch_scope(tables.spark):
        documents_df = materialized(jsonstat.parse_deduplicated_responses(responses_df))
        cells_df = _decode_valid_cells(documents_df)
        if "is_outdated" in responses_df.columns:
            cells_df = drop_superseded(cells_df, responses_df)
        return _save_decoded(
            jsonstat.newest_cells(_repartition_by_cell(cells_df, documents_df)),
            documents_df,
            tables,
            output,
        )


def reconcile_answers(tables: InputTables, output: TableFolder) -> InputTables:
    """Like ``decode_answers``, but use only the responses that resolve ``cube_requests`` and drop withdrawn cells.

    A newer response can withdraw the cells of an older one. The ``cell_statuses`` table records, for each cell,
    which response supplied its value and which determined its status.
    """
    requests_df = tables["cube_requests"]
    responses_df = tables["cube_responses"]
    landed_df = resolve_request_outcomes(requests_df, responses_df).where(
        F.col("outcome") == "landed"
    )
    slices_df = with_slices(requests_df).select("request_id", *SLICE_COLUMNS)
    with scratch_scope(tables.spark):
        response_slices_df = materialized(
            landed_df.select("request_id", "response_id").join(slices_df, "request_id")
        )
        landed_responses_df = responses_df.dropDuplicates(["response_id"]).join(
            response_slices_df, "response_id", "left_semi"
        )
        documents_df = materialized(jsonstat.parse_responses(landed_responses_df))
        valid_responses_df = documents_df.where(F.col("fault").isNull()).select(
            "response_id", "received_at"
        )
        statuses_df = reconcile_cells(
            _repartition_by_cell(_decode_valid_cells(documents_df), documents_df),
            valid_responses_df.join(response_slices_df, "response_id"),
        )
        current_df = (
            output.table("cell_statuses")
            .save(statuses_df)
            .where(F.col("status") == "current")
        )
        cells_df = current_df.select(*CELL_KEY, F.col("held_value").alias("obs_value"))
        return _save_decoded(cells_df, documents_df, tables, output)


def resolve_weights(
    tables: InputTables,
    output: TableFolder,
    edited_matrix: DataFrame | None = None,
    blend: Blend | None = None,
) -> DataFrame:
    """Return the weights for this run and save the matrix they come from.

    The order of precedence is ``edited_matrix``, the matrix already saved in the output, the weight shares, and
    finally empty weights. An existing matrix takes precedence even over newer shares, so manual edits are never lost.
    """
    store = WeightStore(output, blend)
    if edited_matrix is not None:
        store.save_refreshed(edited_matrix)
    elif store.exists():
        log.info(
            "using the weight matrix saved in %s, not the shares", store.table.path
        )
    elif "weight_shares" in tables:
        store.save_built(tables["weight_shares"], tables["areas"])
    else:
        log.warning(
            "there is neither a weight matrix nor weight shares; horizontal sectors will weigh 0"
        )
        return empty_weights(tables.spark)
    return store.weights()


def run_pipeline(
    tables: InputTables,
    output: TableFolder,
    *,
    from_answers: bool = True,
    withdraw: bool = False,
    force: bool = False,
    extract_only: bool = False,
    edited_matrix: DataFrame | None = None,
    blend: Blend | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    processors: Mapping[str, Processor] | None = None,
) -> list[str]:
    """Publish the datasets missing from the output (all of them with ``force``) and return the names of those reused.

    Cells are decoded from ``cube_responses``, or read from ``observations`` if ``from_answers`` is false. With
    ``withdraw``, a response also removes cells from older responses that match its request in ``cube_requests``.
    Unless ``extract_only`` is set, ``processors`` (the built-in ones by default) then run on the saved datasets.
    ``blend`` configures which year's weights are extrapolated and how; it defaults to the saved matrix's settings.
    An interrupted run is safe to restart: completed datasets are left untouched.
    """
    store = DatasetStore(output)
    pending_datasets = list(datasets) if force else store.missing(datasets)
    decode_fn = reconcile_answers if withdraw else decode_answers
    if pending_datasets:
        with cube_partition_settings(tables.spark), scratch_folder(
            tables.spark, "staged"
        ) as staging_dir:
            staged_tables, weights = run_concurrently(
                tables.spark,
                lambda: (
                    decode_fn(tables, output)
                    if from_answers
                    else stage_inputs_by_cube(
                        tables, pending_datasets, f"{staging_dir}/cells"
                    )
                ),
                lambda: stage_weights(
                    resolve_weights(tables, output, edited_matrix, blend),
                    pending_datasets,
                    f"{staging_dir}/weights",
                ),
            )
            source_versions = (
                {name: output.table(name).version() for name in DECODED_TABLES}
                if from_answers
                else None
            )
            store.publish(pending_datasets, staged_tables, weights, source_versions)
    elif edited_matrix is not None:
        resolve_weights(tables, output, edited_matrix, blend)
        log.warning(
            "the edited matrix is saved, but it takes a forced run to apply it to saved datasets"
        )
    if not extract_only:
        run_processors(
            (
                get_built_in_processors(tables, store.names())
                if processors is None
                else processors
            ),
            output,
        )
    return [dataset.name for dataset in datasets if dataset not in pending_datasets]
