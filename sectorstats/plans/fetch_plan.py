"""Plan the API requests needed to fetch the source data for a set of datasets."""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.operators.slicing import Slice
from sectorstats.plans.dataset import Dataset
from sectorstats.session import repartition_across_cores

log = logging.getLogger(__name__)

# Trade cubes have this prefix and are served by the separate Comext endpoint.
_COMEXT_PREFIX = "DS-"

# Code lists are maintained manually, and their codes must fit in request URLs.
MAX_LISTED_CODES = 10_000

_REQUESTS_SCHEMA = "ARRAY<STRUCT<cube_code STRING, params ARRAY<STRUCT<dim STRING, code STRING>>, nace_codes ARRAY<STRING>>>"


def _iter_required_slices(
    datasets: Sequence[Dataset], code_labels: DataFrame
) -> Iterator[Slice]:
    """Yield the slices the datasets read, restricting breakdown dimensions to the codes in their code lists."""
    code_list_entries = collect_distinct_values(
        code_labels, F.struct("code_list", "code"), MAX_LISTED_CODES
    )
    for dataset in datasets:
        breakdown_codes = {
            breakdown.dimension: [
                code
                for code_list, code in code_list_entries
                if code_list == breakdown.code_list
            ]
            for breakdown in dataset.breakdowns
            if breakdown.code_list and breakdown.dimension not in dataset.cells.dims
        }
        yield dataset.cells.narrowed(**breakdown_codes)
        yield from dataset.measure.further_cells


def _build_requests_array(slices: Iterable[Slice]) -> Column:
    """Build an array column with one request struct per distinct combination of cube and filters."""
    requests = []
    for cube_slice in slices:
        filters = sorted(
            (dim, code)
            for dim, codes in cube_slice.wanted_codes.items()
            for code in codes
        )
        params = [{"dim": dim, "code": code} for dim, code in filters]
        for cube_code, sectors in cube_slice.cubes.items():
            requests.append(
                {
                    "cube_code": cube_code,
                    "params": params,
                    "nace_codes": sorted(sectors or ()),
                }
            )
    return F.array_distinct(F.from_json(F.lit(json.dumps(requests)), _REQUESTS_SCHEMA))


def plan_requests(
    datasets: Sequence[Dataset], code_labels: DataFrame, areas: DataFrame | None = None
) -> DataFrame:
    """Build a ``cube_requests`` table, deduplicating slices that are shared between datasets.

    If ``areas`` is given, slices without a ``geo`` filter are split into one request per area, which keeps each
    response small enough for a single task. Aggregate areas that the datasets compare against are always included.
    If ``areas`` lists only member states, no slice is split, since that would drop all other areas. Request IDs
    are hashes of the request contents, so they are stable across runs.
    """
    if areas is not None and areas.where(~F.col("is_member")).isEmpty():
        log.warning(
            "the areas are only the members, so each slice is asked for whole; list all areas to split it"
        )
        areas = None
    slices = list(_iter_required_slices(datasets, code_labels))
    per_area_slices = [
        cube_slice
        for cube_slice in slices
        if areas is not None and "geo" not in cube_slice.dims
    ]
    unsplit_slices = [
        cube_slice for cube_slice in slices if cube_slice not in per_area_slices
    ]
    spark = code_labels.sparkSession
    requests_df = spark.tvf.inline(_build_requests_array(unsplit_slices))
    if per_area_slices:
        aggregate_geos = sorted(
            {dataset.measure.aggregate_geo for dataset in datasets} - {None}
        )
        geos_df = areas.select("geo").union(
            spark.tvf.explode(F.lit(aggregate_geos).cast("array<string>"))
        )
        per_area_df = repartition_across_cores(geos_df.distinct(), "geo").select(
            "geo", F.inline(_build_requests_array(per_area_slices))
        )
        geo_param = F.struct(F.lit("geo").alias("dim"), F.col("geo").alias("code"))
        requests_df = requests_df.union(
            per_area_df.select(
                "cube_code", F.array_append("params", geo_param), "nace_codes"
            )
        )
    return requests_df.select(
        F.xxhash64("cube_code", "params", "nace_codes").alias("request_id"),
        "cube_code",
        F.col("cube_code").startswith(_COMEXT_PREFIX).alias("comext"),
        "params",
        "nace_codes",
    )
