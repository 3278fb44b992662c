"""Filter cubes by a single static slice, or join them to a table of requested slices."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CELL_KEY
from sectorstats.functions import has_dim, is_year, year_of
from sectorstats.operators.joins import lookup_join
from sectorstats.session import repartition_across_cores
from sectorstats.skew import split_by_bloom_filter, with_bloom_flag
from sectorstats.sources.requests import with_slices
from sectorstats.storage import materialized

# The columns that describe a requested slice.
SLICE_COLUMNS = ("slice_id", "cube_code", "filters")

# Dimensions stored in a dedicated column; all others are encoded in ``dims``.
DIM_TO_COLUMN = {"geo": "geo", "time": "time_period", "nace_r2": "nace_r2"}

# Limits on a slice's join dimensions and join keys per filter. Both affect only the query plan, not the result.
_MAX_JOIN_KEY_DIMS = 10
_KEYS_PER_FILTER = 64
_KEY_SEPARATOR = ";."


@dataclass(frozen=True)
class Slice:
    """A filter that selects cells from one or more cubes.

    ``cubes`` maps each cube to the sectors to select; None or empty selects all. ``dims`` maps a dimension to
    one or more allowed codes; unlisted dimensions are unrestricted. ``where`` holds functions that return
    additional predicates, evaluated lazily so that a slice can be defined before a SparkSession exists.
    """

    cubes: Mapping[str, Sequence[str] | None]
    dims: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    where: Sequence[Callable[[], Column]] = ()

    def narrowed(
        self, *where: Callable[[], Column], **dims: str | Sequence[str]
    ) -> "Slice":
        """Return a copy of this slice with additional filters."""
        return replace(self, dims={**self.dims, **dims}, where=(*self.where, *where))

    @property
    def wanted_codes(self) -> dict[str, tuple[str, ...]]:
        return {
            name: (codes,) if isinstance(codes, str) else tuple(codes)
            for name, codes in self.dims.items()
        }

    @property
    def sectors(self) -> set[str] | None:
        """All sectors the slice can contain, or None if any cube is unrestricted."""
        return set().union(*self.cubes.values()) if all(self.cubes.values()) else None

    @cached_property
    def condition(self) -> Column:
        """The slice as a predicate that Spark pushes down to the scan."""
        cube = F.col("cube_code")
        sector = F.col("nace_r2")
        cube_predicates = [
            (cube == code) & sector.isin(*sectors) if sectors else cube == code
            for code, sectors in self.cubes.items()
        ]
        predicates = [reduce(or_, cube_predicates)]
        for name, codes in self.wanted_codes.items():
            if not codes:
                predicates.append(F.lit(False))
            elif name in DIM_TO_COLUMN:
                predicates.append(F.col(DIM_TO_COLUMN[name]).isin(*codes))
            else:
                predicates.append(reduce(or_, (has_dim(name, code) for code in codes)))
        return reduce(
            and_, [*predicates, *(build_predicate() for build_predicate in self.where)]
        )


def select_yearly_values(cells: DataFrame, cube_slice: Slice) -> DataFrame:
    """Select a slice's rows with a non-null value and a four-digit period, and add that period as ``year``."""
    return cells.where(
        cube_slice.condition & F.col("obs_value").isNotNull() & is_year()
    ).withColumn("year", year_of())


def _dim_prefix(dim: Column) -> Column:
    return F.concat(F.lit(";"), dim, F.lit("="))


def _extract_dim_code(prefix: Column, dim_pairs: Column) -> Column:
    """Extract the code after a prefix such as ";sex=", or null if absent. ``dim_pairs`` is ``dims`` with a leading ";"."""
    suffix = F.call_function("substring_index", dim_pairs, prefix, F.lit(-1))
    return F.when(dim_pairs.contains(prefix), F.substring_index(suffix, ";", 1))


def _matches_filter(wish: Column) -> Column:
    """Check whether a cell's code for the filter's ``dim`` is one of the filter's ``codes``."""
    column_codes = (
        F.when(wish["dim"] == name, F.col(column))
        for name, column in DIM_TO_COLUMN.items()
    )
    parsed_code = _extract_dim_code(
        _dim_prefix(wish["dim"]), F.concat(F.lit(";"), "dims")
    )
    return F.array_contains(
        wish["codes"],
        F.when(wish["dim"].isin(*DIM_TO_COLUMN), F.coalesce(*column_codes)).otherwise(
            parsed_code
        ),
    )


def _escape_key_part(code: Column) -> Column:
    """Escape a code so that the composite join key is unambiguous. Codes from ``dims`` need no escaping."""
    return F.replace(code, F.lit(";"), F.lit(";;"))


def _with_key_layouts(slices: DataFrame) -> DataFrame:
    """Split each slice's ``filters`` by dimension into join conditions (``keyed``) and post-join filters (``tested``).

    Every combination of the keyed dimensions' codes becomes a join key. A dimension is keyed only if the key count stays
    proportional to the filter count. Area, period and sector take priority, then longer code lists over shorter ones.
    """

    def build_sortable_filter(dim: Column) -> Column:
        codes = F.filter("filters", lambda entry: entry["dim"] == dim)["code"]
        in_dims = (~dim.isin(*DIM_TO_COLUMN)).alias("in_dims")
        dim_filter = F.struct(in_dims, dim.alias("dim"), codes.alias("codes"))
        return F.struct(in_dims, -F.size(codes), dim_filter.alias("wish"))

    def append_if_within_limits(keyed: Column, wish: Column) -> Column:
        n_keys = F.aggregate(
            keyed,
            F.size(wish["codes"]).cast("long"),
            lambda acc, x: acc * F.size(x["codes"]),
        )
        is_within_limits = (
            n_keys <= F.size("filters").cast("long") * _KEYS_PER_FILTER
        ) & (F.size(keyed) < _MAX_JOIN_KEY_DIMS)
        return F.when(is_within_limits, F.array_append(keyed, wish)).otherwise(keyed)

    empty_filters = F.array().cast(
        "array<struct<in_dims: boolean, dim: string, codes: array<string>>>"
    )
    return (
        # A dimension name that contains a separator can never match a cell.
        slices.where(~F.array_join("filters.dim", "").rlike("[;=]"))
        .withColumn(
            "wishes",
            F.sort_array(
                F.transform(F.array_distinct("filters.dim"), build_sortable_filter)
            )["wish"],
        )
        .withColumn(
            "keyed",
            F.sort_array(F.aggregate("wishes", empty_filters, append_if_within_limits)),
        )
        .withColumns(
            {"tested": F.array_except("wishes", "keyed"), "shape": F.col("keyed.dim")}
        )
        .withColumn("shape_id", F.hex(F.xxhash64("cube_code", "shape")))
        .drop("filters", "wishes")
    )


def _add_cell_join_keys(cells: DataFrame, slice_layouts: DataFrame) -> DataFrame:
    """Emit each cell with a ``_key`` per key layout used for its cube and area. Incomplete keys match no slice."""
    key_layouts = slice_layouts.select(
        "cube_code",
        "shape_id",
        F.transform(
            F.array_except("shape", F.lit(list(DIM_TO_COLUMN))), _dim_prefix
        ).alias("leads"),
        *(
            F.array_contains("shape", name).alias(f"by_{name}")
            for name in DIM_TO_COLUMN
        ),
    )
    column_codes = (
        F.when(F.col(f"by_{name}"), _escape_key_part(F.col(column)))
        for name, column in sorted(DIM_TO_COLUMN.items())
    )
    parsed_codes = (
        _extract_dim_code(F.get("leads", index), F.col("_pairs"))
        for index in range(_MAX_JOIN_KEY_DIMS)
    )
    keyed_areas = F.flatten(
        F.filter("keyed", lambda wish: wish["dim"] == "geo")["codes"]
    )
    areas = slice_layouts.select(
        "shape_id", F.explode_outer(keyed_areas).alias("_area")
    )
    cell_layouts = lookup_join(cells, key_layouts.distinct(), ["cube_code"])
    cell_layouts = cell_layouts.withColumn(
        "_area", F.when(F.col("by_geo"), F.col("geo"))
    )
    return (
        # Most layouts apply to only a few areas, and prefiltering by area is much cheaper than building a key.
        with_bloom_flag(cell_layouts, areas, areas.columns, "_is_asked")
        .where(F.col("_is_asked"))
        # Exploding a single-element array stops Spark from recomputing the pairs per dimension and the key per use.
        .withColumn("_pairs", F.explode(F.array(F.concat(F.lit(";"), "dims"))))
        .withColumn(
            "_key",
            F.concat_ws(_KEY_SEPARATOR, "shape_id", *column_codes, *parsed_codes),
        )
        .select(*cells.columns, F.explode(F.array("_key")).alias("_key"))
    )


def _join_on_keyed_dims(cells: DataFrame, slice_layouts: DataFrame) -> DataFrame:
    """Join each cell to the ``slice_id`` of every slice that it matches on the keyed dimensions."""

    def expand_keys(keys: Column, wish: Column) -> Column:
        def append_codes(key: Column) -> Column:
            return F.transform(
                wish["codes"],
                lambda code: F.concat_ws(_KEY_SEPARATOR, key, _escape_key_part(code)),
            )

        return F.flatten(F.transform(keys, append_codes))

    join_key = F.explode(F.aggregate("keyed", F.array("shape_id"), expand_keys)).alias(
        "_key"
    )
    slice_keys = materialized(slice_layouts.select("slice_id", join_key).distinct())
    candidate_cells, _ = split_by_bloom_filter(
        _add_cell_join_keys(cells, slice_layouts), slice_keys, "_key"
    )
    return lookup_join(candidate_cells, slice_keys, ["_key"], read_once=True).drop(
        "_key"
    )


def join_cells_to_slices(
    cells: DataFrame, slices: DataFrame, where: Column | None = None
) -> DataFrame:
    """Join each cell to every row of ``slices`` for which it matches a listed code in every filtered dimension.

    ``slices`` must have ``cube_code``, ``filters`` and ``slice_id`` as produced by ``with_slices``, and may have extra
    columns. The dimensions a slice is joined on form its key layout (``shape``). A cell gets one join key per layout in
    use for its cube, so it is only compared with slices that list its codes, and a Bloom filter drops unmatched keys
    before the shuffle. Duplicate slices are deduplicated for the join and expanded at the end. ``where`` filters the
    matches before that expansion and may reference the cell's columns and ``slice_id``.
    """
    slice_layouts = materialized(_with_key_layouts(slices))
    slice_attributes = slice_layouts.drop("cube_code", "keyed", "shape", "shape_id")
    matches = _join_on_keyed_dims(cells, slice_layouts)
    joined_df = lookup_join(
        matches if where is None else matches.where(where),
        slice_attributes,
        ["slice_id"],
        read_once=True,
    )
    return joined_df.where(F.forall("tested", _matches_filter)).drop("tested")


def select_requested_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells with a non-null value that match each request."""
    slices = with_slices(repartition_across_cores(requests, "request_id")).select(
        "request_id", *SLICE_COLUMNS
    )
    matched_df = join_cells_to_slices(
        cells.where(F.col("obs_value").isNotNull()).select(*CELL_KEY, "obs_value"),
        slices,
    )
    return matched_df.select("request_id", *CELL_KEY, "obs_value")
