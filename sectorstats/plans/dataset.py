"""Declarative dataset definitions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorstats.codes import (
    CONSTRUCTION,
    DIVISIONS,
    HORIZONTAL_SECTORS,
    ZERO_WEIGHT_TYPE,
)
from sectorstats.functions import dim_code, dim_code_or
from sectorstats.operators.reshape import AREA_YEAR_KEY, UNWEIGHTED, WEIGHTED
from sectorstats.operators.slicing import Slice
from sectorstats.plans.measures import AS_PUBLISHED, Measure


@dataclass(frozen=True)
class Breakdown:
    """A cube dimension that becomes a key column in the output.

    If ``code_list`` names a list in ``code_labels``, only the codes in that list are kept and the column
    holds their labels. Otherwise, all codes are kept unchanged.
    """

    column: str
    dimension: str
    code_list: str | None = None

    @property
    def code(self) -> Column:
        """Column expression for a cell's code in this dimension."""
        return (
            dim_code_or(self.dimension) if self.code_list else dim_code(self.dimension)
        )


@dataclass(frozen=True)
class Dataset:
    """Definition of a published table: its source cells and how they are transformed.

    Dimensions that are neither filtered by ``cells`` nor used as a breakdown are summed over, including their totals.
    """

    name: str
    cells: Slice
    unit: str
    breakdowns: Sequence[Breakdown] = ()
    weight_type: str = ZERO_WEIGHT_TYPE
    measure: Measure = AS_PUBLISHED
    with_unweighted: bool = True
    display_headers: bool = False

    @property
    def breakdown_columns(self) -> list[str]:
        return [breakdown.column for breakdown in self.breakdowns]

    @property
    def key(self) -> list[str]:
        return [*AREA_YEAR_KEY, *self.breakdown_columns]

    @property
    def measures(self) -> list[str]:
        """The measures that get one column per sector: weighted and, optionally, unweighted."""
        return [WEIGHTED, UNWEIGHTED] if self.with_unweighted else [WEIGHTED]

    @property
    def slices(self) -> list[Slice]:
        """All slices the dataset reads, including those required by its measure."""
        return [self.cells, *self.measure.further_cells]

    @property
    def reads(self) -> Column:
        """Filter predicate matching the cells in any of the dataset's slices."""
        return reduce(or_, (cube_slice.condition for cube_slice in self.slices))

    @property
    def has_fixed_columns(self) -> bool:
        """Whether the sector columns, and the sectors that make up construction, are known without reading data."""
        sectors = self.cells.sectors
        return sectors is not None and (
            CONSTRUCTION not in sectors or sectors.isdisjoint(DIVISIONS)
        )

    @property
    def needs_weights(self) -> bool:
        """Whether the dataset requires a weight lookup."""
        sectors = self.cells.sectors
        return self.weight_type != ZERO_WEIGHT_TYPE and (
            sectors is None or not sectors.isdisjoint(HORIZONTAL_SECTORS)
        )

    def narrowed(
        self, *where: Callable[[], Column], **dims: str | Sequence[str]
    ) -> "Dataset":
        """Return a copy with additional filters, e.g. ``TURNOVER.narrowed(geo=["AT", "BE"])``."""
        return replace(self, cells=self.cells.narrowed(*where, **dims))


def get_cube_codes(datasets: Iterable[Dataset]) -> list[str]:
    """Return the sorted, distinct codes of the cubes that the datasets read.

    A scan shared by many datasets should filter on these codes or use ``cube_sector_filter``: combining
    all their predicates would generate more code than the JVM can compile.
    """
    return sorted(
        {
            cube_code
            for dataset in datasets
            for cube_slice in dataset.slices
            for cube_code in cube_slice.cubes
        }
    )


def cube_sector_filter(datasets: Sequence[Dataset]) -> Column:
    """Return a predicate for the (cube, sector) pairs the datasets read. It stays compact for any number of datasets."""
    cube_sectors = [
        entry
        for dataset in datasets
        for cube_slice in dataset.slices
        for entry in cube_slice.cubes.items()
    ]
    all_sector_cubes = sorted({code for code, sectors in cube_sectors if not sectors})
    pair_keys = sorted(
        {
            f"{code};{sector}"
            for code, sectors in cube_sectors
            for sector in sectors or ()
        }
    )
    cube_col = F.col("cube_code")
    return cube_col.isin(get_cube_codes(datasets)) & (
        F.concat(cube_col, F.lit(";"), "nace_r2").isin(pair_keys)
        | cube_col.isin(all_sector_cubes)
    )
