"""Sector codes (NACE Rev. 2), weight types and other domain constants."""

from collections.abc import Mapping
from typing import NamedTuple

# Sectors attributed entirely to construction.
CORE_SECTORS = ("C31", "F", "M71", "N81")

# Sectors attributed partly to construction, using a weight per area and year.
HORIZONTAL_SECTORS = (
    "C25",
    "C28",
    "C33",
    "E36",
    "E37",
    "E38",
    "E39",
    "M69",
    "M70",
    "M72",
    "N77",
    "N78",
)

# The construction section and its three divisions.
CONSTRUCTION = "F"
DIVISIONS = ("F41", "F42", "F43")

FULL_WEIGHT_SECTORS = CORE_SECTORS + DIVISIONS

# Sectors present in every wide table, in column order.
WIDE_SECTORS = tuple(sorted(CORE_SECTORS + HORIZONTAL_SECTORS))

# The same sectors for cubes that publish the divisions instead of the section.
DETAILED_SECTORS = tuple(sorted({*WIDE_SECTORS, *DIVISIONS} - {CONSTRUCTION}))

# The three business statistics cubes, mapped to the sectors read from each; two have size classes.
SIZE_CLASS_CUBES = {
    "sbs_sc_con_r2": DIVISIONS,
    "sbs_sc_ind_r2": ("C25", "C28", "C31", "C33"),
}
BUSINESS_CUBES = {
    **SIZE_CLASS_CUBES,
    "sbs_na_1a_se_r2": (
        "E36",
        "E37",
        "E38",
        "E39",
        "M69",
        "M70",
        "M71",
        "M72",
        "N77",
        "N78",
        "N81",
    ),
}

# Geo code of the published aggregate of all member areas.
AGGREGATE_GEO = "EU27_2020"

# Weight types that have shares in the source file, and the type whose weight is always zero.
SHARE_TYPES = ("turnover", "persons_employed", "employees_fte", "enterprises")
ZERO_WEIGHT_TYPE = "other"

# Accepted aliases for weight types.
TYPE_ALIASES = {"employment": "persons_employed", "value_added": "turnover"}

# Stored types dropped when a matrix is loaded: value added is deprecated and "other" is regenerated.
DROPPED_TYPES = ("value_added", "Value Added", "other", "Other")

# Key columns that identify a series and a cell of a cube.
SERIES_KEY = ("cube_code", "dims", "nace_r2", "geo")
CELL_KEY = (*SERIES_KEY, "time_period")

# The same keys for sort-based grouping. Spark compares the first column fastest, so it should have high cardinality.
SERIES_SORT_KEY = SERIES_KEY[::-1]
CELL_SORT_KEY = (*SERIES_SORT_KEY, "time_period")

# Key columns shared by cells that differ only by sector.
CROSS_SECTOR_KEY = ("cube_code", "dims", "geo", "time_period")

# Partitioning and clustering of cell tables: a dataset reads few cubes, often filtered to one sector and few ``dims``.
CELL_LAYOUT = {"partition_by": "cube_code", "cluster_by": ("nace_r2", "dims", "geo")}


class Total(NamedTuple):
    """The code of a dimension's published total and the member codes it aggregates."""

    code: str
    members: tuple[str, ...]

    @property
    def family(self) -> tuple[str, ...]:
        return (self.code, *self.members)


TOTALS: Mapping[str, Total] = {
    "sex": Total("T", ("M", "F")),
    "age": Total("Y_GE15", ("Y15-24", "Y25-49", "Y50-64", "Y_GE65")),
    "size_emp": Total("TOTAL", ("0-9", "10-19", "20-49", "50-249", "GE250")),
}
