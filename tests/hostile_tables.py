"""Small synthetic input tables designed to trigger collisions and edge cases.

Values are drawn from short lists to produce duplicate keys, tied timestamps, zero sums and zero denominators.
Area names match other areas' codes, labels are not unique, strings are empty or need quoting, and the aggregate
area is flagged as a member. Numbers are exact binary fractions, so sums do not depend on summation order.
"""

import random
from collections.abc import Iterator

from sectorstats.codes import TOTALS
from sectorstats.plans.catalog import DATASETS
from sectorstats.plans.jobs import TRADE
from sectorstats.sources.defaults import CODE_LISTS
from tests.builders import document, timestamp_at_hour

_AREAS = [
    ("A", "B", "gone", True),
    ("B", 'Twin, "the" ', "A", True),
    ("a", 'Twin, "the" ', "\N{GRINNING FACE}", True),
    ("\N{GRINNING FACE}", "A", "B", False),
    ("\N{FULLWIDTH TILDE}", "two\nlines", "a", True),
    ("", "", None, True),
    ("EU27_2020", "All", None, True),
]
_GEOS = [*(area[0] for area in _AREAS), "gone", "A", "A", "B"]
_NAMES = [area[1] for area in _AREAS]
_YEARS = [2020, 2021, 2022, 2023, 2024]
_PERIODS = [
    *map(str, _YEARS * 4),
    "2025",
    "0007",
    "2023 ",
    "2023\n",
    "2023-Q5",
    "202",
    "",
]
_MONTHS = ["2022-03", "2023-02", "2023-03", "2023-04", "2023-13", "2023", "23-01"]
_VALUES = [None, 0.0, -0.0, -2.5, 0.0625, 0.5, 1.0, 1.0, 2.5, 12.0, 40.0, 125.0]
_WEIGHTS = [None, 0.0, -0.25, 0.125, 0.25, 0.25, 1.5]
_WEIGHT_SECTORS = ["C25", "C28", "E36", "F41", "M71", "c25"]
_WEIGHT_TYPES = [
    "turnover",
    "persons_employed",
    "enterprises",
    "value_added",
    "employment",
    "Other",
    "other",
    "Exports",
    "",
]


def _generate_cells(rng: random.Random, count: int) -> Iterator[tuple]:
    definitions = [*DATASETS, *DATASETS[:4] * 6, TRADE]
    for _ in range(count):
        dataset = rng.choice(definitions)
        dataset_slice = rng.choice(dataset.slices)
        cube, sectors = rng.choice(list(dataset_slice.cubes.items()))
        dims = {"freq": "M" if cube == "sts_copr_m" else "A", **dataset_slice.dims}
        for breakdown in dataset.breakdowns:
            dims[breakdown.dimension] = rng.choice(
                list(CODE_LISTS.get(breakdown.code_list, "IX"))[:6]
            )
        if rng.random() < 0.2:
            dims[rng.choice(["partner", "size_emp", *dims])] = rng.choice(
                ["", "TOTAL", "0-9"]
            )
        if rng.random() < 0.05:
            del dims[rng.choice(list(dims))]
        if cube == "lfsa_egan22d":
            dims.pop("size_emp", None)
        candidate_sectors = (
            sorted(sectors, key=lambda code: code not in _WEIGHT_SECTORS)[:4]
            if sectors
            else ["F", "G4", None]
        )
        sector = rng.choice(
            candidate_sectors * 6 + ["F", "F41 ", "F411", "C", "", None]
        )
        period = rng.choice(_MONTHS if cube == "sts_copr_m" else _PERIODS)
        yield cube, dims, sector, rng.choice(_GEOS), period, rng.choice(_VALUES)


def _to_observation_row(cube: str, dims: dict, *rest) -> tuple:
    return cube, ";".join(f"{name}={dims[name]}" for name in sorted(dims)), *rest


def _generate_responses(rng: random.Random, count: int) -> Iterator[tuple]:
    for response_id, (cube, dims, sector, _, period, _) in enumerate(
        _generate_cells(rng, count)
    ):
        dimensions = {name: [code] for name, code in dims.items()}
        dimensions |= {
            "nace_r2": [sector or "F"],
            "geo": rng.sample(_GEOS, 3),
            "Time": [period, "2023"],
        }
        values = {index: rng.choice(_VALUES) for index in range(7)}
        body = document(
            dimensions,
            values,
            {geo: rng.choice(_NAMES) for geo in dimensions["geo"][1:]},
        )
        status, body = rng.choice(
            [(200, body)] * 5 + [(200, body[:-1]), (413, "asynchronous"), (None, body)]
        )
        yield response_id, rng.randrange(count // 2), cube, rng.choice(
            [1, 2]
        ), status, timestamp_at_hour(rng.randrange(3)), body


def generate_adversarial_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    observations = [_to_observation_row(*cell) for cell in _generate_cells(rng, 12_000)]
    cubes = sorted({row[0] for row in observations})
    revised_rows = [
        *rng.sample(observations, 500),
        *(_to_observation_row(*cell) for cell in _generate_cells(rng, 300)),
    ]
    filters = [
        *(("geo", geo) for geo in _GEOS),
        *(("sex", code) for code in TOTALS["sex"].family),
    ]
    filters += [
        ("time", "2023"),
        ("nace_r2", "F"),
        ("freq", "A"),
        ("freq", "M"),
        (None, "A"),
        ("geo", None),
        None,
    ]
    tables = {
        "observations": observations,
        "cell_revisions": [
            (
                revision_id,
                *choice(revised_rows)[:5],
                choice(_VALUES),
                timestamp_at_hour(choice([0, 23.75, 24])),
                timestamp_at_hour(choice([-1, 24, 24.25, 99])),
            )
            for revision_id in range(1500)
        ],
        "cube_responses": list(_generate_responses(rng, 600)),
        "weight_shares": [
            (
                choice(["F41", "C31", None]),
                choice([*_GEOS, None]),
                choice([*_YEARS, 7, None]),
                choice([*_WEIGHT_SECTORS, None]),
            )
            + tuple(rng.choices(_WEIGHTS, k=4))
            for _ in range(700)
        ],
        "weight_edits": [
            (
                n,
                choice(_GEOS + _NAMES),
                choice(_YEARS),
                choice(_WEIGHT_TYPES),
                choice(_WEIGHT_SECTORS),
                choice(_WEIGHTS),
                timestamp_at_hour(n % 3),
            )
            for n in range(1500)
        ],
    }
    tables_with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    return tables_with_duplicates | {
        "areas": _AREAS,
        "geo_labels": [
            (cube, geo, choice(_NAMES))
            for cube in cubes
            for geo in rng.sample(_GEOS[:8], 5)
        ],
        "code_labels": [
            (name, code, label[:2])
            for name, codes in CODE_LISTS.items()
            for code, label in codes.items()
        ],
        "sectors": [
            ("F", "TOP"),
            ("TOP", None),
            ("F41", "F"),
            ("F42", "F"),
            ("F411", "F41"),
            ("C25", "gone"),
        ],
        "cube_requests": [
            (
                n,
                choice(cubes),
                n % 2 == 0,
                rng.sample(filters, n % 4),
                choice([None, [], ["C25", None]]),
                timestamp_at_hour(n % 2),
            )
            for n in range(320)
        ],
        "weight_store": [
            (
                -n,
                choice(_WEIGHT_TYPES),
                choice([*_GEOS, None]),
                choice([*_NAMES, None]),
                choice(_YEARS),
            )
            + (
                choice([*_WEIGHT_SECTORS, None]),
                choice(_WEIGHTS),
                choice([None, "", "F41", "\tN81,, C31 ,N81"]),
            )
            for n in range(2500)
        ],
    }
