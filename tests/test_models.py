import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorstats.codes import DETAILED_SECTORS, TOTALS
from sectorstats.models import jobs
from sectorstats.models.clusters import area_clusters, cluster_areas
from sectorstats.models.jobs import (
    fit_coefficients,
    nowcast,
    predict_weights,
    rake_employment,
)
from sectorstats.weights.sql import MEMBER_SUMS
from tests.builders import AREAS, employment_row, share_row
from tests.compare import assert_rows, run_sql

SEXES = TOTALS["sex"].members
AGES = TOTALS["age"].members


def reference_rake(table):
    inner_cells = {
        cell: table[cell] for cell in itertools.product(SEXES, AGES) if cell in table
    }
    margins = [(sex, (sex, "Y_GE15")) for sex in SEXES] + [
        (age, ("T", age)) for age in AGES
    ]
    for code, margin in margins * 20:
        member_cells = [cell for cell in inner_cells if code in cell]
        if member_cells and margin in table:
            factor = table[margin] / sum(inner_cells[cell] for cell in member_cells)
            inner_cells.update(
                {cell: inner_cells[cell] * factor for cell in member_cells}
            )
    return inner_cells


def test_raking_matches_reference_implementation(build):
    rng, rows, expected = random.Random(2), [], []
    for geo in map(str, range(80)):
        cells = itertools.product([*SEXES, "T", "UNK"], [*AGES, "Y_GE15"])
        table = {cell: 10 ** rng.uniform(-2, 3) for cell in cells if rng.random() < 0.7}
        for (sex, age), value in table.items():
            rows += [
                employment_row(
                    "F41", obs_value, geo, dims=f"age={age};sex={sex};unit=THS_PER"
                )
                for obs_value in (value / 2, value / 2, -1, None)
            ]
        expected += [
            (geo, *cell, table[cell], raked)
            for cell, raked in reference_rake(table).items()
        ]
    assert_rows(rake_employment(build.cells(*rows)).drop("year", "nace_code"), expected)


def test_nowcast_handles_gaps_and_preserves_constant_series(build):
    years = (2015, 2016, 2019, 2020)
    rows = [
        employment_row("F", 3 * 2 ** (year - 2015), period=str(year)) for year in years
    ]
    rows += [employment_row(None, 0.7, period=str(year)) for year in years] + [
        employment_row("C", 1)
    ] * 4
    trends = {
        row.nace_r2: row[-4:]
        for row in nowcast(
            build.cells(*rows, employment_row("F", 0, period="2021"))
        ).collect()
    }
    assert trends == {
        "F": (4, 2021, pytest.approx(2), pytest.approx(192)),
        None: (4, 2021, 1.0, 0.7),
    }


def test_fitted_coefficients_match_least_squares(spark, rough_data):
    sums = run_sql(
        f"FROM ({MEMBER_SUMS}) WHERE weight > 0 AND weight < 1.000000001", rough_data
    ).to_pylist()
    weights = {
        (row["weight_type"], row["geo"], row["horizontal_code"], row["year"]): row[
            "weight"
        ]
        for row in sums
    }
    expected = []
    for weight_type in {key[0] for key in weights}:
        lag_windows = [
            [weights.get((*key[:3], key[3] - lag)) for lag in range(4)]
            for key in weights
            if key[0] == weight_type
        ]
        samples = np.array([window for window in lag_windows if None not in window])
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            samples[:, 1:], samples[:, 0]
        )
        expected.append(
            (
                weight_type,
                len(samples),
                *coefficients.tolist(),
                float(squared_error / len(samples)) ** 0.5,
            )
        )
    assert_rows(jobs.blend_coefficient_fit(spark, rough_data), expected)


def test_fit_is_exact_for_constant_weights_and_requires_enough_samples(build):
    areas = build.frame("areas", AREAS)
    shares = build.frame(
        "weight_shares", [share_row("C25", year, 0.3) for year in range(2000, 2013)]
    )
    fits = fit_coefficients(shares, areas).collect()
    assert [(fit.n_cases, sum(fit[2:5]), fit.rmse) for fit in fits] == [
        (10, pytest.approx(1), pytest.approx(0))
    ] * 4
    assert fit_coefficients(shares.where(F.col("ref_year") > 2000), areas).isEmpty()
    assert fit_coefficients(shares.where(F.col("ref_year") > 2011), areas).isEmpty()


def test_weight_model_beats_sector_mean_baseline_on_held_out_rows(
    spark, rough_data, output
):
    predictions = jobs.missing_weight_model(spark, rough_data, output.path).toPandas()
    train, test = (
        predictions[predictions.row_kind == split] for split in ("train", "test")
    )
    baseline_mae = (
        (
            test.actual
            - test.horizontal_code.map(train.groupby("horizontal_code").actual.mean())
        )
        .abs()
        .mean()
    )
    model_mae = (test.actual - test.predicted).abs().mean()
    assert len(test) >= 200 and model_mae < 0.95 * baseline_mae
    assert (
        predictions.predicted.between(0, 1).all()
        and (predictions.groupby(["geo", "year"]).size() == 12).all()
    )
    assert_rows(
        output.read("prediction_errors"),
        [(len(test), float(model_mae), float(baseline_mae))],
    )


def test_predictions_do_not_depend_on_held_out_shares(build):
    def predict(held_out_weight):
        shares = [
            share_row("C25", 2022, 0.2),
            share_row("E36", 2023, 0.1),
            share_row("C25", 2023, 0.4, "BE"),
        ]
        shares += [
            share_row("C28", 2023, held_out_weight),
            share_row("E37", 2023, 5.0),
            share_row("E39", None, 0.5),
        ]
        rows = predict_weights(
            build.frame("weight_shares", shares), build.frame("areas", AREAS)
        ).collect()
        return {row[:3]: (row.row_kind, row.predicted) for row in rows}

    predictions = predict(0.01)
    assert predictions == predict(0.99)
    assert (predictions["AT", 2023, "C28"][0], predictions["AT", 2023, "E37"][0]) == (
        "test",
        "missing",
    )
    assert predictions["AT", 2023, "C25"] == ("missing", 0.2)


def assert_well_clustered(points, rows):
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        [row.distance for row in rows],
        distances[np.arange(len(rows)), labels],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_recovers_synthetic_clusters_regardless_of_partitioning(build):
    rng = np.random.default_rng(4)
    true_labels = rng.choice(5, 3000, p=[0.6, 0.2, 0.1, 0.07, 0.03])
    points = np.eye(5)[true_labels] + rng.normal(0, 0.05, (3000, 5))
    points[:1000] = points[0]
    true_labels[:1000] = true_labels[0]
    features_df = build.frame("geo INT, mix ARRAY<DOUBLE>", enumerate(points.tolist()))
    rows, repartitioned_rows = (
        sorted(cluster_areas(features_df.repartition(n)).collect()) for n in (2, 7)
    )
    assert_well_clustered(points, rows)
    assert len({(row.cluster_id, true_labels[row.geo]) for row in rows}) == 5
    assert [row.cluster_id for row in rows] == [
        row.cluster_id for row in repartitioned_rows
    ]


def test_recovers_small_distant_clusters_in_imbalanced_data(build):
    true_labels = np.repeat(np.arange(5), [12_000, 5, 5, 5, 5])
    points = np.eye(18)[true_labels]
    points[true_labels == 0] = 1 / 18 + np.random.default_rng(2).normal(
        0, 0.004, (12_000, 18)
    )
    min_inertia = (
        (points[true_labels == 0] - points[true_labels == 0].mean(axis=0)) ** 2
    ).sum()
    features_df = build.frame("geo INT, mix ARRAY<DOUBLE>", enumerate(points.tolist()))
    rows, repartitioned_rows = (
        sorted(cluster_areas(features_df.repartition(n)).drop("mix").collect())
        for n in (2, 7)
    )
    assert_well_clustered(points, rows)
    assert sum(row.distance**2 for row in rows) <= 1.01 * min_inertia
    assert [row.cluster_id for row in rows] == [
        row.cluster_id for row in repartitioned_rows
    ]


def test_cluster_inertia_matches_brute_force_optimum(build):
    points = np.random.default_rng(6).dirichlet(np.ones(4), 7)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    min_inertia = min(
        compute_inertia(np.array((0, *rest)))
        for rest in itertools.product(*(range(min(n, 5)) for n in range(2, 8)))
    )
    rows = sorted(
        cluster_areas(
            build.frame("geo INT, mix ARRAY<DOUBLE>", enumerate(points.tolist()))
        ).collect()
    )
    assert_well_clustered(points, rows)
    assert sum(row.distance**2 for row in rows) == pytest.approx(min_inertia)


def test_clusters_areas_by_latest_year_sector_shares(spark, build, output):
    cells = [
        employment_row("C25", 9, period="2020"),
        employment_row("C25", 1),
        employment_row("F41", 3),
        employment_row("C25", -1, period="2024"),
    ]
    cells += [
        employment_row("C25", 10, "BE"),
        employment_row("F41", 15, "BE"),
        employment_row("F41", 15, "BE"),
        employment_row("N81", 1, "NO", "2019"),
    ]
    rows = sorted(
        area_clusters(spark, build.files(observations=cells), output.path).collect()
    )
    assert [(row.geo, row.year, row.distance) for row in rows] == [
        ("AT", 2023, 0),
        ("BE", 2023, 0),
        ("NO", 2019, 0),
    ]
    assert rows[0].cluster_id == rows[1].cluster_id != rows[2].cluster_id
    centroids = output.read("cluster_means")
    assert len(centroids.columns) == 2 + len(DETAILED_SECTORS)
    assert_rows(
        centroids.select("n_areas", "share_c25", "share_n81"),
        [(2, 0.25, 0.0), (1, 0.0, 1.0)],
    )


def test_empty_input_returns_no_clusters(spark, build):
    assert area_clusters(spark, build.files(observations=[])).isEmpty()
