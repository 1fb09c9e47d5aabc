"""Test analytics with no SQL equivalent: the forecast on holdout data and peer group clustering."""

import math
import random

import numpy as np
import pytest

from chalkmart.model.star import LiveStar
from chalkmart.plans.analytics import queries
from chalkmart.plans.analytics.absence_forecast import (
    FORECAST_ERROR,
    forecast,
    write_forecast,
)
from chalkmart.plans.analytics.cohorts import projection
from chalkmart.plans.analytics.peer_groups import peer_groups, school_features
from chalkmart.sources.inputs import read_input
from tests.support import make_input_df, collect_rows


def make_absence_star(spark, rates: dict[tuple[int, int], float]) -> LiveStar:
    rows = [
        {
            "org_code": str(org),
            "sy": str(year),
            "stu_grp": "All Students",
            "pct_chron_abs_10": f"{rate:.1f}%",
        }
        for (org, year), rate in rates.items()
    ]
    return LiveStar(spark, {"attendance": make_input_df(spark, "stg_attendance", rows)})


def rmse(predicted, actual) -> float:
    return math.sqrt(np.mean(np.square(np.subtract(predicted, actual))))


@pytest.fixture(scope="module")
def noisy_rates():
    """Generate noisy absence rates around a per-org baseline, with a spike for all orgs in 2022."""
    rng = random.Random(3)
    baselines = [rng.uniform(15, 50) for _ in range(300)]
    return {
        (org, year): baseline + rng.gauss(0, 3) + (12 if year == 2022 else 0)
        for org, baseline in enumerate(baselines)
        for year in range(2019, 2027)
    }


def test_forecast_beats_naive_baseline_on_holdout_year(spark, noisy_rates):
    rows = collect_rows(forecast(make_absence_star(spark, noisy_rates)))
    _, years, prior, actual, predicted = zip(*rows)
    assert years == (2026,) * 300
    assert rmse(predicted, actual) < 0.85 * rmse(prior, actual)


def test_holdout_year_does_not_leak_into_forecast(spark, noisy_rates):
    perturbed_rates = {
        (org, year): 100 - rate if year == 2026 else rate
        for (org, year), rate in noisy_rates.items()
        if year < 2026 or org % 2
    }
    before, after = (
        dict(
            collect_rows(
                forecast(make_absence_star(spark, rates)), "org_code", "predicted_rate"
            )
        )
        for rates in (noisy_rates, perturbed_rates)
    )
    assert len(after) == 150
    assert after.items() <= before.items()


def test_forecast_requires_valid_rates_in_both_years(spark):
    rates = {
        (1, 2025): 100,
        (1, 2026): 0,
        (2, 2025): 0,
        (2, 2026): 101,
        (3, 2024): 5,
        (3, 2026): 5,
    }
    ((*observed, predicted),) = collect_rows(forecast(make_absence_star(spark, rates)))
    assert observed == ["1", 2026, 100, 0]
    assert 0 <= predicted < 100


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stored_error_matches_forecast_rmse(spark, warehouse, data_root, scale):
    with warehouse.update() as transaction:
        forecast_df = write_forecast(
            transaction, LiveStar.over(spark, str(data_root / scale))
        )
    _, years, prior, actual, predicted = zip(*collect_rows(forecast_df))
    expected = (years[0], len(years), rmse(predicted, actual), rmse(prior, actual))
    assert collect_rows(transaction.read(FORECAST_ERROR)) == [pytest.approx(expected)]
    assert rmse(predicted, actual) < rmse(prior, actual)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == k].var(0).sum() * (labels == k).sum() for k in set(labels)
    )


def assert_clustering_quality(enrollment_df) -> None:
    features = collect_rows(school_features(enrollment_df))
    assignments = collect_rows(peer_groups(enrollment_df))
    assert [row[:2] for row in assignments] == [row[:2] for row in features]
    points = np.array([row[2:] for row in features])
    points = points[:, np.ptp(points, axis=0) > 0]
    points /= points.std(0)
    labels = np.array([row[2] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == k].mean(0) for k in range(5)])
    nearest_labels = np.square(points[:, None] - centroids).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
    size_bands = points[:, 0].argsort(kind="stable").argsort() * 5 // len(points)
    assert (
        within_cluster_sum_of_squares(points, labels)
        <= within_cluster_sum_of_squares(points, size_bands) + 1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_peer_groups_are_tighter_than_size_bands(spark, data_root, scale):
    assert_clustering_quality(
        read_input(spark, str(data_root / scale), "stg_enrollment")
    )


def school_row(code: int, size: str, **overrides: str | None) -> dict:
    demographics = {"el_pct": "10%", "hn_pct": "33.3%", "swd_pct": "0"}
    org = {"sy": "2026", "org_code": str(code), "org_type": "School", "total_cnt": size}
    return org | demographics | overrides


def test_peer_groups_when_only_size_varies(spark):
    rows = [school_row(code, str(round(1.1**code * 10))) for code in range(40)]
    assert_clustering_quality(make_input_df(spark, "stg_enrollment", rows))


def test_features_average_valid_rows_from_latest_year(spark):
    rows = [
        school_row(1, "10"),
        school_row(1, "1,000", el_pct="20%"),
        school_row(1, "0"),
        school_row(2, "10", sy="2025"),
        school_row(3, "10", sy="2027", hn_pct="101%"),
        school_row(4, "10", org_type="District"),
        school_row(5, "10", swd_pct=None),
    ]
    (features,) = collect_rows(
        school_features(make_input_df(spark, "stg_enrollment", rows))
    )
    assert features == ("1", 2026, pytest.approx(math.log(100)), 15, 33.3, 0)


def test_projection_matches_hand_calculated_values(spark):
    district = {"org_code": "1", "org_type": "District"}
    rows = [
        district | {"sy": "2025", "k_cnt": "100", "g1_cnt": "50"},
        district
        | {"sy": "2026", "k_cnt": "80", "g1_cnt": "50", "g2_cnt": "100", "g3_cnt": "7"},
    ]
    projected_df = projection(
        make_input_df(spark, "stg_enrollment", rows), years_ahead=2
    )
    assert projected_df.count() == 30
    assert collect_rows(projected_df.filter("projected > 0").drop("org_code")) == [
        *[(2027, "G1", 40), (2027, "G2", 100), (2027, "G3", 7), (2027, "K", 80)],
        *[(2028, "G1", 40), (2028, "G2", 80), (2028, "G3", 7), (2028, "K", 80)],
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.chronic_absence_forecast,
        queries.chronic_absence_forecast_error,
        queries.school_peer_groups,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
