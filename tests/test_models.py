"""Tests for the models, using holdout accuracy and a NumPy reference implementation."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import numpy as np
import pytest

from tallydock.models.clustering import cluster_areas
from tallydock.models.imputation import impute_economic_count
from tallydock.models.suspect_loads import score_load_anomalies
from tallydock.plans import models
from tallydock.plans.rules_sql import CURRENT_CELLS_CTE
from tallydock.sources.tables import read_table
from tests.building import MONDAY, table
from tests.comparison import collect_rows, fetch_sql_rows

LISTED_CELLS_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT area_code, anzsic_code[:1], geographic_count
FROM cells JOIN areas USING (area_code) JOIN industries USING (anzsic_code)
WHERE geographic_count > 0
"""


def clustering_cost(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).permutation(points)[:6]
    for _ in range(100):
        labels = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return clustering_cost(points, labels)


def test_imputation_beats_baseline_on_holdout_year(spark, sample_dir):
    eligible_rows = fetch_sql_rows(
        "FROM raw_units WHERE geographic_count > 0", sample_dir
    )
    labelled_rows = [
        (key, *rest[2:5])
        for key, *rest in eligible_rows
        if None not in rest[2:5] and rest[4] >= 0
    ]
    ratio = median(
        employees / units for _, year, units, employees in labelled_rows if year < 2024
    )
    imputation = impute_economic_count(read_table(spark, sample_dir, "raw_units"))
    predictions = dict(
        collect_rows(imputation.estimates, "record_id", "predicted_count")
    )
    errors = [
        [
            abs(math.log1p(estimate) - math.log1p(employees))
            for estimate in (predictions[key], units * ratio)
        ]
        for key, year, units, employees in labelled_rows
        if year == 2024
    ]
    model_error, baseline_error = map(median, zip(*errors))
    assert model_error <= 0.8 * baseline_error
    assert imputation.model_error == pytest.approx(model_error, rel=0.05)
    assert imputation.baseline_error == pytest.approx(baseline_error, rel=0.05)


def test_imputation_handles_edge_cases_without_holdout_leakage(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_units")
    estimates = sorted(collect_rows(impute_economic_count(raw_df).estimates))
    predicate = (
        "geographic_count > 0 AND (economic_count IS NULL OR observation_year = 2024)"
    )
    expected = fetch_sql_rows(
        f"SELECT record_id, economic_count FROM raw_units WHERE {predicate}", odd_dir
    )
    assert [row[:2] for row in estimates] == sorted(expected)
    assert all(0 <= row[2] < math.inf for row in estimates)

    masked_count = (raw_df.observation_year != 2024).cast("int") * raw_df.economic_count
    masked_estimates_df = impute_economic_count(
        raw_df.withColumn("economic_count", masked_count)
    ).estimates
    predictions = dict(
        collect_rows(masked_estimates_df, "record_id", "predicted_count")
    )
    assert all(predictions[key] == value for key, _, value in estimates)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clustering_cost_is_close_to_best_reference_kmeans_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    units = defaultdict(Counter)
    for area, division, count in fetch_sql_rows(LISTED_CELLS_SQL, data_dir):
        units[area][division] += count
    areas, totals, labels = zip(
        *sorted(collect_rows(models.cluster_areas(spark, data_dir)))
    )
    assert list(zip(areas, totals)) == sorted(
        (area, counts.total()) for area, counts in units.items()
    )
    assert set(labels) <= set(range(6))

    divisions = sorted(set().union(*units.values()))
    points = np.array(
        [[units[area][d] / units[area].total() for d in divisions] for area in areas]
    )
    best_cost = min(reference_kmeans_cost(points, seed) for seed in range(20))
    assert clustering_cost(points, np.array(labels)) <= 1.25 * best_cost


def test_clustering_groups_identical_profiles_and_isolates_outlier(spark):
    rows = [
        (i, "B" if i == 0 else "A", f"X{i}", 2024, i + 1, None, None)
        for i in range(3000)
    ]
    areas_df = table("areas", [(row[2], None, None) for row in rows])
    industries_df = table("industries", [("A", None, None), ("B", None, None)])
    clustered_df = cluster_areas(table("raw_units", rows), areas_df, industries_df)
    assert sorted(Counter(collect_rows(clustered_df, "cluster_id")).values()) == [
        1,
        2999,
    ]


def test_corrupted_loads_rank_first_with_expected_signal(spark):
    rng = Random(11)
    corruptions = {
        "swapped_counts": lambda rows: [(*row[:3], row[4], row[3]) for row in rows],
        "shifted_values": lambda rows: [
            (*row[:3], row[3] * 50, row[4] * 50) for row in rows
        ],
        "missing_values": lambda rows: [(*row[:4], None) for row in rows],
        "invalid_values": lambda rows: [(*row[:4], -1) for row in rows],
        "truncated": lambda rows: rows[:15],
    }

    def make_valid_load():
        cells = [
            (code, area, year)
            for code in "ABCD"
            for area in "VWXYZ"
            for year in range(5)
        ]
        return [
            (code, area, 2020 + year, rng.randint(8, 12), rng.randint(30, 50))
            for code, area, year in cells
        ]

    loads = [corrupt(make_valid_load()) for corrupt in corruptions.values()]
    loads += [make_valid_load() for _ in range(40)]
    timestamped_rows = [
        (*row, MONDAY + timedelta(day))
        for day, load in enumerate(loads)
        for row in load
    ]
    rows = [(key, *row) for key, row in enumerate([*timestamped_rows, (None,) * 6])]
    scores = (
        score_load_anomalies(table("raw_units", rows))
        .orderBy("ingestion_timestamp")
        .collect()
    )

    assert [load.main_signal for load in scores[:5]] == list(corruptions)
    assert [load.is_suspect for load in scores] == [True] * 5 + [False] * 40
    assert sorted(load.rank for load in scores[:5]) == [1, 2, 3, 4, 5]


def test_every_edge_case_load_has_finite_score(spark, odd_dir):
    scores = collect_rows(
        models.suspect_load_scores(spark, odd_dir), "ingestion_timestamp", "score"
    )
    load_times = {row[6] for row in fetch_sql_rows("FROM raw_units", odd_dir)} - {None}
    assert sorted(load_time for load_time, _ in scores) == sorted(load_times)
    assert all(0 <= score < math.inf for _, score in scores)
