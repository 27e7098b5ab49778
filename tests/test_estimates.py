"""Check estimates and samples against exact results on the sample and edge-case tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tallydock.audits.contents import sample_rows_per_year
from tallydock.plans import audits, deliveries, steps
from tallydock.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(data_dir):
    return fetch_sql_rows("FROM raw_units", data_dir)


def test_distinct_estimates_are_within_five_percent(spark, data_dir, raw):
    rows_by_month = defaultdict(list)
    for _, *values, load_time in raw:
        for month in ("all", f"{load_time:%Y-%m}" if load_time else "none"):
            rows_by_month[month].append(tuple(values))
    estimates = collect_rows(audits.approx_distinct_keys(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(rows_by_month)
    for month, row_count, *approx_counts in estimates:
        rows = rows_by_month[month]
        areas = {row[1] for row in rows} - {None}
        area_years = {row[1:3] for row in rows if None not in row[1:3]}
        assert row_count == len(rows)
        exact_counts = [len(areas), len(area_years), len(set(rows))]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, data_dir, raw):
    counts_by_industry = defaultdict(list)
    for row in raw:
        if row[5] is not None:
            counts_by_industry[row[1]].append(row[5])
    estimates = collect_rows(audits.approx_count_quantiles(spark, data_dir))
    assert len(estimates) == len(counts_by_industry)
    for industry, size, *quantiles in estimates:
        values = sorted(counts_by_industry[industry])
        tolerance = 0.01 * size + 1
        assert size == len(values) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * size <= max_rank + tolerance
            )


def test_cell_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, raw
):
    stored_keys = {row[1:4] for row in raw}
    incoming_keys = {
        row[1:4]
        for row in fetch_sql_rows("FROM unit_updates", data_dir)
        if None not in row[1:4]
    }
    screened_rows = collect_rows(audits.approx_cell_screen(spark, data_dir))
    assert Counter(row[:3] for row in screened_rows) == Counter(incoming_keys)
    flagged_keys = {row[:3] for row in screened_rows if row[3]}
    assert flagged_keys >= incoming_keys & stored_keys
    assert (
        len(flagged_keys - stored_keys) <= 0.02 * len(incoming_keys - stored_keys) + 3
    )


def test_review_sample_has_exact_size_and_is_uniform(spark, data_dir, raw):
    ids_by_year = defaultdict(list)
    for row in sorted(raw):
        ids_by_year[row[3]].append(row[0])
    sample = collect_rows(audits.review_sample(spark, data_dir))
    assert Counter(row[:7] for row in sample) <= Counter(raw)
    assert Counter(row[3] for row in sample) == {
        year: min(len(ids), 20) for year, ids in ids_by_year.items()
    }
    assert all(row[7] == len(ids_by_year[row[3]]) for row in sample)
    relative_ranks = [
        (ids_by_year[row[3]].index(row[0]) + 0.5) / row[7] for row in sample
    ]
    assert fmean(relative_ranks) == pytest.approx(
        0.5, abs=1.2 / len(relative_ranks) ** 0.5
    )


def test_review_sample_depends_on_seed_not_partitioning(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_units")
    sample = collect_rows(sample_rows_per_year(raw_df))
    assert_rows(sample_rows_per_year(raw_df.repartition(5)), sample)
    assert set(collect_rows(sample_rows_per_year(raw_df, seed=1))) != set(sample)


def test_previews_return_five_source_rows(spark, data_dir, raw):
    incoming_rows = fetch_sql_rows(steps.PROJECTED_SQL, data_dir)
    for plan, rows in [(steps.preview, raw), (deliveries.preview_rows, incoming_rows)]:
        preview = collect_rows(plan(spark, data_dir))
        assert len(preview) == 5 and Counter(preview) <= Counter(rows)
