"""Tests that approximate queries match exact results within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from almanark.analytics.sketches import distinct_counts, monthly_sketches
from almanark.queries import (
    comparisons_sql,
    estimates,
    ingestion_sql,
    series_sql,
    warehouse_sql,
)
from almanark.queries.comparisons import approx_peer_countries
from tests.builders import write_input_tables, logged, create_raw_df, record
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    versions = run_sql(
        f"SELECT strftime(inserted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, * FROM ({warehouse_sql.ALL_VERSIONS})",
        data_dir,
    )
    by_month = defaultdict(list)
    for month, *observation in collect_sorted_rows(
        versions, "month", "pays_code", "annee", "indicateur_code"
    ):
        by_month[month].append(tuple(observation))

    actual = collect_sorted_rows(estimates.approx_distinct_counts(spark, data_dir))
    seen_observations = set()
    assert [row[:2] for row in actual] == [
        (month, len(rows)) for month, rows in by_month.items()
    ]
    for month, _, *estimated in actual:
        seen_observations.update(by_month[month])
        exact = [
            len({row[0] for row in by_month[month]}),
            len(set(by_month[month])),
            len(seen_observations),
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_from_separate_loads_merge_without_raw_log(spark, warehouse):
    sketch_table = warehouse.table("monthly_sketches")
    for years in ((2000, 2001), (2001, 2002)):
        sketch_table.append(
            monthly_sketches(
                create_raw_df(spark, [logged(record(1, year=year)) for year in years])
            )
        )
    assert collect_sorted_rows(distinct_counts(sketch_table.read())) == [
        ("2025-01", 4, 1, 3, 3)
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    by_indicator = defaultdict(list)
    for code, value in collect_sorted_rows(
        run_sql(series_sql.PANEL_VALUES, data_dir), "indicateur_code", "valeur"
    ):
        by_indicator[code].append(value)
    actual = collect_sorted_rows(estimates.approx_value_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (code, percentile)
        for code in by_indicator
        for percentile in (1, 25, 50, 75, 99)
    ]
    for code, percentile, n_values, estimate in actual:
        values = np.array(by_indicator[code])
        assert n_values == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile + 0.5) / 100 * n_values + 1
        assert (values <= estimate).sum() >= (percentile - 0.5) / 100 * n_values - 1


def test_heavy_hitters_include_all_frequent_countries_and_exclude_rare_ones(
    spark, data_dir
):
    codes = run_sql(
        "SELECT countryiso3code FROM raw_data WHERE countryiso3code IS NOT NULL",
        data_dir,
    )
    counts = Counter(codes[0].to_pylist())
    total = codes.num_rows
    actual = collect_sorted_rows(estimates.approx_heavy_countries(spark, data_dir))
    assert {code for code, n in counts.items() if 100 * n >= total} <= {
        row[0] for row in actual
    }
    assert all(
        row[1:] == (counts[row[0]], total) and 200 * row[1] >= total for row in actual
    )


def test_heavy_hitters_include_country_at_one_percent_threshold(spark, tmp_path):
    codes = ["EDGE" if index % 100 == 0 else f"C{index}" for index in range(700)]
    input_dir = write_input_tables(
        tmp_path, [logged(record(1, code)) for code in codes]
    )
    assert collect_sorted_rows(estimates.approx_heavy_countries(spark, input_dir)) == [
        ("EDGE", 7, 700)
    ]


def test_seen_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    fetched_hashes_sql = (
        f"SELECT DISTINCT row_hash FROM ({ingestion_sql.FINGERPRINTED_RECORDS})"
    )
    is_stored = dict(
        collect_sorted_rows(
            run_sql(
                f"SELECT *, row_hash IN (SELECT row_hash FROM raw_data) FROM ({fetched_hashes_sql})",
                data_dir,
            )
        )
    )
    actual = collect_sorted_rows(estimates.approx_seen_filter(spark, data_dir))
    assert [row_hash for row_hash, _ in actual] == list(is_stored)
    assert all(maybe_seen for row_hash, maybe_seen in actual if is_stored[row_hash])
    false_positive_flags = [
        maybe_seen for row_hash, maybe_seen in actual if not is_stored[row_hash]
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 5)


def test_approximate_peers_have_high_recall(spark, data_dir):
    exact = collect_sorted_rows(run_sql(comparisons_sql.PEER_COUNTRIES, data_dir))
    actual = collect_sorted_rows(approx_peer_countries(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    max_peer_distance = {code: distance for code, _, _, distance in exact}
    assert sum(
        distance <= max_peer_distance[code] + 1e-9 for code, _, _, distance in actual
    ) >= 0.9 * len(actual)
