"""Test series, geography and revision jobs against hand-computed results, without the recommended Spark settings."""

import pytest

from almanark.catalogue import MEASURES
from almanark.queries import geography, history, series
from tests.builders import INCOME_CODE, write_input_tables, logged, month, record
from tests.comparing import collect_sorted_rows

POPULATION_CODE = MEASURES["Population"]

# 2002 is withdrawn (null), 2004 has no row, and the series falls to zero before its last non-null value.
SERIES_WITH_GAPS = {
    2000: 100,
    2001: 150,
    2002: None,
    2003: 50,
    2005: 0,
    2006: 6400,
    2010: None,
}
LINEAR_SERIES = {2000 + step: 10 + step for step in range(9)}

REGISTER_ROWS = [
    ("A", "A", " North ", None, "REG", None),
    ("B", "B", "North", None, "REG", "A"),
    ("C", "C", "South", None, "WLD", "B"),
    ("REG", "Region", None, None, "WLD", None),
    ("WLD", "World", None, None, "WLD", None),
]

# (load month, value) pairs for one observation; the first load contains two conflicting values.
VERSIONS = [(-1, 90), (-1, 100), (2, 100), (6, None), (8, 80), (12, 150)]


def make_series_rows(country, values_by_year):
    return [
        logged(record(value, country, year)) for year, value in values_by_year.items()
    ]


@pytest.mark.parametrize(
    ("query", "values", "expected"),
    [
        (
            series.growth_all_indicators,
            SERIES_WITH_GAPS,
            [
                (2000, 100, None, None, None),
                (2001, 150, 2000, 100, 50),
                (2003, 50, 2002, None, None),
                (2005, 0, 2003, 50, -100),
                (2006, 6400, 2005, 0, None),
            ],
        ),
        (
            series.series_gaps,
            SERIES_WITH_GAPS,
            [(2002, 2002, 1, 0), (2004, 2004, 0, 1)],
        ),
        (
            series.series_gap_fill,
            {1999: None, 2000: 10, 2001: None, 2003: 40},
            [
                (2000, True, 10, 10),
                (2001, False, 10, 20),
                (2002, False, 10, 30),
                (2003, True, 40, 40),
            ],
        ),
        (
            series.rolling_five_year_stats,
            {2000: 10, 2004: 30, 2005: None, 2010: None},
            [
                (2000, 1, 10, 10, 10),
                (2004, 2, 20, 10, 30),
                (2005, 1, 30, 30, 30),
                (2010, 0, None, None, None),
            ],
        ),
        (
            series.decade_compound_growth,
            SERIES_WITH_GAPS,
            [(2000, 2000, 2006, 100, 6400, 100)],
        ),
        (
            series.series_outliers,
            {**LINEAR_SERIES, 2009: 114.5},
            [(2009, 114.5, 14.5, 2.5, 40)],
        ),
        (
            series.series_trend_forecast,
            LINEAR_SERIES,
            [(2009, 9, 19), (2010, 9, 20), (2011, 9, 21)],
        ),
        (series.latest_known_value, SERIES_WITH_GAPS, [(2006, 6400, 14)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_series_queries(plain_spark, tmp_path, query, values, expected):
    input_dir = write_input_tables(
        tmp_path, make_series_rows("A", values) + make_series_rows("OTHER", {2020: 1})
    )
    actual_df = (
        query(plain_spark, input_dir)
        .filter("pays_code = 'A'")
        .drop("pays_code", "indicateur_code")
    )
    assert collect_sorted_rows(actual_df) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            geography.regional_weighted_means,
            [
                ("North", INCOME_CODE, 2, 40, 175),
                ("North", POPULATION_CODE, 2, 40, 25),
                ("South", POPULATION_CODE, 1, 10, 10),
            ],
        ),
        (
            geography.area_ancestors,
            [
                ("A", "REG", 1),
                ("A", "WLD", 2),
                ("B", "REG", 1),
                ("B", "WLD", 2),
                ("C", "WLD", 1),
                ("REG", "WLD", 1),
            ],
        ),
        (
            geography.hierarchy_rollup,
            [
                ("REG", POPULATION_CODE, 2, 40, None, None),
                ("WLD", POPULATION_CODE, 3, 50, 200, 0.25),
            ],
        ),
        (
            geography.successor_series_splice,
            [
                ("A", INCOME_CODE, 100, "A", 0),
                ("A", "OLD", 7, "C", 2),
                ("A", POPULATION_CODE, 10, "A", 0),
                ("WLD", POPULATION_CODE, 200, "WLD", 0),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_geography_queries(plain_spark, tmp_path, query, expected):
    population_records = [
        record(population, area, code=POPULATION_CODE)
        for area, population in {"A": 10, "B": 30, "C": 10, "WLD": 200}.items()
    ]
    other_records = [
        record(100, "A"),
        record(200, "B"),
        record(None, "B", 1990, "OLD"),
        record(7, "C", 1990, "OLD"),
    ]
    input_dir = write_input_tables(
        tmp_path,
        map(logged, population_records + other_records),
        register=REGISTER_ROWS,
    )
    assert collect_sorted_rows(query(plain_spark, input_dir).drop("annee")) == expected


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            history.panel_as_of,
            [
                (month(0), 100, month(-1)),
                (month(6), 100, month(2)),
                (month(12), 80, month(8)),
            ],
        ),
        (
            history.revision_history,
            [
                (1, 100, month(-1), month(6)),
                (2, None, month(6), month(8)),
                (3, 80, month(8), month(12)),
                (4, 150, month(12), None),
            ],
        ),
        (
            history.load_change_summary,
            [
                (month(-1), 2, 1, 0, 0, 0, 0),
                (month(2), 1, 0, 0, 0, 0, 1),
                (month(6), 1, 0, 0, 1, 0, 0),
                (month(8), 1, 0, 1, 0, 0, 0),
                (month(12), 1, 0, 0, 0, 1, 0),
            ],
        ),
        (history.revision_size_by_indicator, [(1, 1, 1, 50, 50)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_revision_queries(plain_spark, tmp_path, query, expected):
    input_dir = write_input_tables(
        tmp_path, [logged(record(value), load_month) for load_month, value in VERSIONS]
    )
    assert (
        collect_sorted_rows(
            query(plain_spark, input_dir).drop("pays_code", "annee", "indicateur_code")
        )
        == expected
    )
