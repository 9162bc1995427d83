"""Tests that validate fitted models against reference solutions and held-out data."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, when

from almanark.analytics.effects import country_year_effects
from almanark.analytics.peers import PROFILE_FEATURES
from almanark.learning import (
    anomalies,
    clusters,
    development,
    growth,
    imputation,
    income_level,
    life_expectancy,
)
from almanark.learning.linear import LinearModel
from almanark.learning.store import load_model, save_model
from almanark.models.features import GROWTH, INCOME
from almanark.models.wide import wide_values
from almanark.queries import comparisons, comparisons_sql, learning, warehouse_sql
from almanark.queries.workspace import load_all_versions, load_feature_values
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize
from tests.comparing import collect_sorted_rows, run_sql

KEY_COLUMNS = ["pays_code", "annee"]


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_features(data_dir, required_columns=()):
    """Load features by country and year. Given ``required_columns``, keep rows with those non-null and income > 0."""
    features_pdf = (
        run_sql(warehouse_sql.FCT_INDICATEURS_ML, data_dir)
        .to_pandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    if not required_columns:
        return features_pdf
    features_pdf = features_pdf[features_pdf[INCOME] > 0].dropna(
        subset=required_columns
    )
    return features_pdf.assign(log_income=np.log(features_pdf[INCOME]))


def to_indexed_pandas(df, index_columns=KEY_COLUMNS):
    return df.toArrow().to_pandas().set_index(index_columns).sort_index()


def create_measures_df(spark, columns, rows):
    schema = ", ".join(
        ["pays_code string", "annee long", *(f"{name} double" for name in columns)]
    )
    return create_literal_df(spark, rows, schema)


def test_fixed_effects_match_dummy_variable_least_squares(spark, data_dir):
    features_pdf = load_features(data_dir, [INCOME])
    dummies = pd.get_dummies(features_pdf.index.to_frame().astype(str)).to_numpy(float)
    fitted = dummies @ np.linalg.lstsq(dummies, features_pdf.log_income)[0]
    result_pdf = to_indexed_pandas(comparisons.country_year_effects(spark, data_dir))
    assert result_pdf.index.equals(features_pdf.index)
    np.testing.assert_allclose(result_pdf.expected, np.exp(fitted), rtol=1e-9)
    np.testing.assert_allclose(
        result_pdf.ratio, features_pdf[INCOME] / np.exp(fitted), rtol=1e-9
    )


def test_fixed_effects_handle_countries_with_disjoint_years(spark):
    rows = [
        ("A", 2000, 1.0),
        ("A", 2001, 4.0),
        ("B", 2000, 1.0),
        ("B", 2001, 64.0),
        ("C", 2010, 7.0),
        ("C", 2011, 9.0),
    ]
    result_pdf = to_indexed_pandas(
        country_year_effects(
            create_measures_df(spark, [INCOME], [*rows, ("D", 2023, 5.0)])
        )
    )
    np.testing.assert_allclose(result_pdf.ratio, [2, 0.5, 0.5, 2, 1, 1, 1])


def test_life_expectancy_regression_matches_least_squares(spark, data_dir):
    features_pdf = load_features(data_dir, ["Acces_electricite", "part_sante_pib"])
    design_matrix = features_pdf[
        ["log_income", "Acces_electricite", "part_sante_pib"]
    ].assign(one=1.0)
    has_label = features_pdf.Esperance_vie.notna()
    result_pdf = to_indexed_pandas(learning.life_expectancy_regression(spark, data_dir))
    assert result_pdf.index.equals(features_pdf.index)
    np.testing.assert_allclose(
        result_pdf.prediction,
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[has_label], features_pdf.Esperance_vie[has_label]
        )[0],
    )


@pytest.mark.parametrize(
    "spending",
    [[0.1, 0.5, 0.2], [0.1] * 6, [0.0, 0.03, 0.12, 0.27, 0.48, 0.75]],
    ids=["too few rows", "constant", "collinear"],
)
def test_rank_deficient_regression_predicts_null(spark, spending):
    rows = [
        ("A", 2000 + n, 1000.0 + 77 * n, 1.0 * n * n, share, 60.0 + n % 4)
        for n, share in enumerate(spending)
    ]
    features_df = create_measures_df(spark, life_expectancy.INPUTS, rows)
    predictions_df = life_expectancy.predict(
        features_df, life_expectancy.fit(features_df)
    )
    assert collect_sorted_rows(predictions_df, "prediction") == [(None,)] * len(rows)


def test_development_index_matches_first_principal_component(spark, data_dir):
    non_income_columns = list(development.INPUTS[1:])
    features_pdf = load_features(data_dir, non_income_columns)[
        ["log_income", *non_income_columns]
    ]
    standardised = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    first_component = np.linalg.svd(standardised, full_matrices=False)[2][0]
    scores = standardised @ first_component * np.sign(first_component[0])
    result_pdf = to_indexed_pandas(learning.development_index(spark, data_dir))
    assert result_pdf.index.equals(features_pdf.index)
    np.testing.assert_allclose(
        result_pdf.index_value, 100 + 10 * scores / scores.std(ddof=0)
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (1, 2), (2, 1), (2, 2)], [None] * 4),
        ([(1, 1), (1, 1)], [None] * 2),
        ([(1, 5), (2, 3)], [pytest.approx(90), pytest.approx(110)]),
    ],
    ids=["tied components", "all constant", "sign from the first measure that varies"],
)
def test_development_index_on_degenerate_rows(spark, pairs, expected):
    rows = [
        ("A", 2000 + n, 500.0, life_exp, electricity_access, 0.1)
        for n, (life_exp, electricity_access) in enumerate(pairs)
    ]
    features_df = create_measures_df(spark, development.INPUTS, rows)
    assert [
        row[2]
        for row in collect_sorted_rows(
            development.score(features_df, development.fit(features_df))
        )
    ] == expected


def test_growth_target_is_next_year_growth_and_predictions_are_finite(spark, data_dir):
    features_pdf = load_features(data_dir)
    result_pdf = to_indexed_pandas(learning.growth_forecast(spark, data_dir))
    assert result_pdf.index.equals(features_pdf.index)
    np.testing.assert_array_equal(
        result_pdf.target,
        features_pdf[GROWTH].reindex(
            [(code, year + 1) for code, year in features_pdf.index]
        ),
    )
    assert list(result_pdf.held_out) == [year >= 2018 for _, year in features_pdf.index]
    assert np.isfinite(result_pdf.prediction).all()


def test_growth_forecast_beats_median_baseline_on_held_out_years(spark, large_data):
    result_pdf = to_indexed_pandas(learning.growth_forecast(spark, large_data)).dropna()
    test_pdf = result_pdf[result_pdf.held_out]
    baseline = result_pdf.target[~result_pdf.held_out].median()
    assert len(test_pdf) >= 1000
    assert (test_pdf.prediction - test_pdf.target).abs().median() < 0.9 * (
        baseline - test_pdf.target
    ).abs().median()


def test_growth_model_ignores_held_out_years_and_round_trips_through_storage(
    spark, warehouse, sample_data
):
    labelled_df = materialize(
        growth.build_labelled_rows(load_feature_values(spark, sample_data))
    )
    perturbed_df = labelled_df.withColumns(
        {name: expr(f"if(held_out, 1.0D, {name})") for name in ("target", GROWTH)}
    )
    model = growth.fit(labelled_df)
    assert growth.fit(perturbed_df).weights == pytest.approx(model.weights)

    save_model(model, warehouse.table("model"))
    reloaded_model = load_model(growth.GrowthModel, warehouse.table("model"))
    assert collect_sorted_rows(
        growth.predict(labelled_df, reloaded_model)
    ) == collect_sorted_rows(growth.predict(labelled_df, model))
    with pytest.raises(TypeError):
        load_model(LinearModel, warehouse.table("model"))


def test_income_classifier_accuracy_on_held_out_countries(spark, large_data):
    result_pdf = to_indexed_pandas(
        learning.income_level_classifier(spark, large_data), "pays_code"
    )
    assert list(result_pdf.index) == list(
        load_features(large_data).index.unique("pays_code")
    )
    assert list(result_pdf.held_out) == [
        hashlib.md5(code.encode()).hexdigest()[0] in "0123" for code in result_pdf.index
    ]
    test_pdf = result_pdf[result_pdf.held_out].dropna(subset="label")
    assert len(test_pdf) >= 50 and (test_pdf.prediction == test_pdf.label).mean() > 0.75


def test_every_country_is_classified_despite_edge_case_features(spark, awkward_data):
    result_pdf = to_indexed_pandas(
        learning.income_level_classifier(spark, awkward_data), "pays_code"
    )
    assert result_pdf.prediction.isin(income_level.INCOME_LEVELS).all()
    assert result_pdf.label["CCC"] is None


@pytest.mark.parametrize("label", [None, "high"])
def test_classifier_handles_single_class_or_no_labels(spark, label):
    features_df = create_measures_df(
        spark,
        income_level.INPUTS,
        [("A", 2000, 0.0, None, None), ("B", 2000, 5.0, 1.0, None)],
    )
    labels_df = create_literal_df(
        spark, [("A", label)], "countryiso3code string, income_level string"
    )
    country_features_df = income_level.build_country_features(features_df, labels_df)
    assert (
        collect_sorted_rows(
            income_level.predict(
                country_features_df, income_level.fit(country_features_df)
            ),
            "prediction",
        )
        == [(label,)] * 2
    )


def test_clusters_are_compact_and_converged(spark, large_data):
    profiles_pdf = (
        run_sql(comparisons_sql.PROFILES, large_data)
        .to_pandas()
        .set_index("pays_code")
        .sort_index()
    )
    result_pdf = to_indexed_pandas(
        learning.country_clusters(spark, large_data), "pays_code"
    )
    centroids = profiles_pdf.groupby(result_pdf.cluster).mean()
    assert result_pdf.index.equals(profiles_pdf.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.cluster],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (result_pdf.distance**2).sum() <= 0.6 * (profiles_pdf**2).to_numpy().sum()


@pytest.mark.parametrize("incomes", [[1.0], [1.0, 1.0, 2.0]])
def test_fewer_distinct_profiles_than_clusters(spark, incomes):
    profiles_df = create_measures_df(
        spark,
        PROFILE_FEATURES,
        [(f"C{n}", 2000, x, 0.0, 0.0, 0.0) for n, x in enumerate(incomes)],
    )
    assignments_df = clusters.assign(
        profiles_df, clusters.fit(profiles_df, PROFILE_FEATURES)
    )
    assert collect_sorted_rows(assignments_df, "cluster", "distance") == [
        (int(income) - 1, 0.0) for income in incomes
    ]


def test_imputation_covers_exactly_the_null_and_held_out_cells(spark, data_dir):
    cells = (
        load_features(data_dir)[list(imputation.SOCIAL_MEASURES)]
        .stack(future_stack=True)
        .sort_index()
    )
    is_held_out = [
        hashlib.md5("|".join(map(str, key)).encode()).hexdigest()[0] == "0"
        for key in cells.index
    ]
    expected = cells[cells.isna() | np.array(is_held_out)]
    result_pdf = to_indexed_pandas(
        learning.missing_value_estimates(spark, data_dir), [*KEY_COLUMNS, "measure"]
    )
    assert list(result_pdf.index) == list(expected.index)
    np.testing.assert_array_equal(result_pdf.actual, expected)
    observed_measures = cells.drop(expected.index).index.unique(2)
    np.testing.assert_array_equal(
        np.isfinite(result_pdf.estimate),
        result_pdf.index.isin(observed_measures, "measure"),
    )


def test_imputation_halves_error_of_median_baseline(spark, large_data):
    features_pdf = load_features(large_data)
    for measure, cells in (
        to_indexed_pandas(learning.missing_value_estimates(spark, large_data))
        .dropna()
        .groupby("measure")
    ):
        baseline = features_pdf[measure].drop(cells.index).median()
        assert (cells.estimate - cells.actual).abs().median() < 0.5 * (
            baseline - cells.actual
        ).abs().median()


def test_country_without_observations_is_imputed_from_income_peers(spark):
    measures_by_country = {
        "POOR": (500.0, 55.0),
        "RICH": (50_000.0, 82.0),
        "SILENT": (50_100.0, None),
    }
    rows = [
        (code, 2000, income, life_exp, *[None] * 5)
        for code, (income, life_exp) in measures_by_country.items()
    ]
    result_df = imputation.impute_missing(
        imputation.unpivot_measures(create_measures_df(spark, imputation.INPUTS, rows))
    )
    imputed_df = result_df.dropna(subset="estimate")
    assert collect_sorted_rows(imputed_df, "pays_code", "measure", "estimate") == [
        ("SILENT", "Esperance_vie", 82)
    ]


def test_anomaly_scores_detect_injected_unit_errors(spark, large_data):
    corrupted_measures = [
        "PIB",
        "Population",
        "Esperance_vie",
        "Chomage",
        "Depense_de_sante",
    ]
    wide_df = wide_values(load_all_versions(spark, large_data))
    wide_df = wide_df.withColumn(
        "planted", get(lit(corrupted_measures), pmod(F.hash(*KEY_COLUMNS), lit(400)))
    )
    # Inject synthetic unit errors: multiply one measure by 10 in about 1 in 80 rows.
    corrupted_columns = {
        name: col(name) * when(col("planted") == name, 10).otherwise(1)
        for name in corrupted_measures
    }
    wide_df = materialize(wide_df.withColumns(corrupted_columns))
    view_features_df = materialize(anomalies.build_view_features(wide_df))
    scores_df = anomalies.score(
        view_features_df,
        {view: anomalies.fit(view_features_df, view) for view in anomalies.VIEWS},
    )

    result_pdf = to_indexed_pandas(scores_df.join(wide_df, KEY_COLUMNS))
    corrupted_pdf = pd.concat(
        result_pdf[result_pdf.planted == name].dropna(subset=name)
        for name in corrupted_measures
    )
    assert len(corrupted_pdf) > 50
    assert (
        corrupted_pdf.review.mean() > 0.9
        and (corrupted_pdf.suspect_measure == corrupted_pdf.planted).mean() > 0.9
    )
    assert result_pdf.review[result_pdf.planted.isna()].mean() < 0.05


def test_every_country_year_gets_a_finite_anomaly_score(spark, awkward_data):
    result_pdf = to_indexed_pandas(
        learning.country_year_anomaly_scores(spark, awkward_data)
    )
    assert list(result_pdf.index) == collect_sorted_rows(
        run_sql(warehouse_sql.INT_INDICATEURS, awkward_data), *KEY_COLUMNS
    )
    assert np.isfinite(result_pdf.score).all()


@pytest.mark.parametrize(
    "query",
    [
        learning.growth_forecast,
        learning.life_expectancy_regression,
        learning.income_level_classifier,
        learning.country_clusters,
        learning.development_index,
        learning.missing_value_estimates,
        learning.country_year_anomaly_scores,
        comparisons.country_year_effects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()


def test_country_features_use_latest_non_null_years(spark):
    rows = [
        (
            "AAA",
            2000 + year_offset,
            1.0,
            50.0 + year_offset if year_offset < 7 else None,
            None,
        )
        for year_offset in range(14)
    ]
    schema = (
        f"pays_code string, annee long, {' double, '.join(income_level.INPUTS)} double"
    )
    labels_df = create_literal_df(
        spark, [], "countryiso3code string, income_level string"
    )
    country_features_df = income_level.build_country_features(
        create_literal_df(spark, rows, schema), labels_df
    )
    assert collect_sorted_rows(
        country_features_df, "Esperance_vie", "Acces_electricite"
    ) == [(54.0, None)]
