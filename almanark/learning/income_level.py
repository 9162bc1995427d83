"""Predict a country's income level from its measures, to fill in missing labels in the country register."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count,
    desc,
    lit,
    md5,
    median,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from almanark.catalogue import INCOME_LEVELS
from almanark.functions.arithmetic import clip, weighted_sum
from almanark.learning.scaling import Scaling
from almanark.models.features import INCOME, LOG_INCOME, with_log_income

INPUTS = (INCOME, "Esperance_vie", "Acces_electricite")

_FEATURE_COLUMNS = (LOG_INCOME, *INPUTS[1:])

# Each feature is the median of its latest non-null values, which makes it robust to one misreported year.
_RECENT_YEARS = 5

# Standardised features are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class IncomeLevelModel(Scaling):
    """A multinomial logistic regression on standardised features, with weights and an intercept per income level."""

    levels: list[str]
    weights: list[list[float]]
    intercepts: list[float]


def build_country_features(features: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per country with its features, its ``label`` from the register if valid, and a ``held_out`` flag.

    A quarter of the countries are held out, selected by hash so that the train/test split is deterministic.
    """
    recency_window = Window.partitionBy("pays_code").orderBy(desc("annee"))
    recent_values = {
        name: when(count(name).over(recency_window) <= _RECENT_YEARS, col(name))
        for name in _FEATURE_COLUMNS
    }
    recent_features = with_log_income(features).withColumns(recent_values)
    country_features = recent_features.groupBy("pays_code").agg(
        *(median(name).alias(name) for name in _FEATURE_COLUMNS)
    )
    labels = register.filter(col("income_level").isin(*INCOME_LEVELS)).select(
        col("countryiso3code").alias("pays_code"), col("income_level").alias("label")
    )
    return country_features.join(labels, "pays_code", "left").withColumn(
        "held_out", md5("pays_code") < "4"
    )


def fit(countries: DataFrame) -> IncomeLevelModel:
    """Fit the classifier on the labelled countries that are not held out."""
    training = countries.filter(col("label").isNotNull() & ~col("held_out"))
    observed_labels, means, stddevs = training.agg(
        collect_set("label"),
        array(*(zeroifnull(avg(name)) for name in _FEATURE_COLUMNS)),
        array(*(zeroifnull(stddev_pop(name)) for name in _FEATURE_COLUMNS)),
    ).first()
    scaling = Scaling(list(_FEATURE_COLUMNS), means, stddevs)
    levels = [level for level in INCOME_LEVELS if level in observed_labels]
    weights = [[0.0] * len(_FEATURE_COLUMNS) for _ in levels]
    intercepts = [0.0] * len(levels)
    if len(levels) > 1:
        examples = training.select(
            array_to_vector(array(*_standardised_features(scaling))).alias("features"),
            (array_position(lit(levels), col("label")) - 1).alias("label"),
        )
        classifier = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=50, tol=1e-3
        ).fit(examples)
        weights = classifier.coefficientMatrix.toArray().tolist()
        intercepts = classifier.interceptVector.toArray().tolist()
    return IncomeLevelModel(
        **asdict(scaling), levels=levels, weights=weights, intercepts=intercepts
    )


def predict(countries: DataFrame, model: IncomeLevelModel) -> DataFrame:
    """Add each country's most likely income level as ``prediction``; null only if the model had no training data."""
    if not model.levels:
        return countries.withColumn("prediction", lit(None).cast("string"))
    scores = (
        struct(
            weighted_sum(_standardised_features(model), weights, intercept).alias(
                "score"
            ),
            lit(level).alias("level"),
        )
        for level, weights, intercept in zip(
            model.levels, model.weights, model.intercepts, strict=True
        )
    )
    return countries.withColumn("prediction", array_max(array(*scores))["level"])


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled held-out countries and the prediction accuracy on them."""
    is_correct = (col("prediction") == col("label")).cast("double")
    return predictions.filter("held_out").agg(
        count("label").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )


def _standardised_features(scaling: Scaling) -> list[Column]:
    """Return the features as clipped z-scores, imputing missing values with the mean (zero)."""
    return [
        zeroifnull(clip(z_score, -_MAX_Z_SCORE, _MAX_Z_SCORE))
        for z_score in scaling.coordinates()
    ]
