"""Time series queries per country and indicator."""

from pyspark.sql import DataFrame, SparkSession

from almanark.analytics import series
from almanark.queries.workspace import load_panel_values


def growth_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and growth, as in the feature table, for every indicator and year."""
    return series.yearly_growth(load_panel_values(spark, data_dir))


def latest_known_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each series and its staleness in years."""
    return series.latest_values(load_panel_values(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of consecutive years with missing values, which distort lag features."""
    return series.gaps(load_panel_values(spark, data_dir))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each series by interpolation and by forward fill."""
    return series.fill_gaps(load_panel_values(spark, data_dir))


def rolling_five_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of each series over a trailing five-year window."""
    return series.rolling_stats(load_panel_values(spark, data_dir), years=5)


def decade_compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate (CAGR) of each series per decade."""
    return series.decade_growth(load_panel_values(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers within each series, such as values reported in the wrong unit."""
    return series.outliers(load_panel_values(spark, data_dir))


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and forecast three years ahead."""
    return series.trend_forecast(load_panel_values(spark, data_dir))
