"""Readers for the four input tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from almanark import schemas
from almanark.sources.parquet import read_parquet


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``: either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only log: one row per stored version of an observation."""
    return spark.read.schema(schemas.RAW_DATA).parquet(
        table_location(data_dir, "raw_data")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses from the paginated API: one row per response."""
    return read_parquet(spark, schemas.PAGES, table_location(data_dir, "api_pages"))


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained lookup table that maps indicators to categories."""
    return spark.read.schema(schemas.LOOKUP).parquet(
        table_location(data_dir, "categories_indicateurs")
    )


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of countries and aggregates: one row per code."""
    return spark.read.schema(schemas.REGISTER).parquet(
        table_location(data_dir, "country_register")
    )
