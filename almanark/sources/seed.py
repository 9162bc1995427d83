"""Read and write the category lookup as a manually maintained CSV seed file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almanark import schemas
from almanark.catalogue import DEFAULT_LOOKUP
from almanark.functions.keys import null_if_empty
from almanark.sources.literals import create_literal_df

# RFC 4180 with a header: quotes are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the lookup CSV, allowing multiline values and failing on a mismatched header or malformed row."""
    lookup_df = spark.read.csv(
        location,
        schemas.LOOKUP,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
    return nullify_empty_strings(lookup_df)


def write_lookup_csv(lookup_df: DataFrame, location: str) -> None:
    """Export the lookup as CSV for editing. The location must not already exist."""
    lookup_df.select("indicator_code", "categorie").write.csv(
        location, quoteAll=True, **_CSV_OPTIONS
    )


def nullify_empty_strings(lookup_df: DataFrame) -> DataFrame:
    """Replace empty strings with null, since CSV can't distinguish the two."""
    return lookup_df.select(
        *(null_if_empty(col(name)).alias(name) for name in lookup_df.columns)
    )


def default_lookup(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup for the catalogue's indicators."""
    rows = [
        (code, category) for category, codes in DEFAULT_LOOKUP.items() for code in codes
    ]
    return create_literal_df(spark, rows, schemas.LOOKUP)
