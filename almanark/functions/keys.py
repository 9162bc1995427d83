"""Expressions that validate, cast and hash key columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, nullif, raise_error, when


def surrogate_key(natural_key: Column) -> Column:
    """Return the hex MD5 of a key cast to string. Fact tables compute it directly to avoid a dimension lookup."""
    return md5(natural_key.cast("string"))


def is_year(text: Column) -> Column:
    """Check whether the text is exactly four ASCII digits."""
    return text.rlike(r"\A[0-9]{4}\z")


def strict_year(text: Column) -> Column:
    """Parse a four-digit year. Any other non-null text fails the query, regardless of the session's ANSI mode."""
    error = raise_error(concat(lit("date is not a four-digit year: "), text))
    return when(~is_year(text), error).otherwise(text.try_cast("bigint"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
