"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Every document of a source is expected target / size times. These expectations are laid end to end and moved
by one random offset per source, and a document is taken once for each integer that its stretch crosses.
Documents stand in order of size, so a source misses its target by less than its longest document.

Sizes are words; null and empty texts have none. A null source is a source. A source without words or without
a weight gets no copies. Every row is a document of its own, also if repeated or with a null id, and
documents of equal size follow a hash of their id, text and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from almanark.llm.documents import WORD, row_key, replicate_documents, text_or_empty
from almanark.llm.prefix_sums import (
    quantile_boundaries,
    bucket_index,
    deterministic_uniform,
    with_prefix_sum,
)
from almanark.operators.joins import join_null_safe, join_salted
from almanark.operators.layout import get_shuffle_partitions
from almanark.sources.scratch import materialize

MAX_REPEATS = 3

# Expectations are added as decimals, so that a rounding error can't give a document an extra copy.
_DECIMAL_TYPE = "decimal(18, 12)"


def cycling_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """A ``weight`` per ``source``: the values of ``cycle`` in turn, over the sources by code point, null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit([float(weight) for weight in cycle])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[place % len(cycle)])
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` to rows of ``source`` and ``source_size``.

    ``share`` of all words is divided by weight. A target stops at ``max_repeats`` times its source, and the
    excess goes to the others by weight. Sources fill up in order of limit per weight. Assuming that any first
    few are full never overstates the words per unit of weight, so the greatest such level is the true one.
    """
    positive = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = join_null_safe(sizes, positive, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    limit = col("source_size") * float(max_repeats)
    weight = col("weight")

    filling = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(every) * float(share) - coalesce(
        F.sum(limit).over(earlier), lit(0)
    )
    weight_left = F.sum(weight).over(every) - coalesce(
        F.sum(weight).over(earlier), lit(0)
    )
    levels = sources.withColumn(
        "level", when(weight > 0, try_divide(words_left, weight_left)).otherwise(0)
    )
    return levels.select(
        "source",
        "source_size",
        least(limit, F.max("level").over(every) * weight).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row, for ``weights`` given as rows of ``source`` and ``weight``.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the row's ``key``.
    """
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    sized = materialize(docs.select(row_key("source").alias("key"), "source", size))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, max_repeats))
    expected = zeroifnull(try_divide("target", "source_size")).cast(_DECIMAL_TYPE)
    rows = materialize(
        join_salted(sized, targets, ["source"], ["key"]).withColumn(
            "expected", expected
        )
    )

    position = col("size") + deterministic_uniform("key", lit(seed))
    section = bucket_index(
        position, quantile_boundaries(sized, position, get_shuffle_partitions(docs))
    )
    summed = with_prefix_sum(
        rows, ["source"], section, [position, "key"], col("expected"), "before"
    )
    start = col("before") + deterministic_uniform("source", lit(seed)).cast(
        _DECIMAL_TYPE
    )
    copies = (floor(start + col("expected")) - floor(start)).cast("bigint")
    return summed.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each document with all its columns, as often as :func:`plan_mix` takes it."""
    plan = plan_mix(docs, weights, share, max_repeats, seed)
    decisions = plan.groupBy("key").agg(
        count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return replicate_documents(docs, row_key("source"), decisions)
