"""Finding credentials in texts through an inverted index of trigrams, with built-in functions only.

Each rule's pattern gives a Boolean query over trigrams. Intersecting and uniting the posting lists names the
documents in which the rule can match, and the pattern is run on those alone. A rule that demands no trigram
is run on every document.

Null and empty texts have no secrets. Rows with a null or shared id are scanned like any other, and rows with
the same id and text are reported once. Matches of different rules may overlap or tie; all are reported.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from almanark.llm.documents import broadcast_if_small, row_key, text_or_empty
from almanark.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from almanark.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the leftmost non-overlapping matches of a Java pattern that never matches nothing.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped, but still uses up its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that announce themselves by a published format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "service_token", r"\b(?:gh[opsu]_[A-Za-z0-9]{36,}|xox[abp]-[A-Za-z0-9-]{20,})"
    ),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{6,128}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Posting lists of the lower-cased texts: per ``trigram`` of bytes and ``block`` of 64 ids, a ``bitmap``.

    An index of all trigrams can be stored and then serves any later rules. ``only`` builds just the lists
    that one scan needs.
    """
    folded = docs.select(
        _block(),
        _bit().alias("bit"),
        lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    starts = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    trigram = substring("bytes", col("start"), 3).alias("trigram")
    postings = folded.withColumn("start", starts).select(trigram, "block", "bit")
    wanted = (
        length("trigram") == 3
        if only is None
        else col("trigram").cast("string").isin(sorted(only))
    )
    return (
        postings.filter(wanted)
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("bitmap"))
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``block`` in which some query holds, with ``bitmaps``: for each query, the ids that satisfy it."""
    trigram = col("trigram").cast("string")
    lists = index.filter(trigram.isin(sorted(_collect_trigrams(queries))))
    blocks = lists.groupBy("block").agg(
        map_from_entries(collect_list(struct(trigram, "bitmap"))).alias("lists")
    )
    answers = blocks.select(
        "block",
        array(*(_evaluate(query, col("lists")) for query in queries)).alias("bitmaps"),
    )
    return answers.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """One row per secret: ``doc_id``, ``kind``, and ``start`` and ``end`` in code points from 0, end exclusive.

    ``index`` is a stored :func:`build_trigram_index` of the documents; without one, the needed lists are built.
    """
    return secrets_by_row(docs, rules, index).select(
        "key.doc_id", "kind", "start", "end"
    )


def secrets_by_row(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """:func:`find_secrets` with the row's ``key`` in place of its id, which tells texts with the same id apart."""
    texts = docs.select(
        row_key().alias("key"),
        text_or_empty().alias("text"),
        _block(),
        _bit().alias("bit"),
    )
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_trigram_index(docs, only=_collect_trigrams(queries.values()))
        candidates = materialize(find_candidates(index, list(queries.values())))
        how = "inner" if set(queries) == set(rules) else "left"
        texts = texts.join(
            broadcast_if_small(candidates, candidates.count() * len(queries)),
            "block",
            how,
        )
    listed = {
        rule: col("bitmaps")[at].bitwiseAND(col("bit")) != 0
        for at, rule in enumerate(queries)
    }

    def verified(rule: Rule) -> Column:
        return when(
            listed.get(rule, lit(True)) & col("text").rlike(rule.pattern),
            _extract_matches(rule),
        )

    by_rule = texts.select(
        "key", posexplode(array(*map(verified, rules))).alias("rule", "matches")
    )
    matches = by_rule.select(
        "key", "rule", posexplode("matches").alias("number", "match")
    ).distinct()
    end = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    return (
        matches.withColumn("end", end)
        .filter("match.long_enough")
        .select(
            "key",
            lit([rule.kind for rule in rules])[col("rule")].alias("kind"),
            (col("end") - col("match.length")).alias("start"),
            "end",
        )
    )


def _extract_matches(rule: Rule) -> Column:
    """Each match's ``length``, the ``gap`` since the match before it, and whether it is ``long_enough``."""
    found = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("measured"),
    )
    return transform(
        F.filter(found, lambda match: match["whole"].isNotNull()),
        lambda match: struct(
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["measured"]) >= rule.min_length).alias("long_enough"),
        ),
    )


def _evaluate(query: Query, lists: Column) -> Column:
    if isinstance(query, str):
        return zeroifnull(try_element_at(lists, lit(query)))
    bitmaps = [_evaluate(term, lists) for term in query.terms]
    if isinstance(query, AllOf):
        return reduce(lambda found, more: found.bitwiseAND(more), bitmaps)
    return reduce(lambda found, more: found.bitwiseOR(more), bitmaps)


def _collect_trigrams(queries: Collection[Query]) -> set[str]:
    return set().union(*map(trigrams_in, queries))


def _position() -> Column:
    """Rows that share a position are each other's candidates, which costs a check but loses no match."""
    return zeroifnull(col("doc_id").cast("bigint"))


def _block() -> Column:
    return shiftright(_position(), 6).alias("block")


def _bit() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), _position().bitwiseAND(63).cast("int")
    )
