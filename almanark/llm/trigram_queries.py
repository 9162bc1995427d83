"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are lowercase ASCII. Unsupported syntax adds no constraint, so a query may produce false positives
but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded to an exact set only if it matches at most this many strings.
_MAX_EXACT_STRINGS = 8

# Syntax that Java and Python parse differently: nested and intersected classes, Unicode or comment flags and \v.
_JAVA_DIALECT = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*[ux]|\\[v0]")

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction: all terms must match."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction: at least one term must match."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that accepts every text matching the Java pattern, falling back to ``MATCH_ALL``."""
    if _JAVA_DIALECT.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return MATCH_ALL
    return _to_query(_analyse_sequence(parsed))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings a sequence matches if it is small, else the AND of its segments' queries."""
    segments, exact = [], {""}
    for item in items:
        part = _analyse_item(*item)
        if not isinstance(part, set):
            segments, exact = [*segments, exact, part], {""}
        elif len(exact) * len(part) > _MAX_EXACT_STRINGS:
            segments, exact = [*segments, exact], part
        else:
            exact = {prefix + suffix for prefix in exact for suffix in part}
    return _all_of(map(_to_query, [*segments, exact])) if segments else exact


def _analyse_item(opcode: object, argument: object) -> set[str] | Query:
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
        return _merge_alternatives(
            [
                _analyse_item(syntax.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _merge_alternatives([_analyse_item(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if min_repeats == 0:
            return (
                _merge_alternatives([{""}, _analyse_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
        prefix = _analyse_sequence(list(body) * min(min_repeats, 3))
        return prefix if min_repeats == max_repeats <= 3 else _to_query(prefix)
    return MATCH_ALL


def _merge_alternatives(parts: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(part, set) for part in parts)
        and len(exact := set().union(*parts)) <= _MAX_EXACT_STRINGS
    ):
        return exact
    return _any_of(map(_to_query, parts))


def _to_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2)) for literal in part
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
