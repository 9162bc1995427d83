"""Test secret scanning against a full scan of every text with every pattern. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanark.llm import queries
from almanark.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    build_trigram_index,
    find_candidates,
    find_secrets,
)
from almanark.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, trigram_query
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    write_corpus,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
)

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2

# Maps each base secret kind to (regex, capture group to measure, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

TEXTS_WITH_SECRETS = [
    f'é\U00010330 ToKeN = "{FAKE_HEX_SECRET}" and {FAKE_ACCESS_KEY}, {FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:23]} {FAKE_HEX_SECRET[:24]}',
    "token=token: abcdefgh, APIKEY:12345 api_key':'123456",
    f"İİİ{FAKE_HEX_SECRET}{FAKE_ACCESS_KEY}passwd={FAKE_HEX_SECRET}",
    "ſecret=madeup1 toKen=madeup2 the token is not here",
    "-----BEGIN RSA PRIVATE KEY----- db://user:madeup-password@host",
    "eyJmadeup123.eyJmadeup456.madeup789 ghp_" + "x" * 36,
    f"{generate_text(20_000, 1)} secret=at-the-very-end",
    f"{FAKE_HEX_SECRET} " * 3_000,
]


def generate_random_texts():
    rng = random.Random(4)
    parts = [
        "token",
        "PassWord",
        "api",
        "_",
        "key",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "AKIA",
        "Z9" * 4,
        "f0" * 6,
        "é",
        "\n",
    ]
    return ["".join(rng.choices(parts, k=40)) for _ in range(150)]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def build_expected_report_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


_PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "cab",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "(?!b)",
            "é",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "{0,3}", "{1,3}", "{2}", "{4}"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(_PATTERNS, st.sampled_from(["", "(?i)"]))
def test_trigram_query_has_no_false_negatives(pattern, flags):
    text = "".join(
        random.Random(pattern).choices(
            ["a", "b", "B", "c", "ab", "abc", "é", " "], k=600
        )
    )
    query = trigram_query(flags + pattern)
    assert all(holds(query, match[0]) for match in re.finditer(flags + pattern, text))


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", AllOf(frozenset({"aki", "kia"}))),
        ("ab[cd]", AnyOf(frozenset({"abc", "abd"}))),
        ("(abc)+.*(xyz)?", "abc"),
        ("abc|x", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        ("[x[yz]]ab", MATCH_ALL),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, expected):
    assert trigram_query(pattern) == expected


def test_spans_match_full_scan(spark):
    rows = [
        *enumerate(TEXTS_WITH_SECRETS + generate_random_texts(), -3),
        *make_edge_case_rows(),
        (None, TEXTS_WITH_SECRETS[0]),
        *[(0, TEXTS_WITH_SECRETS[1])] * 2,
    ]
    expected = [
        (doc_id, rule.kind, *match.span())
        for doc_id, text in {row[:2] for row in rows}
        for rule in DEFAULT_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    assert {row[1] for row in expected} == {rule.kind for rule in DEFAULT_RULES}
    assert collect_sorted_rows(find_secrets(documents(spark, rows))) == sort_rows(
        expected
    )


def test_prebuilt_index_finds_candidates_for_new_rules(spark):
    docs = documents(
        spark,
        [(0, "PIN-1234"), (1, "a pin, in-house"), (2, "spinning"), (64, "nothing")],
    )
    index = build_trigram_index(docs)
    rule = Rule("pin", "PIN-[0-9]{4}")
    assert collect_sorted_rows(
        find_candidates(index, [trigram_query(rule.pattern)])
    ) == [(0, [0b011])]
    assert collect_sorted_rows(find_secrets(docs, [rule], index)) == [(0, "pin", 0, 8)]
    assert find_secrets(docs, [rule], index.limit(0)).isEmpty()
    assert collect_sorted_rows(
        find_secrets(docs, [Rule("number", "[0-9]+")], index.limit(0))
    ) == [(0, "number", 4, 8)]


def test_report_matches_reference_rules(spark, sample_data, tmp_path):
    rows = [
        *read_corpus_rows(sample_data)[:300],
        *enumerate([None, "", *TEXTS_WITH_SECRETS, *generate_random_texts()], 5000),
    ]
    report = queries.secret_report(spark, write_corpus(tmp_path, rows)).toArrow()
    assert collect_sorted_rows(report.drop("spans")) == [
        build_expected_report_row(*row[:2]) for row in rows
    ]
    assert (
        dict(collect_sorted_rows(report, "doc_id", "spans"))[5002]
        == "assign:3:44,hex:12:44,access:50:70,hex:116:140"
    )


def test_rows_with_null_or_duplicate_ids_report_only_their_own_secrets(spark, tmp_path):
    rows = [
        (doc_id, text)
        for doc_id in (None, 7)
        for text in (
            None,
            "clean",
            TEXTS_WITH_SECRETS[0],
            TEXTS_WITH_SECRETS[1],
            TEXTS_WITH_SECRETS[1],
        )
    ]
    report = queries.secret_report(spark, write_corpus(tmp_path, rows))
    assert collect_sorted_rows(report.drop("spans")) == sort_rows(
        build_expected_report_row(*row) for row in rows
    )
