"""Tests for the canonical JSON serialization used to fingerprint records."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from almanark.functions.fingerprint import canonical_texts

_SCALARS = st.none() | st.booleans() | st.integers() | st.text()
_RECORDS = st.dictionaries(
    st.text(),
    st.recursive(
        _SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=8,
    ),
)


def canonicalize_record(record_text):
    return canonical_texts(f"[{{}}, [{record_text}]]")[0]


@given(_RECORDS, st.booleans(), st.sampled_from([None, 0, 3]))
def test_normalizes_key_order_whitespace_and_escapes(record, ascii_only, indent):
    input_json = json.dumps(
        dict(reversed(record.items())), ensure_ascii=ascii_only, indent=indent
    )
    assert canonicalize_record(input_json) == json.dumps(record, sort_keys=True)


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_doubles_have_one_canonical_form_that_round_trips(number):
    text = canonicalize_record(f"{number:.25E}")
    assert float(text) == number and text == canonicalize_record(repr(number))
    assert ("e" in text) == (number != 0 and not 1e-4 <= abs(number) < 1e16)


@pytest.mark.parametrize(
    ("sent", "expected"),
    [
        ("1200", "1200"),
        ("1200.0", "1200.0"),
        ("1.2e3", "1200.0"),
        ("2.50E-3", "0.0025"),
        ("0.00001", "1e-05"),
        ("15000000000000000.0", "1.5e+16"),
        ("12345678901234567890123", "12345678901234567890123"),
        ("1e999999999", "Infinity"),
        ('"1.0, 1e-7"', '"1.0, 1e-7"'),
        (
            '{"b":[1e-5,true],"a":{"é":"\\/\\u000A"}}',
            '{"a": {"\\u00e9": "/\\n"}, "b": [1e-05, true]}',
        ),
    ],
)
def test_values_serialize_to_canonical_form(sent, expected):
    assert canonicalize_record(sent) == expected
