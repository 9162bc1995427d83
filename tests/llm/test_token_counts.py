"""Tests that incremental token counts match a full re-encoding of the edited text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from almanark.llm.token_counts import apply_edits, build_token_trees
from almanark.llm.token_tree import LEAF_CHARS, TokenTree
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

EDITS_SCHEMA = "doc_id long, step int, start long, n_deleted int, inserted string"

_TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'",
    "s",
    "'ll",
    "the",
    "é",
    "42",
    "½",
    ",",
    ".",
    "漢",
    "。",
    "😀",
]
_TEXTS = st.lists(
    st.sampled_from([*_TEXT_FRAGMENTS, "<|endoftext|>", "x" * 60, " " * 40]),
    max_size=60,
).map("".join)


@settings(max_examples=200, deadline=None)
@given(
    _TEXTS,
    st.lists(
        st.tuples(st.integers(0, 3000), st.sampled_from([0, 1, 2, 200, 5000]), _TEXTS),
        max_size=6,
    ),
)
def test_token_count_is_exact_after_arbitrary_edits(tokenizer, true_ids, text, edits):
    text *= 7
    tree = TokenTree.of(text, tokenizer.encode)
    assert tree.n_tokens == len(true_ids(text))
    for offset, n_deleted, inserted in edits:
        start = offset % (len(text) + 1)
        end = min(start + n_deleted, len(text))
        text = text[:start] + inserted + text[end:]
        tree.replace(start, end, inserted, tokenizer.encode)
        assert (tree.text, tree.chars[1], tree.n_tokens) == (
            text,
            len(text),
            len(true_ids(text)),
        )


def test_edit_at_any_offset_reencodes_enough_context(tokenizer, true_ids):
    text = "we'll  go on,\nand the other's 12 " * 9
    for start in range(len(text)):
        for end, inserted in ((start + 1, ""), (start, " "), (start, "e")):
            tree = TokenTree.of(text, tokenizer.encode)
            tree.replace(start, end, inserted, tokenizer.encode)
            assert tree.n_tokens == len(true_ids(tree.text))


def test_small_edit_to_long_text_reencodes_few_leaves(tokenizer):
    tree = TokenTree.of(generate_text(20_000, 1), tokenizer.encode)
    encoded_texts = []

    def encode_spy(text):
        encoded_texts.append(text)
        return tokenizer.encode(text)

    assert (
        tree.replace(50_000, 50_005, "changed", encode_spy)
        == len("".join(encoded_texts))
        < 3 * LEAF_CHARS
    )


def test_apply_edits_updates_materialized_trees(spark, tokenizer, true_ids):
    first_batch = [
        (9001, 1, 99, 99, "from nothing"),
        (9004, 2, 0, 1, "D"),
        (9004, 1, -5, None, "A g"),
        *[(9007, None, None, 3, None)] * 2,
        (None, 1, 0, 0, "ignored"),
        (5, 1, 0, 0, "ignored"),
    ]
    second_batch = [(9006, step, 1000 * step, 0, "!") for step in range(100)]

    def build_expected_row(doc_id, text):
        text = {9001: "from nothing", 9004: "D gOne", 9007: (text or "")[6:]}.get(
            doc_id, text or ""
        )
        for step in range(100 * (doc_id == 9006)):
            text = f"{text[: 1000 * step]}!{text[1000 * step :]}"
        return doc_id, text, len(true_ids(text))

    trees_df = materialize(
        build_token_trees(documents(spark, make_edge_case_rows()), tokenizer)
    )
    assert collect_sorted_rows(trees_df, "doc_id", "n_tokens") == sort_rows(
        (row[0], len(true_ids(row[1]))) for row in make_edge_case_rows()
    )
    for edits in (first_batch, second_batch):
        trees_df = materialize(
            apply_edits(
                trees_df, create_literal_df(spark, edits, EDITS_SCHEMA), tokenizer
            )
        )
    assert collect_sorted_rows(trees_df, "doc_id", "text", "n_tokens") == sort_rows(
        build_expected_row(*row[:2]) for row in make_edge_case_rows()
    )
    updated_df = trees_df.filter("encoded_chars > 0 OR n_tokens != n_tokens_before")
    assert collect_sorted_rows(updated_df, "doc_id", "n_edits") == [(9006, 100)]


def test_empty_table_has_no_trees(spark, tokenizer):
    trees_df = build_token_trees(documents(spark, []), tokenizer)
    assert apply_edits(
        trees_df, create_literal_df(spark, [(1, 1, 0, 0, "x")], EDITS_SCHEMA), tokenizer
    ).isEmpty()
