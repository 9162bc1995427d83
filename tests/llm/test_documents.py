"""Test that broadcast, prefiltered and plain shuffle joins apply per-document copy counts identically."""

import pytest
from pyspark.sql.functions import count, pmod, zeroifnull

from almanark.llm import documents as shared
from almanark.llm.documents import row_key, split_by_candidate_keys, replicate_documents
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows


@pytest.mark.parametrize(("broadcast", "screened"), [(1000, 1000), (0, 1000), (0, 0)])
def test_replication_is_independent_of_join_strategy(
    spark, monkeypatch, broadcast, screened
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_ENTRIES", broadcast)
    monkeypatch.setattr(shared, "MAX_SCREENED_KEYS", screened)
    rows = [
        *((n, f"text {n}") for n in range(30)),
        *[(5, "text 5")] * 20,
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    key_counts = docs.groupBy(row_key().alias("key")).agg(count("*").alias("n_rows"))
    actual = replicate_documents(
        docs,
        row_key(),
        key_counts.withColumn("copies", pmod(zeroifnull("key.doc_id"), 3)),
    )
    expected = [
        (doc_id, text)
        for doc_id, text in {row[:2] for row in rows}
        for _ in range((doc_id or 0) % 3)
    ]
    assert actual.columns == docs.columns and collect_sorted_rows(
        actual, "doc_id", "text"
    ) == sort_rows(expected)


def test_prefilter_skips_shuffle_for_most_unmatched_rows(spark, capsys):
    candidates, unmatched = split_by_candidate_keys(
        spark.range(20_000), spark.range(1000), ["id"]
    )
    candidate_ids = [row_id for (row_id,) in collect_sorted_rows(candidates)]
    assert (
        candidate_ids[:1000] == list(range(1000))
        and len(candidate_ids) < 1000 + 0.01 * 19_000
    )
    assert unmatched.count() == 20_000 - len(candidate_ids)
    unmatched.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
