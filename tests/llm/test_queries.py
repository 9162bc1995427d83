"""Test the built-in corpus queries against their reference SQL and check their schemas on an empty corpus."""

import duckdb
import pytest

from almanark.llm import queries, queries_sql
from tests.comparing import assert_table_equal
from tests.llm.corpus import write_corpus

EXPECTED_COLUMNS = {
    queries.secret_report: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.exact_copy_report: "doc_id keep_id group_size kept:boolean text_sha256:string",
    queries.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.source_mix: "doc_id size source_size target:double taken source:string copies",
    queries.repeated_passage_report: "doc_id n_words n_removed kept_sha256:string",
    queries.packing_layout: "doc_id piece:int start length ids_crc32 sequence_id offset",
    queries.shard_layout: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    queries.near_copy_report: "doc_id fingerprint:string component_id",
}


@pytest.mark.parametrize(
    "query", [queries.exact_copy_report, queries.repeated_passage_report]
)
def test_query_matches_reference_sql(spark, sample_data, query):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'")
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_table_equal(query(spark, sample_data), expected)


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_corpus_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, []))
    assert [
        f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in result.dtypes
    ] == EXPECTED_COLUMNS[query].split()
    assert result.collect() == []
