"""Cross-check the deduplication queries against their reference SQL in DuckDB."""

import duckdb
import pytest

from paylake.crosscheck import build_crosscheck_sql
from paylake.llm import queries
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
)


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, tmp_path_factory):
    """Write the small corpus plus synthetic edge cases and variants above and below the similarity threshold."""
    base_text = generate_text(100, "base")
    texts = [
        text for _, text, _ in read_document_rows(spark, small_dir) + edge_case_rows()
    ]
    texts += [
        "ONE",
        "o ne",
        "É x",
        "é x",
        base_text.upper(),
        *(replace_random_words(base_text, n, n) for n in range(12)),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, texts).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.near_duplicates])
def test_result_matches_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        parquet_glob = f"{data_dir}/documents.parquet/part-*.parquet"
        connection.execute(f"CREATE VIEW documents AS FROM '{parquet_glob}'")
        expected = connection.sql(build_crosscheck_sql(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )
