from collections import Counter

import pytest

import corpus_pipeline
from paylake.llm import documents
from paylake.sources import scratch
from tests.compare import collect_tuples
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    token_ids,
    unpacked,
    words,
)
from tests.test_scaling import get_final_plan

STAGES = dict(corpus_pipeline.STAGES)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_pipeline_drops_junk_and_duplicates_and_packs_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(200 + 20 * seed, seed) for seed in range(40)]
    # Synthetic junk, duplicates that differ only in whitespace, and near-duplicates.
    junk_texts = [
        " ".join(f"{word}###" for word in words(generate_text(99, seed)))
        for seed in range(50, 55)
    ]
    duplicates = [text.replace(", ", ",", 1) for text in clean_texts[:5]]
    near_duplicates = [replace_random_words(text, 2, 1) for text in clean_texts[5:10]]
    docs_df = create_documents_df(
        spark,
        [*clean_texts, *junk_texts, None, "too short", *duplicates, *near_duplicates],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert sorted(doc_counts) == list(range(len(clean_texts))) and set(
        doc_counts.values()
    ) == {1, 2}
    expected_ids = [token_ids(text, 1) for text in clean_texts]
    assert sum(piece.length for piece in pieces) == sum(
        len(expected_ids[doc_id]) * doc_counts[doc_id] for doc_id in doc_counts
    )
    for piece in pieces:
        assert (
            unpacked(piece.ids)
            == expected_ids[piece.doc_id][piece.start :][: piece.length]
        )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [6, 7, 7, 8, 8, None, LOWEST, HIGHEST]),
        ("exact_dedup", [3, 4, 5, 6, 7, 8, 8, None, LOWEST, HIGHEST]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, 7, 8, 8, None, None, LOWEST, HIGHEST]),
    ],
)
def test_filter_stages_do_not_modify_edge_case_rows(spark, name, kept):
    docs_df = create_documents_df(spark, edge_case_rows(), clashing=True)
    result_df = STAGES[name](spark, docs_df, "")
    rows = collect_tuples(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in rows) == Counter(kept)
    assert Counter(rows) <= Counter(collect_tuples(docs_df))


def test_source_mix_returns_edge_case_rows_unchanged_and_at_most_twice(spark):
    docs_df = create_documents_df(spark, edge_case_rows(), clashing=True)
    result_df = STAGES["source_mix"](spark, docs_df, "")
    row_counts = Counter(collect_tuples(result_df))
    assert result_df.dtypes == docs_df.dtypes
    assert row_counts <= Counter(
        row for row in collect_tuples(docs_df) * 2 if words(row[1])
    )
    assert sum(count for row, count in row_counts.items() if row[0] == 7) == 4


def test_fetch_by_key_shuffles_text_once(spark, small_dir, as_on_a_cluster):
    docs_df = documents.read_table(spark, small_dir)
    keys_df = scratch.spill(documents.select_with_key(docs_df).drop("text"))
    assert (
        get_final_plan(documents.fetch_by_key(docs_df, keys_df)).count("Exchange") == 2
    )


def test_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
