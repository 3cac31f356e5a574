from collections import Counter

import pytest

from paylake.llm import queries
from paylake.llm.mixing import mix_sources, named_weights
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    read_document_rows,
    words,
)


def expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_valid_usage(usage, rows):
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(words(text)), source) for doc_id, text, source in rows
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in usage:
        assert row.taken in (0, row.size, 2 * row.size)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = expected_targets(source_sizes)
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert sampled_sizes[row.source] >= row.target - max_doc_sizes[row.source]
        assert sampled_sizes[row.source] <= 1.05 * row.target
    assert sampled_sizes.total() <= 1.5 * source_sizes.total()


def test_source_mix_meets_targets_regardless_of_row_order(
    spark, medium_dir, as_on_a_cluster
):
    rows = read_document_rows(spark, medium_dir)
    usage = queries.source_mix(spark, medium_dir).collect()
    assert_valid_usage(usage, rows)
    reversed_usage_df = queries.build_training_mix(
        create_documents_df(spark, rows[::-1])
    ).usage()
    assert collect_sorted_tuples(reversed_usage_df, "doc_id", "taken") == sorted(
        (r.doc_id, r.taken) for r in usage
    )


def test_every_schedule_prefix_matches_source_weights(spark):
    sources = ["big"] * 600 + ["small"] * 300 + ["unlisted"] * 100
    docs_df = create_documents_df(
        spark, [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]
    )
    mix = mix_sources(
        docs_df, named_weights({"big": 1, "small": 3}), budget_share=0.6, max_epochs=2
    )
    schedule = collect_sorted_tuples(
        mix.schedule, "position", "source", "epoch", "doc_id"
    )
    assert [entry[0] for entry in schedule] == list(range(0, 6000, 10))
    source_counts = Counter()
    for _, source, epoch, _ in schedule:
        assert epoch == (source == "small" and source_counts[source] >= 300)
        source_counts[source] += 1
        assert abs(source_counts["small"] - 3 * source_counts["big"]) <= 3
    assert source_counts == {"big": 150, "small": 450}
    assert [entry[3] for entry in schedule[:20]] != sorted(
        entry[3] for entry in schedule[:20]
    )
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(mix.apply(docs_df), "doc_id")
    )
    assert doc_counts == Counter(entry[3] for entry in schedule)


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (30, " ", "wordless")]
    assert_valid_usage(
        queries.build_training_mix(create_documents_df(spark, rows, clashing=True))
        .usage()
        .collect(),
        rows,
    )


def test_empty_input(spark):
    assert (
        queries.build_training_mix(create_documents_df(spark, [])).usage().collect()
        == []
    )
