import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paylake.llm import cutting_stock, queries
from paylake.llm.packing import pack_documents, assemble_sequences
from paylake.llm.tokenizing import Encoding
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    read_document_rows,
    token_ids,
    unpacked,
)


def validate_packing_and_get_padding(pieces, rows, sequence_length):
    """Assert that each token is packed exactly once with no gaps, and return the padding ratio."""
    expected_tokens = Counter()
    packed_tokens = Counter()
    spans_by_sequence = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = token_ids(text, 1)
        expected_tokens.update((doc_id, len(ids), *item) for item in enumerate(ids))
    for piece in pieces:
        ids = unpacked(piece.ids)
        assert len(ids) == piece.length > 0
        indexed_ids = enumerate(ids, piece.start)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *item) for item in indexed_ids
        )
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert packed_tokens == expected_tokens
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= sequence_length
    return 1 - expected_tokens.total() / (len(spans_by_sequence) * sequence_length)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), max_size=12))
@settings(deadline=None)
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    packed_counts = Counter()
    for pieces, repeats in cutting_stock.solve(demand, 40):
        assert repeats > 0 and sum(size * count for size, count in pieces.items()) <= 40
        packed_counts.update({size: count * repeats for size, count in pieces.items()})
    assert packed_counts == demand


def test_column_generation_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for this demand.
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(pattern.repeats for pattern in cutting_stock.solve(demand, 100)) <= 9001


def test_query_minimizes_padding_and_splits_only_long_documents(
    spark, medium_dir, as_on_a_cluster
):
    rows = read_document_rows(spark, medium_dir)
    pieces = queries.build_training_pieces(create_documents_df(spark, rows)).collect()
    assert validate_packing_and_get_padding(pieces, rows, 2048) < 0.01
    assert all(piece.start % 2048 == 0 for piece in pieces)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    query_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted_tuples(query_df) == sorted(
        tuple(piece)[:-1] for piece in pieces
    )


def test_splits_documents_that_cannot_share_a_sequence(spark):
    rows = list(enumerate([" word" * 35] * 300))
    pieces = pack_documents(
        create_documents_df(spark, rows), Encoding(end_id=1), sequence_length=64
    ).collect()
    assert validate_packing_and_get_padding(pieces, rows, 64) < 0.03


def test_packs_edge_case_rows_into_padded_sequences(spark):
    packed_df = pack_documents(
        create_documents_df(spark, edge_case_rows(), clashing=True),
        Encoding(end_id=1),
        sequence_length=500,
    )
    pieces = packed_df.collect()
    assert validate_packing_and_get_padding(pieces, edge_case_rows(), 500) < 0.03
    expected = defaultdict(lambda: np.full(500, 9))
    for piece in pieces:
        expected[piece.sequence_id][piece.offset :][: piece.length] = unpacked(
            piece.ids
        )
    actual = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df, 500, 9).collect()
    }
    assert actual == {
        sequence_id: ids.tolist() for sequence_id, ids in expected.items()
    }


def test_empty_input(spark):
    assert (
        pack_documents(create_documents_df(spark, []), Encoding(end_id=1)).collect()
        == []
    )
