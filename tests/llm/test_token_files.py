import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from paylake.llm import queries, simple8b, tokenizing
from paylake.llm.__main__ import main
from paylake.llm.token_files import read_token_files, write_token_files
from paylake.llm.tokenizing import Encoding
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
    token_ids,
    unpacked,
)

FRAGMENTS = [
    *"ab'sS1.,!?<| \n\t\r\x0b\x1c\x00é×中\U0001f600",
    *"\x85\xa0 ᠎   　",
    *["  ", "\n\n", "'ll", "<|endoftext|>"],
]
fixed_bit_width_runs = st.integers(0, 64).flatmap(
    lambda bit_width: st.tuples(
        st.lists(st.integers(0, 2**bit_width - 1), max_size=9), st.integers(1, 150)
    )
)


def encode_texts(encoding, texts):
    ids, offsets = encoding.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(
    st.lists(fixed_bit_width_runs, max_size=6),
    st.integers(0, 3000),
    st.integers(0, 3000),
)
@settings(deadline=None)
def test_simple8b_round_trips_arbitrary_values_and_ranges(runs, start, length):
    values = np.array(
        [value for run, repeats in runs for value in run * repeats], np.uint64
    )
    stream = simple8b.encode(values)
    assert simple8b.decode(stream).tolist() == values.tolist()
    decoded_slice = simple8b.decode(stream, start, start + length)
    assert decoded_slice.tolist() == values[start : start + length].tolist()
    assert (
        list(map(len, simple8b.split_streams(np.tile(stream, 2)))) == [len(stream)] * 2
    )


@pytest.mark.parametrize(
    "value, words",
    [(0, 8), (1, 16), (2**15 - 1, 240), (2**15, 320), (2**59, 960), (2**60, 1920)],
)
def test_simple8b_packs_max_values_per_word(value, words):
    header_words = 3
    assert (
        len(simple8b.encode(np.full(simple8b.BLOCK_SIZE, value, np.uint64)))
        == header_words + words
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=500)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert encode_texts(Encoding(end_id=7), texts) == [
        token_ids(text, 7) for text in texts
    ]


def test_token_ids_are_correct_after_piece_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_PIECES", 50)
    for text in (generate_text(300, seed) for seed in range(4)):
        assert encode_texts(Encoding(end_id=0), [text]) == [token_ids(text, 0)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "Some  Words, here.", generate_text(50, 1)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Encoding(3, path), texts) == [
        [*encoded.ids, 3] for encoded in expected
    ]


def test_query_matches_tokenizer(spark, medium_dir, as_on_a_cluster):
    rows = sorted(read_document_rows(spark, medium_dir))
    token_arrays = [np.array(token_ids(text, 0), "<u4") for _, text, _ in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_arrays)
    ]
    assert collect_sorted_tuples(queries.token_output(spark, medium_dir)) == expected


def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_token_files(
        create_documents_df(spark, edge_case_rows(), clashing=True),
        str(output_dir),
        Encoding(end_id=0),
    )
    actual = collect_sorted_tuples(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    offsets, doc_ids, ids = zip(
        *[(start, doc_id, unpacked(ids)) for start, doc_id, ids in actual]
    )
    expected = [(doc_id, token_ids(text, 0)) for doc_id, text, _ in edge_case_rows()]
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(offsets) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert sum(
        token_file.stat().st_size for token_file in output_dir.glob("*.s8b")
    ) < 2.5 * sum(map(len, ids))


def test_ignores_orphan_files_and_raises_on_overwrite_or_corruption(spark, tmp_path):
    docs_df = create_documents_df(spark, ["some text"])
    output_dir = str(tmp_path)
    write_token_files(docs_df, output_dir, Encoding(end_id=0))
    (token_file,) = tmp_path.glob("*.s8b")
    (tmp_path / "tokens-00000000-lost.s8b").write_bytes(token_file.read_bytes()[:20])
    assert read_token_files(spark, output_dir).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, Encoding(end_id=0))
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).collect()


def test_cli_writes_token_files(spark, small_dir, tmp_path):
    main(["token_output", small_dir, "--target", str(tmp_path), "--show", "1"])
    assert read_token_files(spark, str(tmp_path)).count() == len(
        read_document_rows(spark, small_dir)
    )


def test_empty_input(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), Encoding(end_id=0))
    assert read_token_files(spark, str(tmp_path)).collect() == []
