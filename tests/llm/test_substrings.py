import random
from itertools import compress, pairwise

from hypothesis import given
from hypothesis import strategies as st

from paylake.llm import queries
from paylake.llm.documents import WHITESPACE
from paylake.llm.substrings import find_chunk_boundaries, remove_repeated_passages
from tests.compare import collect_by_key, collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
)


def chunks(text):
    return [text[start:end] for start, end in pairwise(find_chunk_boundaries(text, 24))]


def common_substring_length(text, offset, source, source_offset, step):
    """Count matching characters from the two offsets, up to the last shared space."""

    def char_at(value, index):
        return (
            value[index]
            if 0 <= index < len(value) and value[index] not in WHITESPACE
            else " "
        )

    match_length = word_aligned_length = 0
    while (
        -1 <= offset <= len(text)
        and -1 <= source_offset <= len(source)
        and match_length < 384
    ):
        if char_at(text, offset) != char_at(source, source_offset):
            break
        match_length += 1
        word_aligned_length = (
            match_length if char_at(text, offset) == " " else word_aligned_length
        )
        offset = offset + step
        source_offset = source_offset + step
    return (
        match_length
        if match_length - word_aligned_length > 16
        else max(word_aligned_length - (step < 0), 0)
    )


def brute_force_substring_dedup(rows, min_chars=80):
    """Return deduplicated text by doc_id, scanning chunks in order against one lookup table."""
    first_seen, deduped_texts = {}, {}
    for doc_id, text, *_ in sorted(rows):
        keep_mask = [True] * len(text)
        duplicate_run = []
        end = 0
        for chunk in [*chunks(text), None]:
            if chunk in first_seen:
                duplicate_run.append(chunk)
            else:
                start = end - len("".join(duplicate_run))
                if duplicate_run:
                    (head_source, head_offset), (tail_source, tail_offset) = (
                        first_seen[duplicate_run[0]],
                        first_seen[duplicate_run[-1]],
                    )
                    span_start = start - common_substring_length(
                        text, start - 1, head_source, head_offset - 1, -1
                    )
                    span_end = end + common_substring_length(
                        text, end, tail_source, tail_offset + len(duplicate_run[-1]), 1
                    )
                    if len(keep_mask[span_start:span_end]) >= min_chars:
                        keep_mask[span_start:span_end] = [False] * len(
                            keep_mask[span_start:span_end]
                        )
                duplicate_run = []
                if chunk:
                    first_seen[chunk] = text, end
            end += len(chunk or "")
        deduped_texts[doc_id] = "".join(compress(text, keep_mask))
    return deduped_texts


@given(st.text(alphabet="ab é\n\U0001f600", max_size=400))
def test_chunks_are_non_empty_and_reconstruct_text(text):
    assert "".join(chunks(text)) == text
    assert all(chunks(text))


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2000, "base")
    edited_text = f"a new opening {text[:5000]} and an aside {text[5000:]}"
    assert (
        len(set(chunks(text)) - set(chunks(edited_text))) <= 6 < len(chunks(text)) / 20
    )


def test_query_matches_brute_force(spark, medium_dir):
    result_df = queries.repeated_passages(spark, medium_dir)
    assert collect_by_key(result_df, "doc_id", "text") == brute_force_substring_dedup(
        read_document_rows(spark, medium_dir)
    )


def test_removes_repeated_fifty_word_passages_and_preserves_other_text(
    spark, as_on_a_cluster
):
    passages = [generate_text(51, f"passage {i}") for i in range(200)]
    passages.append(
        "".join(
            chr(0x4E00 + random.Random(seed).randrange(3000)) for seed in range(400)
        )
    )
    texts = [
        f"{generate_text(20 + i % 50, i)} {passage} {generate_text(40, 1000 + i)}"
        for i, passage in enumerate(passages * 2 + passages[:1] * 200)
    ]
    unique_texts = [generate_text(400, f"clean {i}") for i in range(100)]
    columns = ("text", "removed_spans", "n_removed_chars", "n_repeated_chars")
    results_by_id = collect_by_key(
        remove_repeated_passages(create_documents_df(spark, texts + unique_texts)),
        "doc_id",
        *columns,
    )
    for doc_id, original in enumerate(texts + unique_texts):
        text, spans, n_removed, n_repeated = results_by_id[doc_id]
        assert len(text) == len(original) - n_removed
        assert (n_repeated > 0) == (doc_id < len(texts))
        assert (n_removed > 0) == (len(passages) <= doc_id < len(texts))
        for span in spans:
            # Skip the first and last word: words adjacent to two copies can match by chance.
            inner_words = original[span["start"] : span["end"]].strip().split(" ")[1:-1]
            assert any(" ".join(inner_words) in passage for passage in passages)


def test_removes_entire_duplicate_passage(spark, as_on_a_cluster):
    passages = [generate_text(60, f"whole {i}") for i in range(40)]
    expected_by_template = {
        "{}": "",
        "own {}": "own ",
        "{} own": "own",
        "é\n{}\n\U0001f600": "é\n\U0001f600",
    }
    originals = [f"unknown {passage} owner" for passage in passages]
    duplicates = [
        template.format(passage)
        for template in expected_by_template
        for passage in passages
    ]
    actual = collect_by_key(
        remove_repeated_passages(create_documents_df(spark, originals + duplicates)),
        "doc_id",
        "text",
    )
    expected_remainders = [
        remainder for remainder in expected_by_template.values() for _ in passages
    ]
    assert actual == dict(enumerate(originals + expected_remainders))


def test_min_length_applies_to_extended_span_of_short_words(spark, as_on_a_cluster):
    def generate_pairs_with_shared_chunk(n_words, n_samples):
        for i in range(n_samples):
            seed = f"{n_words} numbers {i}"
            rng = random.Random(seed)
            numbers = [rng.randrange(10 ** rng.randint(1, 3)) for _ in range(n_words)]
            shared_text = " ".join(map(str, numbers))
            original = f"{generate_text(20, f'a {seed}')} one {shared_text} two {generate_text(20, f'b {seed}')}"
            duplicate = f"{generate_text(20, f'c {seed}')} three {shared_text} four {generate_text(20, f'd {seed}')}"
            if any(
                chunk in shared_text
                for chunk in set(chunks(original)) & set(chunks(duplicate))
            ):
                yield shared_text, original, duplicate

    long_matches = list(generate_pairs_with_shared_chunk(51, 60))
    short_matches = list(generate_pairs_with_shared_chunk(19, 400))
    assert len(long_matches) > 30 and short_matches
    expected = []
    for shared_text, original, duplicate in long_matches:
        expected += [(original, True), (duplicate.replace(f"{shared_text} ", ""), True)]
    expected += [(text, False) for _, *pair in short_matches for text in pair]
    texts = [text for _, *pair in long_matches + short_matches for text in pair]
    result_df = remove_repeated_passages(create_documents_df(spark, texts))
    result_df = result_df.selectExpr(
        "doc_id", "text", "n_repeated_chars > 0 AS repeats"
    )
    assert collect_by_key(result_df, "doc_id", "text", "repeats") == dict(
        enumerate(expected)
    )


def test_deduplicates_passage_within_one_document(spark):
    passage = generate_text(200, "twice")
    ((text,),) = collect_tuples(
        remove_repeated_passages(create_documents_df(spark, [f"{passage} {passage}"])),
        "text",
    )
    assert text.startswith(passage) and len(text) < 1.2 * len(passage)


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, edge_case_rows(), clashing=True)
    )
    expected = [(doc_id, text, 0) for doc_id, text, _ in edge_case_rows()]
    assert sorted(
        collect_tuples(result_df, "doc_id", "text", "n_repeated_chars"), key=str
    ) == sorted(expected, key=str)


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
