import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paylake.llm import queries
from paylake.llm.components import find_connected_components
from paylake.llm.minhash import MINIMA_PER_BAND, MinHash
from paylake.llm.near_duplicates import near_duplicates
from tests.compare import collect_by_key, collect_tuples
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows, width):
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingles = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        shingle_sets.append(shingles if tokens else set())
    components = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            components[i] != components[j]
            and left
            and 0.8 <= len(right) / len(left) <= 1.25
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                components = [
                    components[i] if component == components[j] else component
                    for component in components
                ]
    min_doc_ids = {}
    for row, component in sorted(
        zip(rows, components), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        min_doc_ids.setdefault(component, row[0])
    return Counter(
        (
            row[0],
            len(doc_shingles),
            min_doc_ids[component],
            row[0] == min_doc_ids[component],
        )
        for row, doc_shingles, component in zip(rows, shingle_sets, components)
    )


def generate_adversarial_texts():
    """Generate edit chains, near-threshold variants, boilerplate-heavy texts and exact duplicates."""
    chain = [generate_text(200, "chain")]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 9, step))
    near_threshold = [
        replace_random_words(generate_text(200, "cloud"), 4 + seed % 7, 100 + seed)
        for seed in range(90)
    ]
    boilerplate = [
        f"{generate_text(120, 'passage')} {generate_text(5 + seed, seed)}"
        for seed in range(70)
    ]
    texts = chain + near_threshold + boilerplate + [generate_text(150, "copied")] * 100
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, medium_dir):
    actual = Counter(collect_tuples(queries.near_duplicates(spark, medium_dir)))
    assert actual == brute_force_near_duplicates(
        read_document_rows(spark, medium_dir), width=2
    )


@pytest.mark.parametrize("tile_size", [2048, 4])
def test_finds_all_near_duplicates_in_skewed_buckets(spark, tile_size):
    rows = generate_adversarial_texts()
    result_df = near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=2), tile_size
    )
    assert Counter(collect_tuples(result_df, *COLUMNS)) == brute_force_near_duplicates(
        rows, width=2
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = ["a b c d e", "A B C D E f", "p q r s", "p q r s t", "É", "é", "Z", " z\n"]
    result_df = near_duplicates(
        create_documents_df(spark, texts), MinHash(shingle_words=2)
    )
    expected = [0, 0, 2, 3, 4, 5, 6, 6]
    assert collect_by_key(result_df, "doc_id", "component_id") == dict(
        enumerate(expected)
    )


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, replace_random_words(generate_text(40_000, "long"), 300, 1)),
        (21, generate_text(90, "unnamed")),
    ]
    result_df = near_duplicates(create_documents_df(spark, rows, clashing=True))
    assert Counter(collect_tuples(result_df, *COLUMNS)) == brute_force_near_duplicates(
        rows, width=5
    )


def test_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_and_band_collision_rates_match_theory():
    minhash = MinHash(shingle_words=1)
    hash_match_rates = []
    band_match_rates = []
    for seed in range(300):
        tokens = [f"w{seed}n{i}".encode() for i in range(100)]
        left, right = (
            minhash.signature(minhash.shingle_hashes(b" ".join(subset)))
            for subset in (tokens[:90], tokens[10:])
        )
        equal_bytes = (left.view(np.uint8) == right.view(np.uint8)).reshape(-1, 8)
        hash_match_rates.append(equal_bytes[:, :MINIMA_PER_BAND].mean())
        band_match_rates.append((left == right).mean())
    assert np.mean(hash_match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(hash_match_rates) < 0.03
    assert np.mean(band_match_rates) == pytest.approx(0.8**MINIMA_PER_BAND, abs=0.02)


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 260)],
        (900, 900),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )
    assert collect_by_key(components_df, "node", "component") == expected
