from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paylake.llm import queries
from paylake.llm.label_model import LabelModel
from paylake.llm.quality import score_quality
from tests.compare import collect_by_key, collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
    words,
)

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_query_matches_brute_force_and_labels(spark, medium_dir):
    scored_df = queries.quality_rules(spark, medium_dir)
    expected = Counter(
        brute_force_quality_metrics(*row)
        for row in read_document_rows(spark, medium_dir)
    )
    assert Counter(collect_tuples(scored_df, *COLUMNS)) == expected

    # Scoring does not use the labels, so they all serve as held-out data.
    labels = collect_by_key(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "quality"
    )
    predictions = collect_by_key(scored_df.where("NOT base_failed"), "doc_id", "kept")
    for label in (0, 1):
        class_predictions = [
            predictions[doc_id]
            for doc_id, quality in labels.items()
            if quality == label and doc_id in predictions
        ]
        assert np.mean(class_predictions) == pytest.approx(label, abs=0.03)


def test_edge_case_rows_and_base_rule_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(40)]
    texts = [
        "a a a a a",
        "a a a a a a",
        "x\n\n \nx\nx \nx\r\n#*$%&|<>",
        " ".join(distinct_words[:9]),
        " ".join(distinct_words[:10]),
        " ".join(["p q r s t", *distinct_words, "p q r\ns\tt"]),
        " ".join(["p q r s t", *distinct_words[1:], "p q r s t"]),
        "again " * 30_000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    scored_df = score_quality(create_documents_df(spark, rows, clashing=True))
    assert Counter(collect_tuples(scored_df, *COLUMNS)) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert (
        scored_df.where("base_failed AND kept OR quality NOT BETWEEN 0 AND 1").count()
        == 0
    )


def test_drops_junk_but_keeps_documents_flagged_by_one_noisy_rule(spark):
    clean_texts = [generate_text(150, seed) for seed in range(150)]
    # Synthetic data: good texts with a repeated line, and junk with symbols after every word.
    repeated_line_texts = [
        "\nchorus\n".join(generate_text(12, f"{seed} {i}") for i in range(12))
        for seed in range(40)
    ]
    junk_texts = [
        " ".join(f"{word.upper()}$$$" for word in words(generate_text(80, seed)))
        for seed in range(200, 230)
    ]
    scored_df = score_quality(
        create_documents_df(spark, clean_texts + repeated_line_texts + junk_texts)
    )
    assert scored_df.where("votes.repeated_lines = -1").count() >= 30
    assert collect_by_key(scored_df, "doc_id", "kept") == {
        doc_id: doc_id < 190 for doc_id in range(220)
    }


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df = score_quality(
        create_documents_df(
            spark, [generate_text(12 + 5 * seed, seed) for seed in range(60)]
        )
    )
    assert scored_df.where("NOT kept").count() == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    is_good = rng.random(20_000) < 0.7
    accuracies = {"a": (0.95, 0.9), "b": (0.9, 0.5), "c": (0.7, 0.8), "d": (0.99, 0.3)}
    votes = {}
    for name, (accuracy_on_good, accuracy_on_bad) in accuracies.items():
        is_correct = rng.random(len(is_good)) < np.where(
            is_good, accuracy_on_good, accuracy_on_bad
        )
        votes[name] = np.where(is_correct == is_good, 1, -1) * (
            rng.random(len(is_good)) < 0.8
        )
    model = LabelModel.fit(spark.createDataFrame(pa.table(votes)))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for name, expected in accuracies.items():
        actual = model.accuracy_on_good[name], model.accuracy_on_bad[name]
        assert actual == pytest.approx(expected, abs=0.03)


def test_empty_input(spark):
    assert score_quality(create_documents_df(spark, [])).collect() == []
