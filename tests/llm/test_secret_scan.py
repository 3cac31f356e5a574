"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from paylake.llm import queries
from paylake.llm.randomness import ENCODINGS, filter_plausibly_random, with_randomness
from paylake.llm.secret_scan import scan_secrets
from tests.compare import collect_by_key, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import create_documents_df, edge_case_rows, read_document_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
NAME_PARTS = (
    "request handler factory manager session window internal default provider settings account "
    "message reader stream control service number element listener template"
).split()


def find_baseline_spans(text):
    text = text or ""
    matches_by_kind = {
        "assign": [
            match for match in ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def key(encoding, length, seed):
    rng = random.Random(f"{encoding}{length}{seed}")
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def test_query_matches_brute_force(spark, medium_dir):
    results_by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, medium_dir).collect()
    }
    for doc_id, text, _ in read_document_rows(spark, medium_dir):
        spans, row = find_baseline_spans(text), results_by_id.pop(doc_id)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!random)[a-z]+:\d+:\d+", row.spans) == formatted_spans
    assert not results_by_id


def test_edge_case_rows_and_pattern_boundaries(spark):
    texts = [
        "\U0001f600é PassWord\": 'abcdef' token=abcde API_KEY  =  x.y-z/1+ apikey:123456",
        "token=token = abcdefg toKen=abcdefg secret\t= abcdefg",
        f"AKIA{'A1' * 8} AKIA{'B' * 15} xAKIA{'7' * 30}",
        f"{'a' * 23} {'0f' * 12}g{'9' * 25} secret={key('hex', 40, 0)}",
        f"token={'e' * 24}; " * 5000,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (None, texts[0]),
        (None, texts[0]),
    ]
    actual = Counter(
        (
            doc_id,
            *[
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] != "random"
            ],
        )
        for doc_id, spans in collect_tuples(
            scan_secrets(create_documents_df(spark, rows, True)), "doc_id", "spans"
        )
    )
    assert actual == Counter(
        (doc_id, *find_baseline_spans(text)) for doc_id, text, *_ in rows
    )


def test_detects_random_keys_but_not_identifiers_paths_or_words(spark):
    rng = random.Random(0)
    keys = [
        key(encoding, 28 + seed, seed)
        for encoding in list(ENCODINGS)[1:]
        for seed in range(30)
    ]
    name_samples = [rng.sample(NAME_PARTS, 5) for _ in range(100)]
    non_secrets = [
        *["".join(map(str.title, parts)) for parts in name_samples],
        *[
            separator.join(parts)
            for parts in name_samples
            for separator in ("/", "_", "")
        ],
        "ABCDEF0123456789" * 3,
        "A1" * 20,
    ]
    texts = [f"é \U0001f600 {token}, and so on" for token in keys + non_secrets]
    spans = collect_by_key(
        scan_secrets(create_documents_df(spark, texts)), "doc_id", "spans"
    )
    detected = {
        texts[doc_id][span["start"] : span["end"]]
        for doc_id in spans
        for span in spans[doc_id]
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys)
    assert len(detected - set(keys)) <= 0.01 * len(non_secrets)


def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark):
    templates = [
        ("base62", "é example.com/v1/my-team/{} and so on"),
        (
            "base62",
            "request-handler-factory-manager-{}/session/window/internal/default",
        ),
        ("base64", "a/b_{}-c"),
        ("base64url", "a-b/{}+c"),
    ]
    cases = [
        (template, key(encoding, 40, seed))
        for encoding, template in templates
        for seed in range(25)
    ]
    name_samples = [random.Random(seed).sample(NAME_PARTS, 10) for seed in range(50)]
    paths = [f"{'/'.join(parts[:5])}/{'-'.join(parts[5:])}" for parts in name_samples]
    two_keys = f"/-{key('base62', 40, 0)}/-/{key('base62', 40, 1)}-/"
    texts = [*[template.format(secret) for template, secret in cases], *paths]
    rows = [*enumerate(texts), (-1, two_keys), (-2, f"/-/{key('hex', 40, 0)}-/-")]
    spans = collect_by_key(
        scan_secrets(create_documents_df(spark, rows)), "doc_id", "spans"
    )
    detected = [
        [text[s["start"] : s["end"]] for s in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    true_positives = [
        len(matches) == 1 and secret in matches[0]
        for (_, secret), matches in zip(cases, detected)
    ]
    assert sum(true_positives) >= 0.97 * len(cases)
    assert not any(detected[len(cases) :])
    assert [span["kind"] for span in spans[-1]] == ["random", "random"]
    assert [span["kind"] for span in spans[-2]] == ["hex"]


def test_random_key_p_values_are_approximately_uniform(spark):
    keys = [
        (key(encoding, length, seed),)
        for encoding in ENCODINGS
        for length in (24, 64)
        for seed in range(300)
    ]
    scored_df = with_randomness(
        spark.createDataFrame(keys, "value string"), F.col("value")
    )
    p_values = np.array(
        collect_tuples(scored_df, "p_uniform", "p_runs", "p_serial", "p_value")
    )
    for alpha, tolerance in ((0.01, 0.007), (0.1, 0.025), (0.5, 0.06)):
        assert np.abs((p_values <= alpha).mean(axis=0) - alpha).max() < tolerance


def test_false_discovery_rate_is_controlled_per_length(spark):
    short_rows = [("hex", 20, p) for p in (0.03, 0.035, 0.036, 0.9)]
    long_rows = [("hex", 40, p) for p in (0.001, 0.03, 0.6, 0.9)]
    scored_df = spark.createDataFrame(
        short_rows + long_rows, "encoding string, n int, p_value double"
    )
    assert (
        collect_sorted_tuples(filter_plausibly_random(scored_df, F.col("n"), 0.05))
        == short_rows[3:] + long_rows[1:]
    )


def test_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
