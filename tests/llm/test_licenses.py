import random
from itertools import combinations, pairwise

import pytest

from paylake.llm import queries
from paylake.llm.license_templates import LicenseTemplate, standard_templates
from paylake.llm.licenses import scan_licenses
from tests.compare import collect_by_key, collect_tuples
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_document_rows,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def get_license_text(name):
    return max((t.text for t in standard_templates() if t.license == name), key=len)


def test_query_detects_all_notices_without_false_positives(spark, medium_dir):
    actual = collect_by_key(
        queries.license_scan(spark, medium_dir), "doc_id", "license"
    )
    for doc_id, text, _ in read_document_rows(spark, medium_dir):
        declared_licenses = [
            NOTICES[line] for line in text.split("\n") if line in NOTICES
        ]
        if declared_licenses:
            assert actual[doc_id] in declared_licenses
        elif "licen" not in text.lower() and "rights" not in text.lower():
            assert actual[doc_id] is None


def test_detects_every_template_embedded_in_other_text(spark):
    templates = standard_templates()
    texts = [
        f"{generate_text(60, 1)}\n\n{template.text}\n\n{generate_text(60, 2)}"
        for template in templates
    ]
    actual = collect_by_key(
        scan_licenses(create_documents_df(spark, texts)),
        "doc_id",
        "license",
        "family",
        "dice",
    )
    assert actual == {n: (t.license, t.family, 1.0) for n, t in enumerate(templates)}


def test_detects_full_license_in_long_document_without_blank_lines(spark):
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "LGPL-2.1",
        "AGPL-3.0",
    ]
    cases = []
    for name in names:
        paragraphs = [
            " ".join(part.split()) for part in get_license_text(name).split("\n\n")
        ]
        wrapped = get_license_text(name).replace("\n\n", "\n")
        unwrapped = "\n".join(paragraphs)
        for body in (
            f"\n{wrapped}\n",
            f"\n{unwrapped}\n",
            f" {' '.join(paragraphs)[:-1]} ",
        ):
            cases.append((name, generate_text(900, 1) + body + generate_text(900, 2)))
    result = scan_licenses(create_documents_df(spark, [text for _, text in cases]))
    licenses = result.selectExpr("doc_id", "matches.license AS names", "dice")
    expected = {n: ([name], 1.0) for n, (name, _) in enumerate(cases)}
    assert collect_by_key(licenses, "doc_id", "names", "dice") == expected


def test_distinguishes_adjacent_licenses_and_wrapped_notices(spark):
    bodies = [
        f"{get_license_text('GPL-3.0')}\n{get_license_text('LGPL-2.1')}",
        f"{get_license_text('BSD-3-Clause')}\n{replace_random_words(get_license_text('BSD-2-Clause'), 10, 1)}",
        "Licensed under the\nMIT License",
        "\n".join([get_license_text("MIT")] * 50),
    ]
    texts = [
        f"{generate_text(900, 1)}\n{body}\n{generate_text(900, 2)}".replace(
            "\n\n", "\n"
        )
        for body in bodies
    ]
    result = scan_licenses(create_documents_df(spark, texts))
    licenses = result.selectExpr("doc_id", "sort_array(matches.license) AS names")
    assert collect_by_key(licenses, "doc_id", "names") == {
        0: ["GPL-3.0", "LGPL-2.1"],
        1: ["BSD-2-Clause", "BSD-3-Clause"],
        2: ["MIT"],
        3: ["MIT"],
    }


@pytest.mark.parametrize("wording", ["a b c d a c e", "a b c d\na c e"])
def test_document_matches_iff_a_contiguous_span_matches(spark, wording):
    rng = random.Random(0)
    template_bigrams = set(pairwise(wording.split()))
    texts = [
        "".join(rng.choice("abcde") + rng.choice("  \n") for _ in range(40))
        for _ in range(200)
    ]

    def has_matching_span(text):
        parts = text.split() if "\n" in wording else text.split("\n")
        spans = combinations(range(len(parts) + 1), 2)
        bigram_sets = [
            set(pairwise(" ".join(parts[start:end]).split())) for start, end in spans
        ]
        return any(
            2 * len(s & template_bigrams) / (len(s) + len(template_bigrams)) >= 0.6
            for s in bigram_sets
        )

    result = scan_licenses(
        create_documents_df(spark, texts),
        [LicenseTemplate("L", "custom", wording)],
        min_dice=0.6,
    )
    expected = {
        n: "L" if has_matching_span(text) else None for n, text in enumerate(texts)
    }
    assert collect_by_key(result, "doc_id", "license") == expected


def test_detects_headers_and_variants_but_ignores_mentions(spark):
    # The copyright holder is fictitious.
    header = f"Copyright (c) 2020 Example Ltd. All rights reserved.\n\n{get_license_text('BSD-3-Clause')}"
    texts = [
        "\n".join(f"# {line}" for line in header.split("\n"))
        + f"\n\n{generate_text(900, 3)}",
        replace_random_words(get_license_text("MIT"), 6, 1),
        f"{generate_text(30, 4)}. This code is DISTRIBUTED under the terms of the GPLv2. {generate_text(30, 5)}",
        "Available under the MIT licence",
        "Lawyers discuss whether the MIT License or the Apache License suits all rights holders.",
    ]
    result = scan_licenses(create_documents_df(spark, texts)).selectExpr(
        "doc_id", "matches.license AS names"
    )
    assert collect_by_key(result, "doc_id", "names") == {
        0: ["BSD-3-Clause", "All-Rights-Reserved"],
        1: ["MIT"],
        2: ["GPL-2.0"],
        3: ["MIT"],
        4: [],
    }


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(2, 16))) for _ in range(330)]
    templates = [
        LicenseTemplate(f"L{n}", "custom", text) for n, text in enumerate(texts[:30])
    ]
    result = scan_licenses(
        create_documents_df(spark, texts[30:]), templates, min_dice=0.6
    )
    bigram_sets = [set(pairwise(text.split())) for text in texts]
    best_scores = [
        max(2 * len(a & b) / (len(a) + len(b)) for b in bigram_sets[:30])
        for a in bigram_sets[30:]
    ]
    expected = {
        n: pytest.approx(dice) if dice >= 0.6 else None
        for n, dice in enumerate(best_scores)
    }
    assert collect_by_key(result, "doc_id", "dice") == expected


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, f"{generate_text(40_000, 'long')}\nAll rights reserved."),
    ]
    actual = collect_tuples(
        scan_licenses(create_documents_df(spark, rows, clashing=True)),
        "doc_id",
        "license",
    )
    expected = [
        *[(row[0], None) for row in edge_case_rows()],
        (None, "All-Rights-Reserved"),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
