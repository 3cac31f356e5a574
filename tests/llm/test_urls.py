"""Tests for URL filtering. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paylake.llm import queries
from paylake.llm.boosting import Booster
from paylake.llm.queries import URL_RULES
from paylake.llm.urls import filter_urls
from tests.compare import collect_by_key, collect_tuples


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def generate_labeled_url(rng):
    """Return a random (url, is_spam) pair. Each spam URL has one of three spam signals."""
    domain = "".join(rng.choices(["news", "blue", "town", "farm", "shop", "book"], k=2))
    tld = rng.choice(["test", "example"])
    query = ""
    variant = rng.randrange(6)
    if variant == 0:
        domain = "".join(rng.choices("bcdfgxz0123456789", k=rng.randint(8, 14)))
    elif variant == 1:
        tld = "invalid"
    elif variant == 2:
        query = "?" + "&".join(f"p{i}=1" for i in range(rng.randint(4, 7)))
    return f"https://{domain}.{tld}/item/{rng.randrange(10**6)}{query}", variant < 3


def test_query_applies_longest_matching_rule(spark, medium_dir):
    urls = collect_by_key(
        spark.read.parquet(f"{medium_dir}/pages.parquet"), "page_id", "url"
    )
    for row in queries.url_filter(spark, medium_dir).collect():
        url = urlsplit(urls.pop(row.page_id))
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in URL_RULES
            if f".{url.netloc.lower()}".endswith(f".{host}")
            and url.path.startswith(path)
        ]
        predicted = "block" if row.block_probability > 0.5 else "allow"
        assert (row.host, row.path) == (url.netloc.lower(), url.path)
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, predicted)
        )[1:]
    assert not urls


def test_edge_case_urls(spark):
    long_path = "/fr/" + "a." * 50_000
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/": ("", "", None),
        "http://example.com": ("example.com", "", None),
        "http://example.com?a=/en/": ("example.com", "", None),
        "http://example.com/EN/x": ("example.com", "/EN/x", "com/"),
        "HTTP://É.EXAMPLE.com/en/#x?y": ("É.example.com", "/en/", "example.com/en/"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x?y=://net/es/\nz://com/": ("net", "/es/\nz://com/", "net/es/"),
        "http://example.net" + long_path: ("example.net", long_path, "net/fr/"),
    }
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "fold", "blocked", "domain"], F.lit("x")
    )
    pages_df = pages(spark, expected).unionByName(
        pages(spark, [None, None]).replace([0, 1], None)
    )
    result_rows = filter_urls(
        pages_df.withColumns(conflicting_columns), URL_RULES
    ).collect()
    assert [
        tuple(row)[1:4]
        for row in sorted(result_rows, key=lambda r: (r[0] is None, r[0]))
    ] == [
        *expected.values(),
        *[("", "", None)] * 2,
    ]
    assert {row.verdict for row in result_rows} == {"allow", "block"}


def test_booster_learns_from_labeled_urls(spark):
    rng = random.Random(0)
    examples = [generate_labeled_url(rng) for _ in range(3000)]
    train_df = spark.createDataFrame(
        [*examples[:2500], (None, True), ("http://a.test/", None)],
        "url string, blocked boolean",
    )
    urls, labels = zip(*examples[2500:])
    result_df = filter_urls(pages(spark, urls), [], train_df, Booster(max_rows=1500))
    verdicts = collect_by_key(result_df, "page_id", "verdict")
    assert (
        np.mean(
            [
                (verdicts[page_id] == "block") == is_spam
                for page_id, is_spam in enumerate(labels)
            ]
        )
        > 0.97
    )


def test_booster_learns_feature_interaction(spark):
    x, y = np.random.default_rng(0).random((2, 2000))
    table = pa.table(
        {"id": np.arange(2000), "x": x, "y": y, "label": (x > 0.3) != (y > 0.6)}
    )
    df = spark.createDataFrame(table)
    probability = Booster().fit(df.where("id < 1500"), ["x", "y"], "label", key="id")
    is_correct_df = df.where("id >= 1500").select((probability > 0.5) == F.col("label"))
    assert np.mean(collect_tuples(is_correct_df)) > 0.94


def test_allows_urls_without_training_data_and_handles_empty_input(spark):
    assert collect_tuples(
        filter_urls(pages(spark, ["http://a.test/"]), []), "verdict"
    ) == [("allow",)]
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []
