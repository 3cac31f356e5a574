from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from paylake.crosscheck import build_crosscheck_sql
from paylake.llm import queries
from paylake.llm.exact_duplicates import exact_duplicates
from paylake.llm.screening import flag_candidate_matches
from tests.compare import collect_by_key, collect_sorted_tuples, collect_tuples
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text, words

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (member[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, member in enumerate(sorted(group))
    )


def test_query_matches_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = sorted(
            connection.sql(build_crosscheck_sql("exact_duplicates")).fetchall()
        )
    assert (
        collect_sorted_tuples(queries.exact_duplicates(spark, medium_dir)) == expected
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = create_documents_df(
        spark, [(5, "a b"), (3, "ab"), (9, " a\tb"), (7, "a\n\nb"), (1, "a b")]
    )
    assert collect_by_key(exact_duplicates(docs), *COLUMNS) == {
        1: (1, 1, True),
        3: (7, 4, False),
        5: (7, 4, False),
        7: (7, 4, True),
        9: (7, 4, False),
    }


def test_detects_single_byte_difference_at_any_offset(spark, as_on_a_cluster):
    base = "x" * 20_000
    offsets = (0, 63, 64, 1087, 1088, 17_471, 17_472, 19_999)
    texts = [base[:offset] + "y" + base[offset + 1 :] for offset in offsets]
    texts += [base[:offset] for offset in offsets] + [
        "x" * 63 + letter for letter in "éè"
    ]
    rows = list(enumerate(texts + texts[::2] + [base] * 40))
    assert Counter(
        collect_tuples(exact_duplicates(create_documents_df(spark, rows)), *COLUMNS)
    ) == brute_force_exact_duplicates(rows)


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, generate_text(40_000, "long") + "\n"),
        (21, generate_text(90, "unnamed")),
    ]
    result = exact_duplicates(create_documents_df(spark, rows, clashing=True))
    assert Counter(collect_tuples(result, *COLUMNS)) == brute_force_exact_duplicates(
        rows
    )


def test_custom_normalisation_with_derived_columns(spark):
    docs = create_documents_df(spark, ["Abc", "aBC", "a bc"])
    result = exact_duplicates(
        docs, normalise=F.lower, derived={"normal": lambda text: text}
    )
    assert collect_sorted_tuples(result, "keep_id", "normal") == [
        (0, "abc"),
        (0, "abc"),
        (2, "a bc"),
    ]


def test_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    flagged = flag_candidate_matches(
        spark.range(100_000), spark.range(5000), ["id"], "flag"
    ).where("flag")
    assert flagged.where("id < 5000").count() == 5000 > flagged.count() - 50
