"""Text quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that checks one text metric and votes good or bad, or abstains. A
:class:`~paylake.llm.label_model.LabelModel` learns the vote weights from the corpus, so a single
negative vote from an unreliable rule does not filter out a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm import documents
from paylake.llm.expressions import let, total, ngram_hashes
from paylake.llm.label_model import LabelModel
from paylake.sources import scratch

# Documents matching this condition are dropped regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_REPEAT_WINDOW = 5
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\s\p{L}\p{M}]"
_WORD_WITHOUT_LETTERS = r"\s[^\s\p{L}]++(?!\S)"
_CAPITALS = r"\p{Lu}{2,}"
_REPEATED_SYMBOL = r"([!?#*$%&|<>=~^+@])\1++"


@dataclass(frozen=True)
class QualityRule:
    """Two SQL conditions on :func:`compute_text_metrics` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote: 1 for good, -1 for bad and 0 for abstain."""
        vote = F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)
        return vote.cast("byte").alias(self.name)


def _build_ratio_rule(
    name: str, numerator: str, denominator: str, good_up_to: float, bad_above: float
) -> QualityRule:
    ratio = f"try_divide({numerator}, {denominator})"
    return QualityRule(name, f"{ratio} <= {good_up_to}", f"{ratio} > {bad_above}")


# Thresholds follow Rae et al., "Scaling language models" (2021), where the paper specifies them.
RULES = (
    QualityRule("length", "n_words >= 50", "n_words < 10"),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 15",
    ),
    QualityRule(
        "function_words",
        "try_divide(n_short_words, n_words) >= 0.1",
        "n_words >= 30 AND try_divide(n_short_words, n_words) < 0.05",
    ),
    # Vocabulary size grows roughly with the square root of text length (Heaps' law).
    QualityRule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_words >= 10 AND n_distinct_words < 2 * sqrt(n_words)",
    ),
    _build_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    _build_ratio_rule("non_letters", "n_non_letters", "word_chars", 0.1, 0.25),
    _build_ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.1, 0.2),
    _build_ratio_rule("shouting", "n_capital_words", "n_words", 0.1, 0.5),
    _build_ratio_rule("doubled_marks", "n_doubled_marks", "n_words", 0.02, 0.2),
    _build_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    _build_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 0.1, 0.2),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's key and metrics over its full text. Null text yields all zeros.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line. ``n_repeat_words`` counts the words in 5-grams that occur more than
    once. ``n_short_words`` counts words of two or three characters, which are function words in
    most space-delimited languages.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    padded_text = F.concat(F.lit(" "), text)
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            ngram_hashes(words, _REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).isin(2, 3))
        ),
        "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
        "n_letterless_words": F.regexp_count(padded_text, F.lit(_WORD_WITHOUT_LETTERS)),
        "n_capital_words": F.regexp_count(text, F.lit(_CAPITALS)),
        "n_doubled_marks": F.regexp_count(text, F.lit(_REPEATED_SYMBOL)),
    }
    token_columns = {
        "words": F.regexp_extract_all(text, F.lit(documents.WORD), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(documents.WORD)),
    }
    return (
        documents.select_with_key(docs)
        .withColumns(token_columns)
        .select(
            *documents.KEY_COLUMNS,
            *[metric.cast("long").alias(name) for name, metric in metrics.items()],
        )
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's text metrics with ``base_failed``, ``votes``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the document is good. ``kept`` is true if that is
    at least ``min_quality`` and the document does not match :data:`BASE_FAILURE`, which null and
    empty texts always match. IDs do not affect the score and may be null. Duplicate rows get the
    same result, and empty input yields empty output.
    """
    votes_df = scratch.spill(compute_text_metrics(docs)).withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE),
            "votes": F.struct(*[rule.vote for rule in rules]),
        }
    )
    model = LabelModel.fit(votes_df.select("votes.*"))
    return votes_df.withColumn("quality", model.probability(F.col("votes"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all input columns."""
    return documents.exclude_by_key(docs, score_quality(docs).where("NOT kept"))


def _count_repeated_words(phrases: Column) -> Column:
    """Count the words covered by repeated n-grams, given the overlapping n-grams in ``phrases``."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_entries, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words))

    entries = F.transform(
        phrases, lambda p, i: F.struct(p.alias("phrase"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(phrases)) < F.size(phrases)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
