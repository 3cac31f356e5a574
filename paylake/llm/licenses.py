"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file, a header above other text or a single sentence, so templates are
compared with the full text, spans of paragraphs and all spans of lines and sentences. A template
with multiple lines or sentences can also match from and to any word boundary. A one-line notice
cannot, because inside a longer sentence it only mentions the licence.

Two bigram sets can only reach a coefficient ``t`` if their intersection is at least ``t / (2 - t)``
times the size of the larger set. This bound prunes templates first per document and then per
passage. Templates are embedded in the query as literals, so no shuffle is needed.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import documents
from paylake.llm.expressions import let, total, ngram_hashes
from paylake.llm.license_templates import LicenseTemplate, standard_templates

# Applied in order to lower-cased text: strip the copyright holder, then standardise the spelling of
# "licence", version numbers and "licensed under" phrases, including those wrapped across lines.
_NORMALISATION_RULES = (
    (r"copyright (?:\(c\)|©|\d{4})[^.,;\n]{0,60}", ""),
    (r"licence", "license"),
    (r"v(?:ersion\s+|\.\s?)?(?=\d)|\.0\b", " "),
    (
        r"(?:this \w+ is )?(?:licensed|released|distributed|published|available)\s+under\s+"
        r"(?:the\s+terms\s+of\s+)?(?:the\s+|an?\s+)?",
        "licensed under ",
    ),
)
_WORD = r"[\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n[^\p{L}\p{N}]*+"
_SENTENCE_END = r"[.!?;]\s"
_BREAK = rf"\n|{_SENTENCE_END}"
_WORD_AND_SEPARATOR = _WORD + r"[^\p{L}\p{N}]*+"
_TEMPLATES_SCHEMA = (
    "array<struct<license:string,family:string,paragraphs:int,is_notice:boolean,"
    "bigrams:array<long>>>"
)
_OPEN_SPANS_SCHEMA = "array<struct<start:int,bigrams:array<long>>>"
_SCORED_SPANS_SCHEMA = "array<struct<dice:double,shared:int,start:int,end:int>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, text_hash, license, family, dice, matches)`` for every row.

    A passage matches its most similar template if the score is at least ``min_dice``. ``matches``
    holds the best match per licence, including the normalised ``passage``. Matches are ranked by
    most shared bigrams, then highest coefficient, then name, and the top match populates
    ``license``, ``family`` and ``dice``. These are null if nothing matches, as with null or empty
    text. Ids may be null, duplicate rows get the same result, and empty input gives an empty result.
    """
    prepared_templates = _prepare_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    all_templates = F.from_json(
        F.lit(json.dumps(prepared_templates)), _TEMPLATES_SCHEMA
    )
    min_overlap = min_dice / (2 - min_dice) - _EPSILON

    def prune_templates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            min_shared = F.size(template["bigrams"]) * min_overlap
            return (F.size(known_bigrams) >= min_shared) & (
                _count_shared_bigrams(template, known_bigrams) >= min_shared
            )

        return F.filter(all_templates, has_enough_overlap)

    def find_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passages = F.array_union(
                _extract_candidate_passages(
                    text, F.array_max(candidates["paragraphs"])
                ),
                _find_matching_passages(text, candidates, min_dice, min_overlap),
            )
            closest_matches = F.transform(
                passages,
                lambda passage: _match_closest_template(
                    passage, candidates, min_overlap
                ),
            )
            valid_matches = F.filter(
                closest_matches, lambda match: match["dice"] >= min_dice - _EPSILON
            )
            return F.when(
                F.size(candidates) > 0, let(valid_matches, _best_match_per_license)
            ).otherwise(F.array())

        known_bigrams = F.array_distinct(
            F.filter(_hash_bigrams(text), lambda bigram: bigram.isin(vocabulary))
        )
        return let(let(known_bigrams, prune_templates), match_candidates)

    best_match = F.get("matches", 0)
    return (
        documents.select_with_key(docs)
        .withColumn("matches", let(_normalise_text(F.col("text")), find_matches))
        .select(
            *documents.KEY_COLUMNS,
            *[best_match[name].alias(name) for name in ("license", "family", "dice")],
            "matches",
        )
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Convert templates to bigram sets, using the same normalisation as for documents."""
    raw_templates = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license:string,family:string,text:string>>",
    )
    templates_df = spark.range(0, 1, numPartitions=1).select(F.inline(raw_templates))
    prepared_df = templates_df.select(
        "license",
        "family",
        F.size(F.split("text", _PARAGRAPH_BREAK)).alias("paragraphs"),
        (F.size(F.filter(F.split("text", _BREAK), _has_words)) == 1).alias("is_notice"),
        F.array_distinct(_hash_bigrams(_normalise_text(F.col("text")))).alias(
            "bigrams"
        ),
    )
    return [row.asDict() for row in prepared_df.collect() if row.bigrams]


def _normalise_text(text: Column) -> Column:
    return reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule),
        _NORMALISATION_RULES,
        F.lower(text),
    )


def _has_words(text: Column) -> Column:
    return text.rlike(_WORD)


def _hash_bigrams(text: Column) -> Column:
    return ngram_hashes(F.regexp_extract_all(text, F.lit(_WORD), 0), 2)


def _count_shared_bigrams(template: Column, bigrams: Column) -> Column:
    return F.size(F.array_intersect(template["bigrams"], bigrams))


def _extract_candidate_passages(text: Column, max_paragraphs: Column) -> Column:
    def build_spans(paragraphs: Column) -> Column:
        def build_spans_from(_: Column, start: Column) -> Column:
            def join_paragraphs(end: Column) -> Column:
                span = F.transform(
                    F.sequence(start, end), lambda i: F.get(paragraphs, i)
                )
                return F.array_join(span, "\n\n")

            return F.transform(
                F.sequence(start, start + max_paragraphs - 1), join_paragraphs
            )

        return F.flatten(F.transform(paragraphs, build_spans_from))

    segments = [F.split(text, delimiter) for delimiter in ("\n", _SENTENCE_END, _BREAK)]
    paragraph_spans = let(F.split(text, _PARAGRAPH_BREAK), build_spans)
    return F.array_distinct(F.concat(F.array(text), paragraph_spans, *segments))


def _find_matching_passages(
    text: Column, templates: Column, min_dice: float, min_overlap: float
) -> Column:
    """Return the best-matching passages that score at least ``min_dice`` against a template."""

    def extract_passages(parsed: Column) -> Column:
        def get_span_text(span: Column) -> Column:
            return F.array_join(
                _slice_array(parsed["words"], span["start"], span["end"]), ""
            )

        spans = F.transform(
            templates,
            lambda template: _score_spans(parsed, template, min_dice, min_overlap),
        )
        return F.transform(_suppress_overlapping_spans(F.flatten(spans)), get_span_text)

    def parse(words: Column) -> Column:
        breaks = F.transform(
            words, lambda word, i: word.rlike(_BREAK) | (i == F.size(words) - 1)
        )
        return _named_struct(words=words, breaks=breaks, bigrams=_hash_bigrams(text))

    return let(
        let(F.regexp_extract_all(text, F.lit(_WORD_AND_SEPARATOR), 0), parse),
        extract_passages,
    )


def _edges(parsed: Column, template: Column) -> Column:
    """Return ``(at, opens, closes)`` for each word position where a span can start or end.

    Adding a bigram that is in the template never lowers the coefficient, and neither does dropping
    one that is not. So when a span can start or end at any word, only the transitions between
    matching and non-matching bigrams need to be considered.
    """
    breaks = parsed["breaks"]

    def mark_break_boundary(is_break: Column, index: Column) -> Column:
        return _named_struct(
            at=index, opens=(index == 0) | F.get(breaks, index - 1), closes=is_break
        )

    def mark_match_boundaries(in_template: Column) -> Column:
        def mark_boundary(_: Column, index: Column) -> Column:
            prev_matches, next_matches = (
                F.get(in_template, i).eqNullSafe(True) for i in (index - 1, index)
            )
            return _named_struct(
                at=index,
                opens=next_matches & ~prev_matches,
                closes=prev_matches & ~next_matches,
            )

        return F.transform(breaks, mark_boundary)

    in_template = F.transform(
        parsed["bigrams"], lambda bigram: F.array_contains(template["bigrams"], bigram)
    )
    boundaries = F.when(template["is_notice"], F.transform(breaks, mark_break_boundary))
    return F.filter(
        boundaries.otherwise(let(in_template, mark_match_boundaries)),
        lambda b: b.opens | b.closes,
    )


def _score_spans(
    parsed: Column, template: Column, min_dice: float, min_overlap: float
) -> Column:
    """Return the best span for each possible end position, if it scores at least ``min_dice``.

    A single pass extends the open spans and drops those too large to match the template. Spans with
    identical bigram sets are deduplicated, which keeps the pass linear on repetitive text.
    """

    def advance(state: Column, boundary: Column) -> Column:
        def extend_spans(new_bigrams: Column) -> Column:
            spans = F.transform(
                state["open"],
                lambda span: _named_struct(
                    start=span.start, bigrams=F.array_union(span.bigrams, new_bigrams)
                ),
            )
            return F.filter(
                spans, lambda span: F.size(span.bigrams) * min_overlap <= template_size
            )

        def score_span(span: Column) -> Column:
            def build_score(n_shared: Column) -> Column:
                dice = 2 * n_shared / (template_size + F.size(span.bigrams))
                return _named_struct(
                    dice=dice, shared=n_shared, start=span.start, end=boundary.at + 1
                )

            is_large_enough = F.size(span.bigrams) >= template_size * min_overlap
            return F.when(
                is_large_enough,
                let(_count_shared_bigrams(template, span.bigrams), build_score),
            )

        def build_next_state(spans: Column) -> Column:
            def differs_from_next(span: Column, index: Column) -> Column:
                return ~F.size(span.bigrams).eqNullSafe(
                    F.size(F.get(spans, index + 1).bigrams)
                )

            best_span = F.array(
                F.when(boundary.closes, F.array_max(F.transform(spans, score_span)))
            )
            matches = F.filter(best_span, lambda span: span.dice >= min_dice - _EPSILON)
            new_span = _named_struct(
                start=boundary.at, bigrams=F.array().cast("array<long>")
            )
            return _named_struct(
                at=boundary.at,
                open=F.concat(
                    F.filter(spans, differs_from_next),
                    F.array_repeat(new_span, boundary.opens.cast("int")),
                ),
                found=F.concat(state["found"], matches),
            )

        new_bigrams = F.array_distinct(
            _slice_array(parsed["bigrams"], state["at"], boundary.at)
        )
        return let(let(new_bigrams, extend_spans), build_next_state)

    template_size = F.size(template["bigrams"])
    initial_state = _named_struct(
        at=F.lit(0),
        open=F.array().cast(_OPEN_SPANS_SCHEMA),
        found=F.array().cast(_SCORED_SPANS_SCHEMA),
    )
    return F.aggregate(_edges(parsed, template), initial_state, advance)["found"]


def _suppress_overlapping_spans(spans: Column) -> Column:
    """Drop spans mostly covered by higher-scoring ones, as part of a licence can resemble another."""

    def add_unless_covered(selected_spans: Column, span: Column) -> Column:
        def count_overlapping_words(other: Column) -> Column:
            overlap = F.least(span.end, other.end) - F.greatest(span.start, other.start)
            return F.greatest(overlap, F.lit(0))

        is_covered = (
            2 * total(F.transform(selected_spans, count_overlapping_words))
            > span.end - span.start
        )
        return F.when(is_covered, selected_spans).otherwise(
            F.concat(selected_spans, F.array(span))
        )

    return F.aggregate(
        F.sort_array(spans, asc=False),
        F.array().cast(_SCORED_SPANS_SCHEMA),
        add_unless_covered,
    )


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Avoids ``F.slice``, which copies the whole array in a lambda."""
    indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
    return F.transform(indices, lambda i: items[i])


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _match_closest_template(
    passage: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the passage's best match among templates of compatible size, or null if none exist."""

    def find_best_match(bigrams: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            sizes = F.size(template["bigrams"]), F.size(bigrams)
            return F.least(*sizes) >= F.greatest(*sizes) * min_overlap

        def score_template(template: Column) -> Column:
            return let(
                _count_shared_bigrams(template, bigrams),
                lambda n_shared: F.struct(
                    (
                        2 * n_shared / (F.size(template["bigrams"]) + F.size(bigrams))
                    ).alias("dice"),
                    n_shared.alias("shared_bigrams"),
                    template["license"].alias("license"),
                    template["family"].alias("family"),
                    passage.alias("passage"),
                ),
            )

        return F.array_max(
            F.transform(F.filter(templates, has_compatible_size), score_template)
        )

    return let(F.array_distinct(_hash_bigrams(passage)), find_best_match)


def _best_match_per_license(matches: Column) -> Column:
    def get_top_match(license_name: Column) -> Column:
        sortable_matches = F.transform(
            F.filter(matches, lambda match: match["license"] == license_name),
            lambda match: F.struct(
                -match["shared_bigrams"], -match["dice"], match.alias("match")
            ),
        )
        return F.array_min(sortable_matches)

    return F.sort_array(
        F.transform(F.array_distinct(matches["license"]), get_top_match)
    )["match"]
