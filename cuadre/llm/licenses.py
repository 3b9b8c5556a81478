"""License detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A license may be a whole file, a header or one sentence in long prose, so each document is split
into passages: sentences, lines, paragraphs, runs of license-like paragraphs and the full text.
Sets of sizes ``a <= b`` reach a coefficient ``t`` only if ``a >= b * t / (2 - t)``, and must
share that many bigrams. Both bounds prune candidates without introducing false negatives.

A license may not align with passage boundaries, so each template is also compared with the word
spans around occurrences of its bigrams, ignoring punctuation and line breaks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import null_to_empty, select_texts
from cuadre.llm.license_templates import TEMPLATES
from cuadre.operators.frames import prevent_filter_pushdown

WORD_PATTERN = r"[a-z\p{L}\p{N}]++"

# A line without a letter or digit ends a paragraph, even inside a comment block.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"\n|[.!?]\s"

_EPSILON = 1e-9


def bigram_sets(texts: Column) -> Column:
    """Return the distinct word bigrams of each text in an array of normalized texts."""
    word_arrays = F.transform(texts, _words)
    return F.transform(word_arrays, lambda words: F.array_distinct(_bigrams(words)))


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text and standardize the spelling of "license".

    Punctuation and whitespace are dropped later, when tokenizing with ``WORD_PATTERN``.
    """
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.9,
) -> DataFrame:
    """Match each passage to its most similar template, then aggregate by document and license.

    Returns ``doc_id``, ``license``, the highest ``dice`` and ``shared``, the largest bigram overlap
    between a passage and its template. ``templates`` is a fixed-size catalogue of (license, text)
    pairs and is broadcast. Ties between templates are broken by license name.
    """
    min_overlap_ratio = _min_overlap_ratio(min_dice)
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    candidate_sizes = F.sequence(
        F.ceil(F.size("template") * min_overlap_ratio),
        F.floor(F.size("template") / min_overlap_ratio),
    )
    templates_by_size = catalogue.select(
        "number", F.explode(candidate_sizes).alias("size")
    )

    overlap = F.size(F.array_intersect("bigrams", "template"))
    dice = 2 * overlap / (F.size("bigrams") + F.size("template"))
    return (
        _find_candidate_passages(
            docs, [row.template for row in catalogue.collect()], min_overlap_ratio
        )
        .join(F.broadcast(templates_by_size), "size")
        .join(F.broadcast(catalogue), "number")
        .withColumns({"dice": dice, "shared": overlap})
        .filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", F.xxhash64("bigrams"))
        .agg(F.min(F.struct(-F.col("dice"), "license", "dice", "shared")).alias("best"))
        .groupBy("doc_id", "best.license")
        .agg(F.max("best.dice").alias("dice"), F.max("best.shared").alias("shared"))
    )


def find_embedded_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.9,
) -> DataFrame:
    """Find licenses like ``find_license_matches``, but in word spans with arbitrary boundaries.

    A span shorter than its template is scored as if padded with non-matching words. Otherwise, a
    notice prefix would match regardless of the license name that follows. When matches for
    different licenses overlap, the most similar one is kept.
    """
    bigrams = F.array_distinct(F.expr("slice(pairs, first + 1, last - first + 1)"))
    padding = F.greatest(F.expr("length - (last - first + 1)"), F.lit(0))
    overlap = F.size(F.array_intersect(bigrams, "template"))
    dice = 2 * overlap / (F.size(bigrams) + padding + F.size("template"))
    matches = (
        _find_candidate_spans(
            docs,
            _build_template_catalogue(docs.sparkSession, templates),
            _min_overlap_ratio(min_dice),
        )
        .withColumns({"dice": dice, "shared": overlap})
        .filter(F.col("dice") >= min_dice)
        .select(
            "doc_id",
            "text_hash",
            "number",
            "license",
            "first",
            "last",
            "dice",
            "shared",
        )
        .distinct()
    )
    # Only a template's best match at each location may suppress matches for other licenses.
    best_matches = _suppress_overlapping_matches(
        matches, ["doc_id", "text_hash", "number"], "true"
    )
    return (
        _suppress_overlapping_matches(
            best_matches, ["doc_id", "text_hash"], "other.license <> license"
        )
        .groupBy("doc_id", "license")
        .agg(F.max("dice").alias("dice"), F.max("shared").alias("shared"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, the primary ``license``, its ``dice`` and all ``licenses`` for each row.

    The primary license has the largest bigram overlap, so a full text outranks a short notice.
    Ties are broken by Dice coefficient, then by license name. With no match, as for null and empty
    texts, ``license`` is null and ``licenses`` is empty. Rows with the same id, including null,
    get the same result. Other columns are ignored.
    """
    sort_key = F.struct(-F.col("shared"), -F.col("dice"), "license")
    doc_licenses = (
        find_license_matches(docs, templates, min_dice)
        .unionByName(find_embedded_matches(docs, templates, min_dice))
        .groupBy("doc_id", "license")
        .agg(F.max("dice").alias("dice"), F.max("shared").alias("shared"))
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.min_by("license", sort_key).alias("license"),
            F.min_by("dice", sort_key).alias("dice"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    return (
        select_texts(docs)
        .join(doc_licenses, F.expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id", "license", "dice", "coalesce(licenses, array()) AS licenses"
        )
    )


def _min_overlap_ratio(min_dice: float) -> float:
    """Return the fraction of either side's bigrams that must overlap to reach ``min_dice``."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    return min_dice / (2 - min_dice) - _EPSILON


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
    )


def _paragraph_bigrams(text: Column) -> Column:
    return bigram_sets(F.split(text, PARAGRAPH_BREAK))


def _union_sets(sets: Column | str) -> Column:
    return F.array_distinct(F.flatten(sets))


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's ``number``, ``license`` and distinct bigrams (``template``).

    ``running`` holds the bigrams in order, including duplicates and those that span a paragraph
    break. Templates with an empty bigram set are dropped.
    """
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    entries = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("number", "entry")
    )
    name = F.col("entry")[0]
    text = normalize_license_text(F.col("entry")[1])
    catalogue = entries.withColumn("words", _words(text)).select(
        "number",
        name.alias("license"),
        _union_sets(_paragraph_bigrams(text)).alias("template"),
        _bigrams(F.col("words")).alias("running"),
    )
    return prevent_filter_pushdown(catalogue, "template").filter(F.size("template") > 0)


def _select_prefilter_bigrams(
    templates: list[list[str]], min_overlap_ratio: float
) -> set[str]:
    """Select a set of bigrams such that every match contains at least one.

    If a match can miss at most ``k`` of a template's bigrams, it must contain one of any ``k + 1``.
    The longest are chosen as a proxy for the rarest. Texts that contain none of them are dropped
    before candidate generation.
    """
    prefilter_bigrams = set()
    for bigrams in templates:
        max_missing = len(bigrams) - math.ceil(min_overlap_ratio * len(bigrams))
        prefilter_bigrams.update(
            sorted(bigrams, key=len, reverse=True)[: max_missing + 1]
        )
    return prefilter_bigrams


def _find_candidate_spans(
    docs: DataFrame, catalogue: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Return each template's candidate spans as ``first`` and ``last`` indices into ``pairs``.

    Extending a span by another template bigram never lowers the coefficient, so spans only need to
    start and end at the boundaries of runs of template bigrams. A span covers at most
    ``length / min_overlap_ratio`` bigrams.
    """
    catalogue = catalogue.select(
        "number",
        "license",
        F.array_distinct("running").alias("template"),
        F.size("running").alias("length"),
    )
    min_overlap = F.greatest(
        F.ceil(F.size("template") * min_overlap_ratio), F.lit(1)
    ).cast("int")
    max_mismatches = (F.floor(F.col("length") / min_overlap_ratio) - min_overlap).cast(
        "int"
    )

    def find_run_boundaries(step: int) -> Column:
        boundary_sql = f"if(get(hits, place + {step}) <=> at + {step}, NULL, place)"
        return F.expr(f"array_compact(transform(hits, (at, place) -> {boundary_sql}))")

    # ``head`` and ``tail`` index into ``hits``, with up to ``spare`` mismatches between them.
    is_candidate = (
        "tail - head + 1 >= need AND hits[tail] - hits[head] - (tail - head) <= spare"
    )
    span_ends_sql = f"filter(slice(tails, run + 1, spare + 1), tail -> {is_candidate})"
    spans_sql = f"transform({span_ends_sql}, tail -> named_struct('first', hits[head], 'last', hits[tail]))"
    return (
        _join_candidate_templates(
            docs,
            catalogue.withColumns({"need": min_overlap, "spare": max_mismatches}),
            min_overlap_ratio,
        )
        .withColumn(
            "hits", F.expr("filter(places, at -> array_contains(template, pairs[at]))")
        )
        .withColumns(
            {"heads": find_run_boundaries(-1), "tails": find_run_boundaries(1)}
        )
        .withColumn(
            "spans", F.expr(f"flatten(transform(heads, (head, run) -> {spans_sql}))")
        )
        .transform(prevent_filter_pushdown, "spans")
        .select("*", F.inline("spans"))
    )


def _join_candidate_templates(
    docs: DataFrame, catalogue: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Join each text to the templates it shares at least ``need`` bigrams with, without a shuffle.

    ``pairs`` holds the text's bigrams in order, and ``places`` indexes those found in any template.
    """
    templates = [row.template for row in catalogue.collect()]
    prefilter_bigrams = _select_prefilter_bigrams(templates, min_overlap_ratio)
    apply_prefilter = _build_membership_filter(prefilter_bigrams)
    prefilter_words = sorted(
        {max(bigram.split(" "), key=len) for bigram in prefilter_bigrams}
    )
    is_template_bigram = f"bigram IN ({_to_sql_list({bigram for bigrams in templates for bigram in bigrams})})"
    positions_sql = f"array_compact(transform(pairs, (bigram, at) -> if({is_template_bigram}, at, NULL)))"
    keyed_catalogue = catalogue.withColumn(
        "own_cues", F.expr(apply_prefilter("template"))
    )
    return (
        select_texts(docs)
        .withColumns(
            {
                "text_hash": F.xxhash64("text"),
                "words": _words(normalize_license_text(F.col("text"))),
            }
        )
        .transform(prevent_filter_pushdown, "words")
        .filter(f"arrays_overlap(words, array({_to_sql_list(prefilter_words)}))")
        .withColumn("pairs", _bigrams(F.col("words")))
        .withColumn("places", F.expr(positions_sql))
        .withColumn(
            "known", F.expr("array_distinct(transform(places, at -> pairs[at]))")
        )
        .withColumn("cues", F.expr(apply_prefilter("known")))
        .transform(prevent_filter_pushdown, "cues")
        .withColumn("cue", F.explode("cues"))
        .join(
            F.broadcast(keyed_catalogue.withColumn("cue", F.explode("own_cues"))), "cue"
        )
        .filter("cue = get(array_intersect(own_cues, cues), 0)")
        .filter("size(array_intersect(template, known)) >= need")
    )


def _suppress_overlapping_matches(
    matches: DataFrame, keys: Sequence[str], conflict_condition: str
) -> DataFrame:
    """Drop a span if a better, conflicting match with the same ``keys`` covers over a third of it.

    A threshold of one half would keep a span made of the end of one license, a gap and the start
    of the next.
    """
    span_window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.expr("named_struct('far', -dice, 'few', -shared, 'license', license)")
    cluster_matches = F.collect_list(F.struct("first", "last", "license", "rank"))
    overlap_condition = "3 * (least(last, other.last) - greatest(first, other.first) + 1) > last - first + 1"
    return (
        matches.withColumns(
            {"rank": sort_key, "apart": F.col("first") > max_previous_end}
        )
        .withColumn("cluster", F.count_if("apart").over(span_window))
        .withColumn(
            "others", cluster_matches.over(Window.partitionBy(*keys, "cluster"))
        )
        .filter(
            f"NOT exists(others, other -> {conflict_condition} AND other.rank < rank AND {overlap_condition})"
        )
        .select(matches.columns)
    )


def _find_candidate_passages(
    docs: DataFrame, templates: list[list[str]], min_overlap_ratio: float
) -> DataFrame:
    """Return ``doc_id``, ``bigrams`` and ``size`` for each passage that could match a template."""
    apply_prefilter = _build_membership_filter(
        _select_prefilter_bigrams(templates, min_overlap_ratio)
    )
    filter_template_bigrams = _build_membership_filter(
        {bigram for bigrams in templates for bigram in bigrams}
    )

    texts = (
        select_texts(docs)
        .withColumn("text", normalize_license_text(null_to_empty("text")))
        .withColumn("paragraphs", _paragraph_bigrams(F.col("text")))
    )
    is_license_like = f"2 * size({filter_template_bigrams('own')}) > size(own)"
    license_like_indices = F.expr(
        f"array_compact(transform(paragraphs, (own, at) -> if({is_license_like}, at, NULL)))"
    )
    passages = F.concat(
        bigram_sets(
            F.array_union(F.split("text", SENTENCE_BREAK), F.split("text", r"\n"))
        ),
        "paragraphs",
        _bigrams_per_run(F.col("unbroken")),
        _bigrams_per_run(F.col("bridged")),
        F.array(_union_sets("paragraphs")),
    )
    return (
        prevent_filter_pushdown(texts, "paragraphs")
        .filter(f"size({apply_prefilter('flatten(paragraphs)')}) > 0")
        .withColumn("legal", license_like_indices)
        .withColumns(
            {"unbroken": _find_run_starts(gap=0), "bridged": _find_run_starts(gap=1)}
        )
        .select("doc_id", F.explode(passages).alias("bigrams"))
        .filter(f"size({apply_prefilter('bigrams')}) > 0")
        .filter(
            f"size({filter_template_bigrams('bigrams')}) >= {min_overlap_ratio} * size(bigrams)"
        )
        .withColumn("size", F.size("bigrams").cast("bigint"))
    )


def _find_run_starts(gap: int) -> Column:
    """Return the start index in ``legal`` of each run. A run may skip up to ``gap`` paragraphs."""
    is_run_start = f"place = 0 OR at - legal[place - 1] > {gap + 1}"
    return F.expr(
        f"array_compact(transform(legal, (at, place) -> if({is_run_start}, place, NULL)))"
    )


def _bigrams_per_run(run_starts: Column) -> Column:
    """Return the distinct bigrams of each run of license-like paragraphs listed in ``legal``."""

    def union_run_bigrams(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size("legal"))
        paragraph_indices = F.slice("legal", start + 1, end - start)
        return _union_sets(
            F.transform(paragraph_indices, lambda index: F.col("paragraphs")[index])
        )

    return F.transform(run_starts, union_run_bigrams)


def _to_sql_list(strings: Iterable[str]) -> str:
    return ", ".join(f"'{string}'" for string in ["", *sorted(strings)])


def _build_membership_filter(bigrams: Iterable[str]) -> Callable[[str], str]:
    """Return a function that builds SQL to filter an array to the elements in ``bigrams``.

    Spark optimizes the ``IN`` list into a hash set lookup.
    """
    sql_list = _to_sql_list(bigrams)
    return lambda array_sql: f"filter({array_sql}, bigram -> bigram IN ({sql_list}))"
