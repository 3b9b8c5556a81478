"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Texts are converted to templates in which those three token types become typed placeholders (slots).
Sliding windows over the templates are joined on their hash, and matching windows are merged into
alignments between an item and an offset in a document. An alignment is accepted if its slots are
substituted consistently and it contains at least half a window of fixed words in total. Without
that minimum, any list of names or numbers would match.

Capitalisation may indicate a name or just the start of a sentence, so each text is also matched
without placeholders, which catches copies with different casing. Only built-in Spark functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import null_to_empty, select_texts
from cuadre.operators.skew import hot_key_join
from cuadre.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Scripts written without spaces, and the kana length and voicing marks, which belong to no script.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"ーｰﾞﾟ"
)

# Matches a word, a number with separators, a percent, degree or currency sign, or one letter of a
# script without spaces. Latin letters are listed first to skip the Unicode script lookup.
TOKEN_PATTERN = (
    rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]++"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]|\p{L}\p{M}*+"
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units that take a plural in -s, then symbols, abbreviations and irregular forms.
_COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon pint cup
    second minute hour day week month year degree watt volt cent dollar euro peso rupee
""".split()
UNITS = [
    *_COUNTED_UNITS,
    *(f"{unit}s" for unit in _COUNTED_UNITS),
    *"% ° $ € £ ¥ mm cm km ft mg kg lb lbs oz ml mph kph percent inch inches foot feet yen".split(),
]

# Items with fewer tokens match ordinary prose by chance, unless they have many characters.
MIN_ITEM_TOKENS = 4
LONG_ITEM_CHARACTERS = 30

# A window that occurs more often than this in the benchmark is a common phrase, such as an
# instruction. This affects only the join strategy, never the result.
COMMON_PHRASE_THRESHOLD = 8

_BLOOM_FILTER_WORDS = 1 << 20


def canonicalize(texts: DataFrame, key: str) -> DataFrame:
    """Tokenise ``text`` and return ``key``, the lowercased ``words`` and their ``template``.

    Punctuation and whitespace are dropped. Mixed-case words are treated as names.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when((token != word) & (token != F.upper(token)), NAME)
            .otherwise(word)
        )

    return (
        texts.select(
            key,
            F.regexp_extract_all(null_to_empty("text"), F.lit(TOKEN_PATTERN), 0).alias(
                "tokens"
            ),
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            key,
            "words",
            F.zip_with("tokens", "words", to_template_token).alias("template"),
        )
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    A pair matches if consistent alignments cover ``min_tokens`` tokens on both sides, or the item's
    length if that is shorter. ``matched_tokens`` and ``item_tokens`` report the coverage, and
    ``changed_slots`` counts the slots whose value differs. Items shorter than ``MIN_ITEM_TOKENS``
    must match word for word and have at least ``LONG_ITEM_CHARACTERS`` characters. Null items never
    match. Duplicate rows count once on both sides.
    """
    is_long = F.length(F.array_join("words", "")) >= LONG_ITEM_CHARACTERS
    items = canonicalize(benchmark, "item_id").filter(
        (F.size("words") >= MIN_ITEM_TOKENS) | is_long
    )
    items = items.distinct().withColumn(
        "width", F.least(F.size("words"), F.lit(window_size))
    )
    items = materialize(items)
    widths = [row.width for row in items.select("width").distinct().collect()]

    # Wrap the ids in structs to make joins on them null-safe.
    doc_key = F.struct("doc_id").alias("doc")
    item_key = F.struct("item_id", F.size("words").alias("item_tokens")).alias("item")
    required_tokens = F.least("item.item_tokens", F.lit(min_tokens))
    required_fixed_words = F.least("item.item_tokens", F.lit(window_size)) / 2

    allows_substitution = (F.col("fixed") >= required_fixed_words) & (
        F.col("item.item_tokens") >= MIN_ITEM_TOKENS
    )
    item_windows = materialize(
        _build_token_windows(
            items.withColumn("fixed", _count_fixed_words("template")),
            [item_key, "fixed"],
        )
        .filter(~F.col("typed") | allows_substitution)
        .drop("fixed")
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("position", "pattern", "values")}
        )
    )

    templates = canonicalize(select_texts(docs), "doc_id")
    templates = templates.withColumn("width", F.explode(F.lit(widths or [window_size])))
    candidates = materialize(
        _apply_bloom_filter(_build_token_windows(templates, [doc_key]), item_windows)
    )
    alignments = _alignments(
        _join_candidate_windows(candidates, item_windows, required_tokens).filter(
            "pattern = item_pattern"
        )
    )

    item_positions = F.col("tokens.position")
    doc_positions = F.transform(
        item_positions, lambda position: position + F.col("shift")
    )
    changed_slots = F.filter("tokens", lambda token: token.expected != token.found)
    return (
        alignments.filter(_is_consistent(F.col("tokens")))
        .filter(_count_fixed_words("tokens.kind") >= required_fixed_words)
        .groupBy("doc", "item")
        .agg(
            F.least(
                F.size(_collect_array_union(item_positions)),
                F.size(_collect_array_union(doc_positions)),
            ).alias("matched_tokens"),
            F.max(F.size(changed_slots)).alias("changed_slots"),
        )
        .filter(F.col("matched_tokens") >= required_tokens)
        .select("doc.*", "item.*", "matched_tokens", "changed_slots")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Flag the documents that contain a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``matched_tokens`` and ``changed_slots`` for
    each input row. The last two are maxima over the document's ``find_benchmark_matches`` rows, or
    0 if there are none. Null and empty texts never match, and an empty benchmark flags nothing.
    Rows with the same id, including a null id, get the same result. Other columns are ignored.
    """
    matches = (
        find_benchmark_matches(docs, benchmark, window_size, min_tokens)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return (
        select_texts(docs)
        .join(matches, F.expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "matched_tokens IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(changed_slots, 0) AS changed_slots",
        )
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _count_fixed_words(pattern_col: str) -> Column:
    return F.size(F.filter(pattern_col, lambda token: ~_is_slot(token)))


def _is_mostly_slots(pattern_col: str) -> Column:
    return 2 * _count_fixed_words(pattern_col) < F.size(pattern_col)


def _collect_array_union(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _build_token_windows(
    templates: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Generate sliding windows of ``width`` tokens, with placeholders (``typed``) and without."""
    start_positions = (
        "if(size(words) >= width, sequence(1, size(words) - width + 1), NULL)"
    )
    return (
        templates.withColumn("typed", F.explode(F.lit([False, True])))
        .withColumn("position", F.explode(F.expr(start_positions)))
        .withColumn(
            "pattern", F.expr("slice(if(typed, template, words), position, width)")
        )
        .select(
            *passthrough_cols,
            F.xxhash64("typed", "pattern").alias("key"),
            "position",
            "pattern",
            F.slice("words", F.col("position"), F.col("width")).alias("values"),
            "typed",
        )
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop nearly all windows whose ``key`` is not in ``item_windows`` before any shuffle.

    Uses a blocked Bloom filter, which has no false negatives. Each key sets three bits in one of
    ``_BLOOM_FILTER_WORDS`` words, so the broadcast has at most that many rows regardless of the
    benchmark's size.
    """
    word_index = F.pmod("key", F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (32, 40, 48))
    )
    bloom_filter = item_windows.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) == bit_mask
    )
    return doc_windows.join(F.broadcast(bloom_filter), might_contain).drop(
        "word", "bits", "typed"
    )


def _join_candidate_windows(
    doc_windows: DataFrame, item_windows: DataFrame, required_tokens: Column
) -> DataFrame:
    """Join windows on ``key`` for each document-item pair that may share ``required_tokens``.

    Joining directly on a common phrase would produce the cross product of the documents and items
    that contain it. Common phrases are therefore joined only for pairs that share another window or
    reach the threshold on common phrases alone. Windows that are mostly slots match many lists and
    tables, so they are handled the same way.
    """
    is_common = (F.count("*") > COMMON_PHRASE_THRESHOLD) | F.bool_or(
        _is_mostly_slots("item_pattern")
    )
    common_keys = (
        item_windows.groupBy("key").agg(is_common.alias("is_stock")).filter("is_stock")
    )
    common_keys = materialize(common_keys.select("key"))
    if common_keys.isEmpty():
        return hot_key_join(doc_windows, item_windows, ["key"], ["doc", "position"])
    common_item_windows, rare_item_windows = (
        materialize(
            hot_key_join(
                item_windows, common_keys, ["key"], ["item", "item_position"], how
            )
        )
        for how in ("left_semi", "left_anti")
    )
    rare_hits = hot_key_join(
        doc_windows, rare_item_windows, ["key"], ["doc", "position"]
    )
    common_doc_windows = materialize(
        hot_key_join(
            doc_windows, common_keys, ["key"], ["doc", "position"], "left_semi"
        )
    )
    candidate_pairs = rare_hits.select("doc", "item").union(
        _find_common_phrase_pairs(
            common_doc_windows, common_item_windows, required_tokens
        )
    )
    candidate_windows = hot_key_join(
        materialize(candidate_pairs.distinct()), common_item_windows, ["item"], ["doc"]
    )
    return rare_hits.unionByName(
        candidate_windows.join(common_doc_windows, ["doc", "key"])
    )


def _find_common_phrase_pairs(
    doc_windows: DataFrame, item_windows: DataFrame, required_tokens: Column
) -> DataFrame:
    """Find (``doc``, ``item``) pairs whose common phrases cover ``required_tokens`` of the item.

    Each distinct phrase set is joined to the items once, however many documents share it. Pairs
    that match only on slots are dropped, since they cannot form a valid alignment.
    """
    phrase_sets = doc_windows.groupBy("doc").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    phrase_sets = materialize(phrase_sets.withColumn("phrases", F.xxhash64("keys")))
    phrase_keys = phrase_sets.select(
        "phrases", F.explode("keys").alias("key")
    ).distinct()
    covered_positions = F.expr(
        "sequence(item_position, item_position + size(item_pattern) - 1)"
    )
    item_windows = item_windows.withColumns(
        {"covered": covered_positions, "fixed": _count_fixed_words("item_pattern")}
    )
    candidate_items = (
        hot_key_join(item_windows, phrase_keys, ["key"], ["item"])
        .groupBy("phrases", "item")
        .agg(
            F.size(_collect_array_union("covered")).alias("tokens"),
            F.max("fixed").alias("fixed"),
        )
        .filter((F.col("tokens") >= required_tokens) & (F.col("fixed") > 0))
    )
    return hot_key_join(phrase_sets, candidate_items, ["phrases"], ["doc"]).select(
        "doc", "item"
    )


def _alignments(hits: DataFrame) -> DataFrame:
    """Merge windows that match an item at the same document offset into token-level alignments.

    Windows that are not mostly slots also form a separate alignment, so that an inconsistent
    substitution in a list of values does not hide the copied text next to it.
    """
    tokens = F.transform(
        "pattern",
        lambda kind, index: F.struct(
            (F.col("item_position") + index).alias("position"),
            kind.alias("kind"),
            F.col("item_values")[index].alias("expected"),
            F.col("values")[index].alias("found"),
        ),
    )
    offset = F.col("position") - F.col("item_position")
    grouped_hits = hits.groupBy("doc", "item", "typed", offset.alias("shift"))
    prose_tokens = F.when(~_is_mostly_slots("pattern"), tokens)
    alignments = grouped_hits.agg(
        F.array(_collect_array_union(tokens), _collect_array_union(prose_tokens)).alias(
            "tokens"
        )
    )
    distinct_alignments = (
        "if(size(tokens[0]) = size(tokens[1]), slice(tokens, 1, 1), tokens)"
    )
    return alignments.withColumn("tokens", F.explode(F.expr(distinct_alignments)))


def _is_consistent(tokens: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names stay distinct."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        field_values = F.transform(
            slots, lambda slot: F.array(*(slot[field] for field in fields))
        )
        return F.size(F.array_distinct(field_values))

    slots = F.filter(tokens, lambda token: _is_slot(token.kind))
    name_slots = F.filter(tokens, lambda token: token.kind == NAME)
    has_single_replacement = count_distinct(slots, "expected") == count_distinct(
        slots, "expected", "found"
    )
    return has_single_replacement & (
        count_distinct(name_slots, "expected") == count_distinct(name_slots, "found")
    )
