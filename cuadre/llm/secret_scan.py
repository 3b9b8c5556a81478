"""Finding credentials: three fixed patterns, and any long token that reads like a random string.

Whether it does is the log-likelihood ratio of two first-order Markov models over characters, one
trained on random strings and one on ordinary identifiers. Everything runs as built-in functions.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.corpus import null_to_empty, select_texts

RANDOM = "random"

# What each kind of span looks like, in the order that spans with the same start are listed in.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    RANDOM: r"[A-Za-z0-9+/_-]{16,}",
}
MIN_ASSIGNED_CHARACTERS = 6

# State 0 stands for the start of a string and for every character that is not listed.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Common words of source code, so that identifiers count as ordinary in a corpus of any language.
CODE_WORDS = """
    abstract access account action adapter address application argument array attribute author
    backup binary block buffer build button cache callback change check child class client close
    column command compare component config connection content context convert copy count create
    current custom database debug default delete display document element empty enable encode
    engine equal error event exception execute export expression factory field file filter find
    format frame function get global group handler hash header helper image import index input
    insert instance item job join json key label layout length level library limit link list load
    local lock logger lookup manager mapping match maximum memory message method model module name
    network next node null number object offset option output override package parameter parse path
    point position print process project property provider proxy public query queue range read
    record remove request resource response result return row save schema search select server
    service session set size source split start status stream string support switch sync system
    table target task template test text thread timeout type update user util validate value
    version view widget window with worker wrapper write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """For every pair of states, how much likelier the step is in a random string, in nats."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def step(walk: Column, state: Column) -> Column:
            total = walk.total + table[walk.state * _NUM_STATES + state]
            return F.struct(state.alias("state"), total.alias("total"))

        start = F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("total"))
        return F.aggregate(_encode_states(value), start, step).total


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.05
) -> RandomnessModel:
    """Fit both models on rows of ``value`` and ``is_random``, skipping those with a null.

    Each step's frequency is mixed with ``smoothing`` of the uniform distribution. A state that a
    model has never left is wholly uniform, so without samples every ratio is 0.
    """
    steps = (
        samples.select("is_random", _encode_states(F.col("value")).alias("states"))
        .dropna()
        .withColumn("before", F.array_prepend("states", 0))
        .select("is_random", F.inline(F.arrays_zip("before", "states")))
        .dropna()
    )
    counted = steps.groupBy("is_random", "before", "states").count().collect()
    counts = Counter({row[:3]: row[3] for row in counted})
    totals = Counter()
    for (is_random, before, _), count in counts.items():
        totals[is_random, before] += count

    def chance(is_random: bool, before: int, after: int) -> float:
        seen = counts[is_random, before, after] + 1 / _NUM_STATES
        return (1 - smoothing) * seen / (
            totals[is_random, before] + 1
        ) + smoothing / _NUM_STATES

    pairs = (divmod(number, _NUM_STATES) for number in range(_NUM_STATES**2))
    ratios = (math.log(chance(True, *pair) / chance(False, *pair)) for pair in pairs)
    return RandomnessModel(tuple(round(ratio, 4) for ratio in ratios))


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 500, per_document: int = 50
) -> DataFrame:
    """Labelled samples for a corpus that comes with none, ``per_document`` of each label.

    Ordinary ones join words of at most ``max_documents`` documents, code words and numbers in the
    usual styles of identifiers. Random ones are digests in the usual alphabets of keys.
    """
    texts = select_texts(docs)
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    own_words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,}"), 0)
    seeds = (
        texts.join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("doc_id", F.array_append(own_words, CODE_WORDS[0]).alias("words"))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(per_document))))
    )

    def roll(purpose: str, sides: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", "draw", F.lit(purpose)), sides).cast("int")

    def pick(purpose: str, options: Column) -> Column:
        return options[roll(purpose, F.size(options))]

    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    parts = seeds.select(
        "doc_id",
        "draw",
        *(pick(name, F.col("words")).alias(name) for name in ("a", "b")),
        *(pick(name, code_words).alias(name) for name in ("c", "d")),
        roll("number", F.lit(10**8)).cast("string").alias("number"),
        F.sha2(F.concat_ws(":", "doc_id", "draw"), 256).alias("digest"),
    ).withColumn("encoded", F.rtrim(F.base64(F.unhex("digest")), F.lit("=")))
    identifiers = F.expr("""array(
        a || b, c || d, a || initcap(b), c || initcap(d), initcap(c) || initcap(d),
        concat_ws('_', a, c, d), concat_ws('-', c, a, number), concat_ws('/', a, c, number),
        upper(a || b), upper(concat_ws('_', c, d)), c || left(number, 2) || initcap(d), number
    )""")
    keys = F.expr("""array(
        digest, upper(digest), encoded, translate(encoded, '+/', '-_'),
        translate(encoded, '+/', ''), upper(translate(encoded, '+/', '')),
        lower(translate(encoded, '+/', ''))
    )""")
    labelled = pick("style", identifiers), F.lit(False), pick("key", keys), F.lit(True)
    return parts.select(F.stack(F.lit(2), *labelled).alias("value", "is_random"))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_ratio: float = 8.0
) -> DataFrame:
    """``doc_id`` and the ``spans`` of its whole text, ordered by start and then kind.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive) and the ``ratio`` of
    its secret part. Each kind matches leftmost without overlap, and an assignment of too short a
    value is dropped. A ``random`` span needs ``min_ratio`` and must not lie inside another span.
    Null and empty texts have no spans, repeated rows give one row, a null id is reported as such,
    and other columns are ignored. Only the matches are shuffled, never the texts.
    """
    found = select_texts(docs).withColumns(
        {
            kind: F.regexp_extract_all("text", F.lit(PATTERNS[kind]), 0)
            for kind in PATTERNS
        }
    )
    matches = F.concat(
        *(_find_matches(kind, rank) for rank, kind in enumerate(PATTERNS))
    )
    row = ["doc_id", "text_hash"]
    rows = found.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), matches.alias("matches")
    )

    assigned = F.regexp_extract("value", PATTERNS["assign"], 2)
    in_kind = Window.partitionBy(*row, "rank").orderBy("index")
    in_text = Window.partitionBy(*row).orderBy("start", "rank")
    earlier = in_text.rowsBetween(Window.unboundedPreceding, -1)
    is_valid = F.length("secret") >= MIN_ASSIGNED_CHARACTERS
    is_news = (F.col("ratio") >= min_ratio) & (
        F.col("end") > F.coalesce("covered", F.lit(0))
    )
    span = F.struct(
        "start", "rank", F.struct("kind", "start", "end", "ratio").alias("span")
    )
    kept = F.when(is_valid & ((F.col("kind") != RANDOM) | is_news), span)
    return (
        rows.dropDuplicates(row)
        .select(*row, F.inline_outer("matches"))
        .withColumn("end", F.sum("advance").over(in_kind))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "secret",
            F.when(F.col("kind") == "assign", assigned).otherwise(F.col("value")),
        )
        .withColumn("covered", F.max(F.when(is_valid, F.col("end"))).over(earlier))
        .withColumn("ratio", model.log_likelihood_ratio(null_to_empty("secret")))
        .groupBy(*row)
        .agg(F.sort_array(F.collect_list(kept))["span"].alias("spans"))
        .drop("text_hash")
    )


def _find_matches(kind: str, rank: int) -> Column:
    """A kind's matches, each with its ``advance`` from the end of the one before to its own."""
    gaps = F.slice(F.split("text", PATTERNS[kind]), 1, F.size(kind))
    described = F.transform(
        gaps,
        lambda gap, index: F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            index.alias("index"),
            F.col(kind)[index].alias("value"),
            (F.length(gap) + F.length(F.col(kind)[index])).alias("advance"),
        ),
    )
    return F.when(F.size(kind) > 0, described).otherwise(F.array())


def _encode_states(value: Column) -> Column:
    characters = F.regexp_extract_all(value, F.lit("(?s)."), 0)
    return F.transform(
        characters, lambda character: F.instr(F.lit(ALPHABET), character)
    )
