"""Fuzzy matching of strings at edit distance 1 without a cross join.

Uses the symmetric delete algorithm: two strings one edit apart become equal after deleting a
character from one or both. Each string is indexed by its own hash and the hash of each deletion
variant, and only strings that share a hash are compared. Bucket size is bounded by the alphabet
and the string length, not by the size of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.sources.scratch import materialize


def find_single_edit_pairs(
    frame: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return row pairs in each group whose strings are one edit apart, as structs ``a`` and ``b``.

    An edit is an insertion, deletion, substitution or adjacent transposition. ``a`` is the row
    whose string sorts first. Values of ``text_col`` must be unique within each group.
    """
    # Shuffle ids instead of strings in the large self-join; checkpointing keeps the ids stable.
    with_ids = materialize(frame.withColumn("_id", F.monotonically_increasing_id()))

    def build_side(name: str) -> DataFrame:
        return with_ids.select(
            F.col("_id").alias(f"{name}_id"), F.struct(*frame.columns).alias(name)
        )

    pairs = (
        _find_candidate_pairs(with_ids, keys, text_col)
        .join(build_side("x"), "x_id")
        .join(build_side("y"), "y_id")
    )
    x, y = F.col("x"), F.col("y")
    for key in keys:
        pairs = pairs.filter(x[key].eqNullSafe(y[key]))
    is_ordered = x[text_col] < y[text_col]
    return pairs.filter(_is_single_edit(x[text_col], y[text_col])).select(
        F.when(is_ordered, x).otherwise(y).alias("a"),
        F.when(is_ordered, y).otherwise(x).alias("b"),
    )


def _find_candidate_pairs(
    frame: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return id pairs whose hashes match after deleting the characters at ``x_cut`` and ``y_cut``.

    Any deletion within a run of repeated characters gives the same string, so each run is indexed
    once, as the position range ``[cut, end)``.
    """
    text = F.col(text_col)
    positions = F.sequence(F.lit(0), F.length(text_col) + 1)
    run_boundaries = F.filter(
        positions,
        lambda pos: (pos <= 1) | (_char_at(text, pos) != _char_at(text, pos - 1)),
    )
    runs = "arrays_zip(slice(edges, 1, size(edges) - 1), slice(edges, 2, size(edges)))"
    deletions = frame.withColumn("edges", run_boundaries).selectExpr(
        "*", f"inline({runs}) AS (cut, end)"
    )
    variant_hash = F.xxhash64(*keys, _delete_char_at(text, F.col("cut")))
    # Force a sort-merge join: Spark's size estimate ignores exploded rows and could trigger a broadcast.
    deletion_index = deletions.select(
        variant_hash.alias("hash"), "_id", "cut", "end"
    ).hint("merge")
    x, y = (
        deletion_index.toDF("hash", f"{side}_id", f"{side}_cut", f"{side}_end")
        for side in "xy"
    )
    is_insertion = "x_cut = 0 AND y_cut > 0"
    is_substitution_or_transposition = (
        "x_cut > 0 AND y_cut <= x_end AND x_cut < y_end AND x_id < y_id"
    )
    return (
        x.join(y, "hash")
        .filter(f"({is_insertion}) OR ({is_substitution_or_transposition})")
        .drop("hash")
    )


def _is_single_edit(x: Column, y: Column) -> Column:
    """Verify a candidate against the actual strings. Exactly one candidate per true pair passes."""
    x_pos, y_pos = F.col("x_cut"), F.col("y_cut")
    is_transposition = (x_pos > 0) & (y_pos == F.col("x_end"))
    is_valid_edit = ~is_transposition | (_char_at(x, x_pos) == _char_at(y, y_pos))
    return is_valid_edit & (_delete_char_at(x, x_pos) == _delete_char_at(y, y_pos))


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the string unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _char_at(text: Column, position: Column) -> Column:
    return F.substr(text, position, F.lit(1))
