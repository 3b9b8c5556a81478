"""Salted joins and group aggregates that distribute skewed keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which is not the case when one side was just aggregated on the join key. Salting
distributes the hot key on its own, and also produces a join plan that AQE can split further.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_HOT_KEYS = 16_384

_SALT = "_salt"


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Join ``frame`` to a much smaller ``lookup``, which is replicated ``num_salts`` times.

    The salt is a hash of the ``salt_by`` columns, which should vary within each join key.
    """
    _validate_join_type(how)
    replicated_lookup = _replicate_per_salt(lookup, num_salts)
    return (
        _with_salt(frame, salt_by, num_salts)
        .join(replicated_lookup, [*keys, _SALT], how)
        .drop(_SALT)
    )


def hot_key_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 128,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``frame`` to a ``lookup`` of any size, replicating lookup rows only for hot keys.

    The ``MAX_HOT_KEYS`` most frequent keys get one salt per ``rows_per_salt`` rows, so any other
    key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows. Only this bounded list of hot keys
    is broadcast. Counting keys scans ``frame`` a second time, unless ``counted_in`` provides a
    cheaper DataFrame with the same keys.
    """
    _validate_join_type(how)
    target_types = dict(frame.dtypes)

    def hash_keys(side: DataFrame) -> Column:
        """Hash the join keys, casting first because the hash depends on the data type."""
        side_types = dict(side.dtypes)
        cast_keys = (
            (
                key
                if side_types[key] == target_types[key]
                else F.col(key).try_cast(target_types[key])
            )
            for key in keys
        )
        return F.xxhash64(*cast_keys)

    count_source = frame if counted_in is None else counted_in
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_HOT_KEYS)
    ).cast("int")
    hot_keys = (
        count_source.groupBy(hash_keys(count_source).alias("_hot"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", num_salts.alias("_ways"))
    )

    def add_salt(side: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = side.join(
            F.broadcast(hot_keys), hash_keys(side) == F.col("_hot"), "left"
        )
        return joined.withColumn(_SALT, salt_fn(F.coalesce("_ways", F.lit(1)))).drop(
            "_hot", "_ways"
        )

    salted = add_salt(frame, lambda n: F.pmod(F.hash(*salt_by), n))
    replicated_lookup = add_salt(
        lookup, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )
    return salted.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
    num_salts: int = 256,
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to a window partitioned by ``keys``.

    ``aggregates`` maps each output column to an aggregate function and its input. The function
    must be able to merge its own partial results, like ``sum``, ``min`` or ``max``. Results are
    replicated only for salts present in the data, so this also suits data with mostly small
    groups. Keys must not be null, and ``frame`` is scanned twice.
    """
    salted = _with_salt(frame, salt_by, num_salts)
    partial_aggs = salted.groupBy(*keys, _SALT).agg(
        *(
            agg_fn(input_col).alias(name)
            for name, (agg_fn, input_col) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(final_aggs, [*keys, _SALT]).drop(_SALT)


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return each copy of an unmatched lookup row"
        )


def _replicate_per_salt(lookup: DataFrame, num_salts: int) -> DataFrame:
    """Replicate rows per salt with ``unpivot``, as broadcast size estimates ignore ``explode``."""
    salt_cols = [f"{_SALT}_{salt}" for salt in range(num_salts)]
    wide_lookup = lookup.selectExpr(
        "*", *(f"{salt} AS {name}" for salt, name in enumerate(salt_cols))
    )
    return wide_lookup.unpivot(lookup.columns, salt_cols, "_copy", _SALT).drop("_copy")


def _with_salt(frame: DataFrame, salt_by: Sequence[str], num_salts: int) -> DataFrame:
    """Add a deterministic, hash-based salt so that retried tasks partition rows the same way.

    ``coalesce`` marks it non-nullable; otherwise the join would recompute it for a null filter.
    """
    return frame.withColumn(
        _SALT, F.coalesce(F.pmod(F.hash(*salt_by), F.lit(num_salts)), F.lit(0))
    )
