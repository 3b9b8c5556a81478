"""Star schema for the ledger, with surrogate keys that are stable across loads.

Each load is a release of ``fct_entries`` with ``dim_date``, ``dim_client`` and ``dim_category``.
Facts are fully refreshed; dimensions are append-only. Id 0 is each dimension's unknown member.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY, ROW_KEY
from cuadre.functions.text import normalize_text
from cuadre.operators.frames import union_all
from cuadre.operators.running import running_totals
from cuadre.operators.skew import hot_key_join
from cuadre.sources.concurrency import run_concurrently
from cuadre.sources.files import NotWrittenError
from cuadre.sources.releases import Release, current_release, new_release
from cuadre.sources.scratch import materialize_wide
from cuadre.staging.ledger import is_sale

FACTS = "fct_entries"


class Dimension(NamedTuple):
    table: str
    id: str
    key: tuple[str, ...]


DATES = Dimension("dim_date", "date_id", ("transaction_date",))
CLIENTS = Dimension("dim_client", "client_id", CLIENT_KEY)
CATEGORIES = Dimension("dim_category", "category_id", ("entry_type", "category"))
DIMENSIONS = (DATES, CLIENTS, CATEGORIES)

_DATE_ID = "year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date)"


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


def load_star(ledger: DataFrame, root: str) -> Release:
    """Load a ledger into the star schema at ``root``, publishing it only after validation.

    Each dimension row records the 1-based number of the load that added it in ``first_load``.
    """
    spark, previous, load_number = ledger.sparkSession, None, 1
    with suppress(NotWrittenError):
        previous = current_release(spark, root)
        load_number = previous.read("load").first().number + 1
    entries = materialize_wide(
        ledger.select(
            *ROW_KEY,
            "entry_type",
            "transaction_date",
            normalize_text("client_name").alias("client_key"),
            normalize_text(
                F.when(is_sale(), F.col("style")).otherwise(F.col("category"))
            ).alias("category"),
            "amount_clp",
        )
    )
    with new_release(spark, root) as release:
        tasks = (
            partial(_extend_dimension, dim, entries, previous, load_number)
            for dim in DIMENSIONS
        )
        tables = dict(
            zip((dim.table for dim in DIMENSIONS), run_concurrently(spark, tasks))
        )
        release.write(
            {**tables, "load": spark.range(load_number, load_number + 1).toDF("number")}
        )
        release.write({FACTS: _build_fact_table(entries, release)})
        _validate_foreign_keys(release)
    return release


def read_denormalized_facts(release: Release) -> DataFrame:
    """Join facts to their dimension attributes and flag clients added after the initial load."""
    attributes = {
        DATES: ["transaction_date"],
        CLIENTS: [
            "client_key",
            "if(client_id = 0, NULL, first_load > 1) AS new_client",
        ],
        CATEGORIES: ["category"],
    }
    denormalized = facts = release.read(FACTS)
    columns = ["workbook_id", "entry_type", "row_num"]
    for dimension, attribute_exprs in attributes.items():
        members = release.read(dimension.table).selectExpr(
            dimension.id, *attribute_exprs
        )
        denormalized = hot_key_join(
            denormalized, members, [dimension.id], ROW_KEY, counted_in=facts
        )
        columns += members.columns
    return denormalized.select(*columns, "amount_clp")


def _extend_dimension(
    dimension: Dimension, entries: DataFrame, previous: Release | None, load: int
) -> DataFrame:
    """Return existing and new members. New ids continue from the max id; dates use YYYYMMDD."""
    new_keys = entries.select(*dimension.key).dropna().distinct()
    if previous:
        existing_members = previous.read(dimension.table)
        new_keys = new_keys.join(existing_members, list(dimension.key), "left_anti")
    else:
        existing_members = entries.sparkSession.range(1).selectExpr(
            f"0 AS {dimension.id}", "1 AS first_load"
        )
    if dimension is DATES:
        with_ids = new_keys.withColumn(dimension.id, F.expr(_DATE_ID))
    else:
        max_id = existing_members.agg(F.max(dimension.id)).first()[0]
        ranked = running_totals(
            new_keys.withColumn("one", F.lit(1)), ["one"], dimension.key, ["one"]
        )
        with_ids = ranked.withColumn(dimension.id, F.col("running_one") + max_id)
    new_members = with_ids.select(
        dimension.id, *dimension.key, F.lit(load).alias("first_load")
    )
    return new_members.unionByName(existing_members, allowMissingColumns=True)


def _build_fact_table(entries: DataFrame, release: Release) -> DataFrame:
    """Look up surrogate keys. Natural keys containing a null map to 0; all others must match."""
    facts = entries
    for dimension in (CLIENTS, CATEGORIES):
        members = release.read(dimension.table).drop("first_load")
        is_unknown = " OR ".join(f"{name} IS NULL" for name in dimension.key)
        facts = hot_key_join(
            facts, members, dimension.key, ROW_KEY, "left", counted_in=entries
        )
        facts = facts.withColumn(
            dimension.id, F.expr(f"if({is_unknown}, 0, {dimension.id})")
        )
    foreign_keys = f"coalesce({_DATE_ID}, 0) AS {DATES.id}", CLIENTS.id, CATEGORIES.id
    return facts.selectExpr(*ROW_KEY, "entry_type", *foreign_keys, "amount_clp")


def _validate_foreign_keys(release: Release) -> None:
    foreign_keys = release.read(FACTS).unpivot(
        [], [dim.id for dim in DIMENSIONS], "name", "id"
    )
    members = union_all(
        release.read(dim.table).selectExpr(
            f"'{dim.id}' AS name", f"{dim.id} AS id", "1 AS member"
        )
        for dim in DIMENSIONS
    )
    violation = (
        foreign_keys.unionByName(members, allowMissingColumns=True)
        .groupBy("name", "id")
        .agg(F.count("member").alias("members"))
        .filter("members <> 1")
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            f"{violation.name} {violation.id} has {violation.members} members"
        )
