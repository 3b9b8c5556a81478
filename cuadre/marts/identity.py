"""Client contact validation, contact history and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY, ROW_KEY, TATTOOS
from cuadre.functions.contacts import CONTACT_KINDS
from cuadre.functions.text import choose, has_words
from cuadre.marts.clients import client_profiles
from cuadre.marts.facts import filter_dated_entries, filter_sales_with_client
from cuadre.operators.components import connected_components
from cuadre.operators.frames import prevent_filter_pushdown
from cuadre.operators.skew import hot_key_join
from cuadre.operators.typos import find_single_edit_pairs
from cuadre.policy import LOYAL_VISITS
from cuadre.sources.scratch import materialize


def validate_contacts(sales: DataFrame) -> DataFrame:
    """Return each national ID, phone and email from tattoo sessions, with invalid values nulled."""
    contacts = _extract_contacts(sales, ROW_KEY, list(CONTACT_KINDS))
    return contacts.withColumn("contact", F.when(F.col("is_valid"), F.col("contact")))


def build_contact_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of client phones and emails, with numbered versions.

    For sessions on the same day, the last row in the sheet takes precedence. Blank or invalid
    contacts do not close a version, and ``valid_to`` is null for the current version.
    """
    history_window = Window.partitionBy(*CLIENT_KEY, "kind").orderBy("valid_from")
    sessions = filter_dated_entries(filter_sales_with_client(sales)).withColumnRenamed(
        "transaction_date", "valid_from"
    )
    return (
        _extract_contacts(
            sessions, [*CLIENT_KEY, "valid_from", "row_num"], ["phone", "email"]
        )
        .filter("is_valid")
        .groupBy(*CLIENT_KEY, "kind", "valid_from")
        .agg(F.max_by("contact", "row_num").alias("contact"))
        .withColumn("previous", F.lag("contact").over(history_window))
        .filter("contact IS DISTINCT FROM previous")
        .select(
            *CLIENT_KEY,
            "kind",
            F.row_number().over(history_window).alias("version"),
            "contact",
            "valid_from",
            F.lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def find_name_variants(sales: DataFrame) -> DataFrame:
    """Find pairs of clients in the same workbook whose names have an edit distance of one."""
    clients = client_profiles(sales).select(*CLIENT_KEY, "visits")
    return find_single_edit_pairs(clients, ["workbook_id"], "client_key").selectExpr(
        "a.workbook_id",
        "a.client_key AS key_a",
        "b.client_key AS key_b",
        "a.visits AS visits_a",
        "b.visits AS visits_b",
    )


def resolve_identities(sales: DataFrame, min_visits: int = LOYAL_VISITS) -> DataFrame:
    """Map each client to an identity: the set of names transitively linked by shared contacts.

    The identity key is the smallest client key in the set. Loyalty is based on total visits
    across all of the identity's names.
    """
    components = connected_components(_build_contact_edges(sales), ["workbook_id"])
    clients = materialize(
        client_profiles(sales)
        .join(
            components.withColumnRenamed("node", "client_key"), list(CLIENT_KEY), "left"
        )
        .select(
            *CLIENT_KEY,
            F.coalesce("root", "client_key").alias("identity_key"),
            "visits",
        )
    )
    identity_cols = ["workbook_id", "identity_key"]
    merged_identities = (
        clients.groupBy(*identity_cols)
        .agg(F.count("*").alias("names"), F.sum("visits").alias("all_visits"))
        .filter("names > 1")
    )
    return (
        hot_key_join(clients, merged_identities, identity_cols, ["client_key"], "left")
        .selectExpr(
            *CLIENT_KEY,
            "identity_key",
            "coalesce(names, 1) AS name_count",
            "coalesce(all_visits, visits) AS identity_visits",
        )
        .withColumn("is_loyal", F.col("identity_visits") >= min_visits)
    )


def _extract_contacts(
    sales: DataFrame, id_cols: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Unpivot, normalize and validate non-blank contacts, with one row per session and ``kind``."""
    kind = F.col("kind")
    raw_contact = F.col("typed")
    contact = F.col("contact")
    normalized = choose(
        kind, {name: CONTACT_KINDS[name].normalise(raw_contact) for name in kinds}
    )
    is_valid = choose(
        kind, {name: CONTACT_KINDS[name].is_valid(contact) for name in kinds}
    )
    contact_cols = [F.col(f"client_{name}").alias(name) for name in kinds]
    contacts = (
        sales.filter(F.col("business_line") == TATTOOS.entry_type)
        .unpivot(list(id_cols), contact_cols, "kind", "typed")
        .filter(has_words(raw_contact))
        .select(*id_cols, "kind", normalized.alias("contact"))
    )
    return prevent_filter_pushdown(contacts, "contact").withColumn("is_valid", is_valid)


def _build_contact_edges(sales: DataFrame) -> DataFrame:
    """Link clients that share a contact to the smallest client key among them.

    This keeps the edge count linear instead of generating all pairs.
    """
    contact_key = ["workbook_id", "kind", "contact"]
    contacts = _extract_contacts(
        filter_sales_with_client(sales), [*CLIENT_KEY, "row_num"], list(CONTACT_KINDS)
    )
    valid_contacts = materialize(contacts.filter("is_valid"))
    shared_contacts = (
        valid_contacts.groupBy(*contact_key)
        .agg(
            F.min("client_key").alias("neighbour"),
            F.max("client_key").alias("greatest"),
        )
        .filter("neighbour < greatest")
    )
    edges = hot_key_join(valid_contacts, shared_contacts, contact_key, ["row_num"])
    return edges.selectExpr("workbook_id", "client_key AS node", "neighbour")
