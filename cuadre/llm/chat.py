"""Format conversations as prefix trees, so that shared leading turns are emitted only once.

Each turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Roles and texts are
reversibly escaped by inserting a backslash before each backslash and after the ``<`` of each
control string.

Conversations with the same first turn form a tree, whose tokens are laid out depth-first. Each turn
belongs to the *branch* of the lowest ``conv_id`` that contains it. A branch occupies a contiguous
token range and is followed by its child branches, latest fork first. Offsets can therefore be
computed as a running total over branches, and no task holds a whole tree in memory.

The layout is computed from hashes and token counts only. Each text is then shuffled once, to join
it to its tree node, and tokenised again after the join. Tokens are thus never shuffled or
materialized, and even a single very large conversation is formatted by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import slice_batches
from cuadre.llm.corpus import null_to_empty
from cuadre.llm.tokens import BYTE_TOKENIZER, ENCODE_BYTES, Encoder, broadcast_encoder
from cuadre.operators.frames import broadcast_if_small
from cuadre.operators.running import running_totals
from cuadre.operators.skew import hot_key_join
from cuadre.sources.scratch import materialize, materialize_wide

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
TRAINED_ROLE = "assistant"

# A turn's join key: two 64-bit hashes of (role, text) and one of (conv_id, turn).
_CONTENT_HASH_COLUMNS = ["high", "low"]
_TURN_KEY = ["slot", *_CONTENT_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTrees:
    """Formatted conversations. Intervals are ``start`` and ``end`` token offsets within a tree.

    ``turns`` has one row per tree node: ``tree_id``, ``start``, ``branch``, ``branch_start``,
    ``input_ids``, ``position_ids`` (relative to the start of the conversation), ``loss_mask``,
    ``ancestors`` (the intervals it attends to besides itself) and ``conversations`` (how many share
    the turn, for loss weighting). ``shared_turns`` is the subset with ``conversations > 1``.
    ``paths`` maps each ``conv_id`` to its ``tree_id`` and ``intervals``.
    """

    turns: DataFrame
    shared_turns: DataFrame
    paths: DataFrame

    @classmethod
    def from_stored(cls, turns: DataFrame, paths: DataFrame) -> ChatTrees:
        """Rebuild the trees from saved ``turns`` and ``paths`` tables."""
        return cls(turns, turns.filter("conversations > 1"), paths)


def escape(text: Column) -> Column:
    """Escape backslashes, template control strings and the ``<|`` prefix of special tokens."""
    return F.regexp_replace(text, r"\\|(?<=<)(?:/?turn>|text>|\|)", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chats(
    turns: DataFrame, tokenizer: str = BYTE_TOKENIZER, forests: int = 1
) -> ChatTrees:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a lossless tokenizer.

    The loss mask selects assistant text only. Conversations are hashed into ``forests`` buckets and
    share prefixes only within a bucket, which shrinks the largest tree by about that factor.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role and text (nulls treated as empty). Rows with a null ``conv_id`` are dropped, other columns
    are ignored, and empty input produces no trees. ``turns`` is read more than once and must not
    change until the formatted turns have been saved.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer)
    turns = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            "turn",
            null_to_empty("role"),
            null_to_empty("text"),
        )
        .filter("conv_id IS NOT NULL")
        .withColumn("slot", F.xxhash64("conv_id", "turn"))
        .withColumns(
            {
                name: F.xxhash64(F.lit(name), "role", "text")
                for name in _CONTENT_HASH_COLUMNS
            }
        )
    )
    duplicate_keys = turns.groupBy("slot").count().filter("count > 1").select("slot")
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    unique_turns = turns.join(duplicate_keys, "slot", "left_anti")
    tied_turns = turns.join(duplicate_keys, "slot", "left_semi")

    sortable_turns = unique_turns.unionByName(
        tied_turns.withColumn("tie_break", F.array("role", "text")), True
    )
    hashed_turns = materialize_wide(
        _with_prefix_hashes(
            materialize_wide(_count_turn_tokens(sortable_turns, encoder)), forests
        )
    )
    nodes = materialize_wide(_build_tree_nodes(hashed_turns))
    paths = materialize_wide(_build_conversation_paths(hashed_turns, nodes))

    texts = unique_turns.select(*_TURN_KEY, "role", "text").union(
        tied_turns.select(*_TURN_KEY, "role", "text").distinct()
    )
    positioned_nodes = materialize_wide(_with_tree_positions(nodes, paths))
    tree_turns = hot_key_join(positioned_nodes, texts, _TURN_KEY, ["start"]).drop(
        *_TURN_KEY
    )
    shared_turns = tree_turns.filter("conversations > 1")
    return ChatTrees(
        _tokenize_turns(tree_turns, encoder),
        _tokenize_turns(shared_turns, encoder),
        paths,
    )


def decode_chats(trees: ChatTrees, tokenizer: str = BYTE_TOKENIZER) -> DataFrame:
    """Decode the tokens on each conversation's path back into its turns.

    Returns ``conv_id``, ``start`` (the sort key), ``role``, ``text``, ``loss_text`` (the text
    selected by the loss mask) and ``formatted_chars`` (the length of the rendered turn). Only
    shared turns are joined to the paths, since any other turn's ``branch`` is its ``conv_id``.
    """
    encoder = broadcast_encoder(trees.turns.sparkSession, tokenizer)
    unshared_turns = _decode_turns(
        trees.turns.filter("conversations = 1"), ["branch", "start"], encoder
    )
    join_keys = ["tree_id", "branch_start"]
    intervals = F.inline("intervals").alias("branch_start", "end")
    shared_turns = hot_key_join(
        trees.paths.select("conv_id", "tree_id", intervals),
        _decode_turns(trees.shared_turns, [*join_keys, "start"], encoder),
        join_keys,
        ["conv_id"],
    )
    turn_pattern = f"(?s)\\A{TURN}(.*?){TEXT}(.*){END}\\z"
    return (
        unshared_turns.withColumnRenamed("branch", "conv_id")
        .unionByName(shared_turns.filter("start < end").drop(*join_keys, "end"))
        .select(
            "conv_id",
            "start",
            unescape(F.regexp_extract("whole", turn_pattern, 1)).alias("role"),
            unescape(F.regexp_extract("whole", turn_pattern, 2)).alias("text"),
            unescape(F.col("trained")).alias("loss_text"),
            F.length("whole").alias("formatted_chars"),
        )
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of ``decode_chats`` output for auditing.

    ``turns_sha256`` covers each role and text followed by a newline, and ``loss_sha256`` covers the
    text selected by the loss mask. Turns are hashed incrementally, so a whole conversation is never
    held in memory.
    """

    def summarise_conversation(conv_id: int, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            turns_hash.update(f"{row['role']}\n{row['text']}\n".encode())
            loss_hash.update(row["loss_text"].encode())
            n_turns += 1
            loss_chars += len(row["loss_text"])
            formatted_chars += row["formatted_chars"]
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        summaries = (
            summarise_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return sorted_turns.mapInArrow(summarise_partition, schema)


def _with_prefix_hashes(token_counts: DataFrame, forests: int) -> DataFrame:
    """Add each turn's token ``position`` and a ``prefix`` hash of its conversation up to that turn.

    The hash is four running sums of 32-bit per-turn hashes, so like the position it can be computed
    in chunks.
    """
    order_by = [F.isnull("turn"), "turn", "tie_break", "number"]
    numbered_turns = running_totals(
        token_counts.withColumn("one", F.lit(1)), ["conv_id"], order_by, ["one"]
    )
    forest_id = F.pmod(F.xxhash64("conv_id"), F.lit(forests))
    hash_terms = {
        name: F.shiftright(
            F.xxhash64(F.lit(name), forest_id, "running_one", *_CONTENT_HASH_COLUMNS),
            32,
        )
        for name in "abcd"
    }
    hashed_turns = numbered_turns.select(
        "conv_id", *_TURN_KEY, "tokens", "running_one"
    ).withColumns(hash_terms)
    return running_totals(
        hashed_turns, ["conv_id"], ["running_one"], ["tokens", *hash_terms]
    ).select(
        "conv_id",
        *_TURN_KEY,
        "tokens",
        F.expr("running_tokens - tokens AS position"),
        F.struct(*(f"running_{name}" for name in hash_terms)).alias("prefix"),
    )


def _build_tree_nodes(hashed_turns: DataFrame) -> DataFrame:
    """Merge turns with the same prefix into nodes, keeping one join key to look up the text."""
    return hashed_turns.groupBy(
        "prefix", "position", "tokens", *_CONTENT_HASH_COLUMNS
    ).agg(
        F.min("slot").alias("slot"),
        F.min("conv_id").alias("branch"),
        F.count("*").alias("conversations"),
    )


def _build_conversation_paths(hashed_turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute branch offsets and each conversation's token interval in every branch it traverses.

    Traversing ``k`` branches requires about ``k * k / 2`` input rows, so the collected lists stay
    short even for very large trees and conversations.
    """
    shared_branches = nodes.filter("conversations > 1").select("prefix", "branch")
    branch_paths = materialize(
        hot_key_join(hashed_turns, shared_branches, ["prefix"], ["conv_id"], "left")
        .groupBy("conv_id", F.coalesce("branch", "conv_id").alias("branch"))
        .agg(F.min("position").alias("fork"), F.sum("tokens").alias("tokens"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("fork", "branch", "tokens"))).alias(
                "hops"
            )
        )
    )
    branches = branch_paths.filter("element_at(hops, -1).branch = conv_id").selectExpr(
        "conv_id AS branch",
        "hops[0].branch AS tree_id",
        "transform(hops, hop -> struct(-hop.fork, hop.branch)) AS depth_first",
        "element_at(hops, -1).tokens AS tokens",
    )
    branch_offsets = running_totals(
        branches, ["tree_id"], ["depth_first"], ["tokens"]
    ).selectExpr("branch", "tree_id", "running_tokens - tokens AS start")
    interval = F.struct("start", (F.col("start") + F.col("tokens")).alias("end"))
    return (
        hot_key_join(
            branch_paths.select("conv_id", F.inline("hops")),
            branch_offsets,
            ["branch"],
            ["conv_id"],
        )
        .groupBy("conv_id", "tree_id")
        .agg(F.sort_array(F.collect_list(interval)).alias("intervals"))
    )


def _with_tree_positions(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each turn's ``tree_id``, ``branch_start``, ``start`` and ``ancestors``."""
    path_tokens = (
        "aggregate(intervals, 0L, (total, part) -> total + part.end - part.start)"
    )
    clipped_intervals = "transform(intervals, part -> struct(part.start AS start, least(part.end, start) AS end))"
    return (
        hot_key_join(
            nodes,
            paths.withColumnRenamed("conv_id", "branch"),
            ["branch"],
            ["position"],
        )
        .withColumn("branch_start", F.element_at("intervals", -1)["start"])
        .withColumn(
            "start", F.expr(f"element_at(intervals, -1).end - {path_tokens} + position")
        )
        .withColumn(
            "ancestors",
            F.expr(f"filter({clipped_intervals}, part -> part.start < part.end)"),
        )
        .drop("prefix", "intervals", "tokens")
    )


def _tokenize_turn_parts(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
    """Yield each turn's header, text and footer ids, tokenised separately for an exact loss mask."""
    roles = batch["role"].to_pylist()
    footer_ids = encoder.ids(END)
    header_ids = {role: encoder.ids(f"{TURN}{role}{TEXT}") for role in set(roles)}
    encoded_texts = encoder.encode(batch["text"])
    text_ids = encoded_texts.values.to_numpy()
    for role, (start, end) in zip(roles, pairwise(encoded_texts.offsets.to_pylist())):
        yield header_ids[role], text_ids[start:end], footer_ids


def _map_escaped_turns(
    turns: DataFrame, batch_fn: Callable, added_schema: str
) -> DataFrame:
    """Escape ``role`` and ``text``, then replace them with the columns returned by ``batch_fn``."""
    passthrough_schema = turns.drop("role", "text").schema.toNullable()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | batch_fn(batch)
            )

    escaped_turns = turns.withColumns(
        {name: escape(F.col(name)) for name in ("role", "text")}
    )
    return escaped_turns.mapInArrow(
        map_partition, f"{passthrough_schema.toDDL()}, {added_schema}"
    )


def _count_turn_tokens(turns: DataFrame, encoder: Broadcast[Encoder]) -> DataFrame:
    """Count each turn's ``tokens`` and add a unique ``number`` to distinguish duplicate rows."""

    def count_tokens(batch: pa.RecordBatch) -> dict:
        return {
            "tokens": [
                sum(map(len, parts))
                for parts in _tokenize_turn_parts(batch, encoder.value)
            ]
        }

    token_counts = _map_escaped_turns(turns, count_tokens, "tokens bigint")
    return token_counts.withColumn("number", F.monotonically_increasing_id())


def _tokenize_turns(tree_turns: DataFrame, encoder: Broadcast[Encoder]) -> DataFrame:
    """Tokenise turns that have a tree position and text into rows of ``ChatTrees.turns``."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        input_ids, loss_masks = [], []
        for role, parts in zip(
            batch["role"].to_pylist(), _tokenize_turn_parts(batch, encoder.value)
        ):
            input_ids.append(np.concatenate(parts, dtype=np.int32))
            loss_masks.append(
                np.repeat([False, role == TRAINED_ROLE, False], list(map(len, parts)))
            )
        return {
            "input_ids": pa.array(input_ids, pa.list_(pa.int32())),
            "loss_mask": pa.array(loss_masks, pa.list_(pa.bool_())),
        }

    return _map_escaped_turns(
        tree_turns, encode_batch, "input_ids array<int>, loss_mask array<boolean>"
    ).selectExpr(
        "tree_id",
        "start",
        "branch",
        "branch_start",
        "input_ids",
        "sequence(position, position + size(input_ids) - 1) AS position_ids",
        "loss_mask",
        "ancestors",
        "conversations",
    )


def _decode_turns(
    turns: DataFrame, passthrough_cols: list[str], encoder: Broadcast[Encoder]
) -> DataFrame:
    """Decode each turn's full text (``whole``) and the part its loss mask selects (``trained``).

    ``passthrough_cols`` are copied to the output and must be bigint columns.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_ids = batch["input_ids"]
            flat_ids = input_ids.values.to_numpy()
            offsets = input_ids.offsets.to_numpy()
            loss_indices = np.flatnonzero(
                batch["loss_mask"].values.to_numpy(zero_copy_only=False)
            )
            loss_offsets = np.searchsorted(loss_indices, offsets)
            yield (
                batch.select(passthrough_cols)
                .append_column("whole", encoder.value.decode(flat_ids, offsets))
                .append_column(
                    "trained",
                    encoder.value.decode(flat_ids[loss_indices], loss_offsets),
                )
            )

    schema = (
        ", ".join(f"{name} bigint" for name in passthrough_cols)
        + ", whole string, trained string"
    )
    return turns.select(*passthrough_cols, "input_ids", "loss_mask").mapInArrow(
        decode_partition, schema
    )
