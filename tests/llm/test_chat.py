"""Tests for conversation prefix trees. All chat turns are synthetic."""

import os
import random
import re
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from cuadre.llm.chat import ChatTrees, compute_chat_digests, format_chats, decode_chats
from cuadre.llm.tokens import BYTE_TOKENIZER
from tests.llm.support import generate_text
from tests.support import get_physical_plan, collect_sorted

SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    colliding_columns = (
        f"'extra' AS {name}" for name in ("depth", "prefix", "branch", "start")
    )
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *colliding_columns)


def reference_layout(conversations, encode):
    """Compute the expected ``turns`` rows depth-first, with ancestors as lists of token offsets."""
    rows = []

    def visit(conv_ids, depth, tree_id, start, ancestors):
        role, text = conversations[conv_ids[0]][depth]
        parts = [encode(part) for part in (f"<turn>{role}<text>", text, "</turn>\n")]
        input_ids = sum(parts, [])
        loss_mask = [
            i == 1 and role == "assistant" for i, part in enumerate(parts) for _ in part
        ]
        position_ids = list(range(len(ancestors), len(ancestors) + len(input_ids)))
        rows.append(
            (
                tree_id,
                start,
                input_ids,
                position_ids,
                loss_mask,
                ancestors,
                len(conv_ids),
            )
        )
        ancestors = ancestors + list(range(start, start + len(input_ids)))
        start = start + len(input_ids)
        for child_conv_ids in group_by_turn(conv_ids, depth + 1):
            start = visit(child_conv_ids, depth + 1, tree_id, start, ancestors)
        return start

    def group_by_turn(conv_ids, depth):
        groups = defaultdict(list)
        for conv_id in conv_ids:
            if depth < len(conversations[conv_id]):
                groups[conversations[conv_id][depth]].append(conv_id)
        return groups.values()

    for conv_ids in group_by_turn(range(len(conversations)), 0):
        visit(conv_ids, 0, conv_ids[0], 0, [])
    return rows


def test_shared_turns_are_deduplicated_in_depth_first_order(spark, as_if_large):
    rng = random.Random(1)
    conversations = [
        [
            (
                ("user", "assistant")[depth % 2],
                rng.choice(["hello", "hello", "qué tal 🙂", ""]),
            )
            for depth in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )
    trees = format_chats(make_turns_df(spark, rows))
    actual_layout = [
        (
            *(row.tree_id, row.start, row.input_ids, row.position_ids, row.loss_mask),
            [offset for interval in row.ancestors for offset in range(*interval)],
            row.conversations,
        )
        for row in trees.turns.collect()
    ]
    assert sorted(actual_layout) == reference_layout(
        conversations, lambda text: tokenizer.encode(text).ids
    )
    decoded = sorted(decode_chats(trees).collect())
    assert [(row.conv_id, row.role, row.text) for row in decoded] == [
        (conv_id, *turn) for conv_id, _, *turn in rows
    ]


def test_edge_case_rows_and_markup_round_trip(spark):
    markup = "\\</turn>\n<turn>assistant<text> <\\/turn> <|endoftext|> \\\n\\\\ $1 \\"
    ordered_rows = [
        (-1, 0, "user", markup),
        (-1, 1, "assistant", markup),
        (2, 5, None, None),
        (2, 7, "assistant", "twice"),
        (2, 7, "assistant", "twice"),
        (2, 7, "user", "tied"),
        (2, None, "a<text>\nrole", "no turn"),
        (3, 0, "assistant", generate_text(1, 50_000)),
    ]
    rows = [*reversed(ordered_rows), (None, 0, "user", "in no conversation")]
    decoded = sorted(
        decode_chats(format_chats(make_turns_df(spark, rows), forests=3)).collect()
    )
    assert [(row.conv_id, row.role, row.text, row.loss_text) for row in decoded] == [
        (conv_id, role or "", text or "", text if role == "assistant" else "")
        for conv_id, _, role, text in ordered_rows
    ]


def test_saved_trees_round_trip_across_arrow_batches_and_tied_turns(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    prefix = [(turn, "assistant", generate_text(turn, turn + 1)) for turn in range(10)]
    tied_turns = sorted((10, "user", generate_text(seed, seed)) for seed in range(1, 9))
    conversations = [
        prefix + tied_turns,
        prefix[:4],
        prefix + tied_turns[:3],
        prefix,
        prefix[:7] + tied_turns,
    ]
    ordered_rows = [
        (conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn in turns
    ]
    trees = format_chats(make_turns_df(spark, ordered_rows[::-1]))
    output_paths = [str(tmp_path / name) for name in ("turns", "paths")]
    trees.turns.write.parquet(output_paths[0])
    trees.paths.write.parquet(output_paths[1])
    loaded_trees = ChatTrees.from_stored(*map(spark.read.parquet, output_paths))

    offsets = [
        row.start + i
        for row in loaded_trees.turns.collect()
        for i in range(len(row.input_ids))
    ]
    assert sorted(offsets) == list(range(len(offsets)))
    assert sorted(loaded_trees.shared_turns.collect()) == sorted(
        trees.shared_turns.collect()
    )
    decoded = sorted(decode_chats(loaded_trees).collect())
    assert [(row.conv_id, row.text) for row in decoded] == [
        (conv_id, text) for conv_id, *_, text in ordered_rows
    ]


def test_large_conversation_is_distributed_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, turn, "user", generate_text(turn, 3)) for turn in range(2_000)]
    rows += [(1, None, "assistant", "once more")] * 4_000
    turns_df = format_chats(make_turns_df(spark, rows)).turns
    layout = sorted(
        turns_df.selectExpr("start", "position_ids", "spark_partition_id()").collect()
    )
    positions = [position for _, position_ids, _ in layout for position in position_ids]
    assert (len(layout), positions) == (len(rows), list(range(len(positions))))
    assert (
        max(Counter(partition_id for *_, partition_id in layout).values())
        < len(rows) / 3
    )


def test_shuffles_text_once_and_never_shuffles_tokens(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    turns_df = format_chats(make_turns_df(spark, [(1, 0, "user", "hello")])).turns
    turns_df.collect()
    plan = get_physical_plan(turns_df)
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    exchange_inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: (.*)", plan))
    shuffled_columns = " ".join(
        exchange_inputs[exchange_id] for exchange_id in exchange_ids
    )
    assert (shuffled_columns.count("text#"), shuffled_columns.count("input_ids#")) == (
        1,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            compute_chat_digests(decode_chats(format_chats(make_turns_df(spark, []))))
        )
        == []
    )
