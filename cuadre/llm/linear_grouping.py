"""Bin packing planner based on linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of lengths and treats sequences with the same layout as one
block. Its size and cost therefore depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A configuration must save more than this fraction of a sequence to justify another pivot.
_TOLERANCE = 1e-3
_MAX_PRICING_ROUNDS = 500


class PieceRange(NamedTuple):
    """A range of equal-length pieces, placed ``each`` per sequence starting at ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class _SequenceBlock(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed: Counter[int] = Counter()
        self.runs: list[PieceRange] = []

    def open(self, num_sequences: int) -> _SequenceBlock:
        self.sequences += num_sequences
        return _SequenceBlock(
            self.capacity, self.sequences - num_sequences, num_sequences
        )

    def put(
        self,
        block: _SequenceBlock,
        length: int,
        pieces_per_sequence: int,
        num_sequences: int,
    ) -> tuple[_SequenceBlock, _SequenceBlock]:
        """Add pieces to the first ``num_sequences`` sequences of a block.

        Returns two blocks: the updated sequences and the remainder.
        """
        first_rank = self.placed[length]
        self.placed[length] += pieces_per_sequence * num_sequences
        offset = self.capacity - block.room
        self.runs.append(
            PieceRange(
                length,
                first_rank,
                self.placed[length],
                block.first,
                pieces_per_sequence,
                offset,
            )
        )
        filled = _SequenceBlock(
            block.room - pieces_per_sequence * length, block.first, num_sequences
        )
        return filled, _SequenceBlock(
            block.room, block.first + num_sequences, block.size - num_sequences
        )


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    small_piece_ratio: float = 1 / 3,
    max_groups: int = 256,
) -> list[PieceRange]:
    """Assign pieces to sequences, given the number of pieces of each length.

    Pieces longer than ``small_piece_ratio * capacity`` are split into at most ``max_groups`` groups
    of equal cardinality, each rounded up to its maximum length. The configuration LP is solved for
    the rounded sizes, and its slots are filled with the actual lengths. Small pieces, and those
    left over after rounding the LP solution, are then packed with best-fit decreasing.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan, blocks = _PackingPlan(capacity), []
    large_pieces = Counter(
        {
            size: n
            for size, n in histogram.items()
            if size > small_piece_ratio * capacity
        }
    )
    if large_pieces:
        groups = _split_into_equal_groups(large_pieces, max_groups)
        sizes = np.array([max(group) for group in groups])
        demand = np.array([group.total() for group in groups], float)
        for configuration, num_sequences in _solve_configuration_lp(
            sizes, demand, capacity
        ):
            blocks += _fill_configuration_slots(
                plan,
                [groups[size_index] for size_index in configuration],
                num_sequences,
            )
    _pack_best_fit(plan, sorted(blocks), Counter(histogram) - plan.placed)
    return plan.runs


def _pop_longest_pieces(pieces: Counter[int], max_count: int) -> tuple[int, int]:
    """Remove up to ``max_count`` pieces of the maximum length and return (length, count)."""
    length = max(pieces)
    num_removed = min(max_count, pieces[length])
    pieces[length] -= num_removed
    if not pieces[length]:
        del pieces[length]
    return length, num_removed


def _split_into_equal_groups(
    pieces: Counter[int], max_groups: int
) -> list[Counter[int]]:
    """Split pieces into groups of equal cardinality, longest first, emptying ``pieces``.

    Groups that round up to the same size are merged.
    """
    cardinality = -(-pieces.total() // max_groups)
    groups_by_size: dict[int, Counter[int]] = {}
    while pieces:
        group = groups_by_size.setdefault(max(pieces), Counter())
        num_needed = cardinality
        while pieces and num_needed:
            length, num_removed = _pop_longest_pieces(pieces, num_needed)
            group[length] += num_removed
            num_needed -= num_removed
    return list(groups_by_size.values())


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, sequence count) pairs, where a configuration lists size indices.

    Uses Gilmore-Gomory column generation with the revised simplex method. Every basis is a feasible
    packing, so the iteration limit can only reduce packing efficiency.
    """
    basis = [[size_index] * (capacity // size) for size_index, size in enumerate(sizes)]
    basis_inverse = np.diag(1 / (capacity // sizes))
    sequence_counts, dual_prices = basis_inverse @ demand, basis_inverse.sum(axis=0)
    for _ in range(_MAX_PRICING_ROUNDS):
        improved = False
        for configuration in list(
            _solve_pricing_knapsack(sizes, dual_prices, capacity)
        ):
            if dual_prices[configuration].sum() <= 1 + _TOLERANCE:
                continue
            direction = basis_inverse[:, configuration].sum(axis=1)
            (candidate_rows,) = np.nonzero(direction > 1e-7)
            leaving_row = candidate_rows[
                np.argmin(sequence_counts[candidate_rows] / direction[candidate_rows])
            ]
            direction[leaving_row], pivot = (
                direction[leaving_row] - 1,
                direction[leaving_row],
            )
            basis_inverse -= np.outer(direction / pivot, basis_inverse[leaving_row])
            sequence_counts, dual_prices = (basis_inverse @ demand).clip(
                0
            ), basis_inverse.sum(axis=0)
            basis[leaving_row], improved = configuration, True
        if not improved:
            break
    return [
        (configuration, round(count))
        for configuration, count in zip(basis, sequence_counts)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Yield the highest-value configuration containing each size, using an unbounded knapsack."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index, (size, price) in enumerate(zip(sizes, dual_prices)):
        for _ in range(capacity // size):
            candidate_values = best_values[:-size] + price
            is_better = candidate_values > best_values[size:]
            best_values[size:][is_better], last_item[size:][is_better] = (
                candidate_values[is_better],
                size_index,
            )
    for size_index in np.argsort(-(dual_prices + best_values[capacity - sizes])):
        configuration, remaining_capacity = [], capacity
        while size_index >= 0:
            configuration.append(size_index)
            remaining_capacity -= sizes[size_index]
            size_index = last_item[remaining_capacity]
        yield configuration


def _fill_configuration_slots(
    plan: _PackingPlan, slot_groups: list[Counter[int]], num_sequences: int
) -> list[_SequenceBlock]:
    """Allocate sequences for one configuration and fill each slot with pieces from its group."""
    for group in slot_groups:
        num_sequences = min(
            num_sequences, group.total() // sum(other is group for other in slot_groups)
        )
    blocks = [plan.open(num_sequences)]
    for group in slot_groups:
        pending_blocks, blocks = blocks, []
        for remainder in pending_blocks:
            while remainder.size:
                length, num_removed = _pop_longest_pieces(group, remainder.size)
                filled, remainder = plan.put(remainder, length, 1, num_removed)
                blocks.append(filled)
    return blocks


def _pack_best_fit(
    plan: _PackingPlan, blocks: list[_SequenceBlock], pieces: Counter[int]
) -> None:
    """Pack pieces using best-fit decreasing.

    Equal-length pieces are placed in bulk, because a sequence remains the best fit for that length
    until it cannot hold another piece.
    """
    for length, count in sorted(pieces.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(blocks, (length,))
            if best_fit_index < len(blocks):
                block = blocks.pop(best_fit_index)
            else:
                block = plan.open(max(1, count // (plan.capacity // length)))
            pieces_per_sequence = min(block.room // length, count)
            num_sequences = min(block.size, count // pieces_per_sequence)
            count -= pieces_per_sequence * num_sequences
            for sub_block in plan.put(
                block, length, pieces_per_sequence, num_sequences
            ):
                if sub_block.size and sub_block.room:
                    insort(blocks, sub_block)
