"""Voronoi partitioning for a metric-space similarity join under Jaccard distance (Jacox and Samet, 2008).

Operates on the sets held by one task. A link is a pair of sets whose similarity meets the threshold.

Two flags on each member let a region skip comparisons. A pair of *guest* members, replicated from other regions, is
compared elsewhere. A pair of *core* members is already connected, because both are linked to the region's pivot.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from stopclock.llm.arrays import lookup_sorted, mark_run_starts

PIVOT_CANDIDATES = 16
# Regions up to this size are not worth splitting again.
LEAF_SIZE = 16
# Stop splitting when a split retains more than this fraction of the candidate pairs.
MAX_SPLIT_RATIO = 0.75

_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 1024
_EPSILON = 1e-9

Sets = Sequence[np.ndarray]
Link = tuple[int, int, float]


@dataclass(frozen=True)
class Cell:
    """A Voronoi region and its overlap window. `similarity` is to the pivot, or 0 if below the threshold."""

    pivot: int | None
    members: np.ndarray
    guest: np.ndarray
    similarity: np.ndarray


def compute_pairwise_jaccard(
    left: Sets, right: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard similarity matrix and a mask of pairs that meet the threshold, checked in integer arithmetic."""
    left_sizes, right_sizes = (
        np.array([len(values) for values in side]) for side in (left, right)
    )
    left_values = np.concatenate(left)
    right_values = np.concatenate(right)
    shared_values = np.sort(
        right_values[lookup_sorted(np.sort(left_values), right_values)[0]]
    )
    shared_values = shared_values[mark_run_starts(shared_values)]
    intersection = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(
        _iter_incidence_blocks(left_values, left_sizes, shared_values),
        _iter_incidence_blocks(right_values, right_sizes, shared_values),
    ):
        intersection += (a @ b.T).astype(np.int64)
    union = left_sizes[:, None] + right_sizes - intersection
    return (
        intersection / union,
        intersection * threshold.denominator >= union * threshold.numerator,
    )


def _iter_incidence_blocks(
    values: np.ndarray, sizes: np.ndarray, shared_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the incidence matrix, which has a row per set and a column per shared value."""
    is_shared, columns = lookup_sorted(shared_values, values)
    order = np.argsort(columns)
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared][order]
    columns = columns[order]
    for start in range(0, len(shared_values), _BLOCK_COLUMNS):
        block_slice = slice(*np.searchsorted(columns, [start, start + _BLOCK_COLUMNS]))
        block = np.zeros(
            (len(sizes), min(_BLOCK_COLUMNS, len(shared_values) - start)), np.float32
        )
        block[rows[block_slice], columns[block_slice] - start] = 1
        yield block


def split(
    sets: Sets, is_guest: np.ndarray, candidates: Sets, threshold: Fraction
) -> list[Cell]:
    """Partition the sets into overlapping Voronoi cells.

    Unless both are already guests, two linked sets share a cell in which at least one of them is not a guest.

    With `radius` the maximum distance of a link, pivots are candidates more than `2 * radius` apart. A final virtual
    pivot is equidistant from all sets and collects the outliers. A set's home cell is that of its nearest pivot. By
    the triangle inequality it can only link into cells whose pivot is at most `2 * radius` further away. A non-guest
    is replicated only to such cells before its home cell; members of later cells are replicated to it instead.
    """
    radius = float(1 - threshold) + _EPSILON
    is_separated = (
        1 - compute_pairwise_jaccard(candidates, candidates, threshold)[0] > 2 * radius
    )
    pivots: list[int] = []
    for candidate in range(len(candidates)):
        if is_separated[candidate, pivots].all():
            pivots.append(candidate)

    similarity, is_linked = compute_pairwise_jaccard(
        [candidates[pivot] for pivot in pivots], sets, threshold
    )
    virtual_pivot_distance = max(0.5, radius) + _EPSILON
    distance = np.vstack([1 - similarity, np.full(len(sets), virtual_pivot_distance)])
    link_similarity = np.vstack([similarity * is_linked, np.zeros(len(sets))])
    home_cell = distance.argmin(axis=0)
    in_window = distance <= np.minimum(
        distance.min(axis=0) + 2 * radius, virtual_pivot_distance + radius
    )
    cells = []
    for index, pivot in enumerate([*pivots, None]):
        members = np.flatnonzero(in_window[index] & (is_guest | (home_cell >= index)))
        cells.append(
            Cell(
                pivot,
                members,
                is_guest[members] | (home_cell[members] != index),
                link_similarity[index, members],
            )
        )
    return cells


def join_region(
    sets: Sets,
    is_guest: np.ndarray,
    is_core: np.ndarray,
    threshold: Fraction,
    emit_all_links: bool,
) -> Iterator[Link]:
    """Yield the links in a region by partitioning it recursively. The most central sets should come first.

    Unless `emit_all_links` is set, links between sets that are transitively connected may be omitted.
    """
    stack = [(np.arange(len(sets)), is_guest, is_core, True)]
    while stack:
        members, is_guest, is_core, should_split = stack.pop()
        if len(members) < 2 or is_guest.all() or is_core.all():
            continue
        member_sets = [sets[member] for member in members]
        if not should_split:
            probe_rows = np.flatnonzero(
                ~(is_guest if is_guest.sum() > is_core.sum() else is_core)
            )
            yield from (
                (members[a], members[b], score)
                for a, b, score in _join_leaf(
                    member_sets, probe_rows, threshold, emit_all_links
                )
            )
            continue
        candidates = members[:: max(len(members) // PIVOT_CANDIDATES, 4)]
        cells = split(
            member_sets,
            is_guest,
            [sets[candidate] for candidate in candidates],
            threshold,
        )
        is_effective_split = sum(
            _count_pairs(cell.guest) for cell in cells
        ) <= MAX_SPLIT_RATIO * _count_pairs(is_guest)
        for cell in cells:
            pivot = -1 if cell.pivot is None else candidates[cell.pivot]
            not_pivot = members[cell.members] != pivot
            child_members, similarity = (
                members[cell.members][not_pivot],
                cell.similarity[not_pivot],
            )
            is_linked = similarity > 0
            yield from (
                (pivot, member, score)
                for member, score in zip(
                    child_members[is_linked], similarity[is_linked]
                )
            )
            stack.append(
                (
                    child_members,
                    cell.guest[not_pivot],
                    is_linked & (not emit_all_links),
                    is_effective_split and len(child_members) > LEAF_SIZE,
                )
            )


def _count_pairs(is_guest: np.ndarray) -> int:
    return np.count_nonzero(~is_guest) * len(is_guest)


def _join_leaf(
    sets: Sets, probe_rows: np.ndarray, threshold: Fraction, emit_all_links: bool
) -> Iterator[Link]:
    """Compare the sets at `probe_rows` against all sets with a block nested-loop join."""
    component_ids = np.arange(len(sets))
    for start in range(0, len(probe_rows), _BLOCK_ROWS):
        block = probe_rows[start : start + _BLOCK_ROWS]
        for row, similarity, is_linked in zip(
            block,
            *compute_pairwise_jaccard([sets[row] for row in block], sets, threshold)
        ):
            matches = np.flatnonzero(is_linked & (component_ids != component_ids[row]))
            if len(matches) and not emit_all_links:
                matched_components, first_indices = np.unique(
                    component_ids[matches], return_index=True
                )
                matches = matches[first_indices]
                component_ids[np.isin(component_ids, matched_components)] = (
                    component_ids[row]
                )
            yield from ((row, match, similarity[match]) for match in matches)
