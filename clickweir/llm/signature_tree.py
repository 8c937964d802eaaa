"""Signature trees over the shingle sets of one tile, and a dual-tree traversal for their similarity join.

A leaf represents one set: its size and a bitmap in which each shingle sets one bit. An internal node holds the OR of
its children's bitmaps and the range of their sizes. For a pair of nodes, these give an upper bound on the overlap of
any two sets in their subtrees. If the bound is too low, the pair is pruned along with all its descendant pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from clickweir.llm.batches import lengths_to_offsets
from clickweir.llm.linking import (
    Pairs,
    build_bit_matrix,
    count_common_bits,
    encode_shared_values,
)

FAN_OUT = 4
BITS_PER_SHINGLE = 8

_PAIR_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Level:
    """One level of the tree. The children of node `i` are `children[i]` to `children[i + 1]` in the level below.

    `hidden` is the maximum number of shingles that any set under a node lost to bit collisions. `met` is the AND of
    the sets' lower-block bitsets: if two nodes share a bit, a lower block already covers every pair under them.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    met: np.ndarray
    children: np.ndarray | None = None

    def parents(self, child_offsets: np.ndarray) -> "Level":
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
            np.maximum.reduceat(self.hidden, child_offsets),
            np.bitwise_and.reduceat(self.met, child_offsets),
            np.append(child_offsets, len(self.smallest)),
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs whose subtrees may contain sets that meet `threshold`. Cheap filters run first."""

        def can_meet_threshold(overlap: np.ndarray) -> np.ndarray:
            size_sums = np.maximum(self.smallest[left], overlap) + np.maximum(
                self.smallest[right], overlap
            )
            return is_similar(overlap, size_sums, threshold)

        size_bound = np.minimum(self.largest[left], self.largest[right])
        mask = can_meet_threshold(size_bound) & (
            count_common_bits(self.met, left, right) == 0
        )
        left, right = left[mask], right[mask]
        bitmap_bound = count_common_bits(self.bitmaps, left, right) + np.minimum(
            self.hidden[left], self.hidden[right]
        )
        mask = can_meet_threshold(np.minimum(size_bound[mask], bitmap_bound))
        return left[mask], right[mask]

    def child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross product of each node pair's children, excluding mirrored duplicates."""
        offsets = np.arange(FAN_OUT)
        left_ids, right_ids = np.broadcast_arrays(
            self.children[left, None, None] + offsets[:, None],
            self.children[right, None, None] + offsets,
        )
        is_valid = (left_ids < self.children[left + 1, None, None]) & (
            right_ids < self.children[right + 1, None, None]
        )
        is_valid &= left_ids <= right_ids
        return left_ids[is_valid], right_ids[is_valid]


def is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether set pairs meet the Jaccard `threshold` given their overlap and summed sizes, using integer math."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def find_similar_pairs(
    sets: list[np.ndarray], split: int | None, seen: np.ndarray, threshold: Fraction
) -> Pairs:
    """Yield exactly the pairs of non-empty `sets` that meet the Jaccard `threshold`.

    See `Tile.split` and `Tile.met` for `split` and `seen`.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    exact_bits = None
    for left, right in find_candidate_pairs(sets, split, seen, threshold):
        if exact_bits is None:
            exact_bits = encode_shared_values(
                np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
            )
        is_match = is_similar(
            count_common_bits(exact_bits, left, right),
            sizes[left] + sizes[right],
            threshold,
        )
        yield left[is_match], right[is_match]


def find_candidate_pairs(
    sets: list[np.ndarray], split: int | None, seen: np.ndarray, threshold: Fraction
) -> Pairs:
    """Yield the leaf pairs that cannot be pruned, traversing depth-first in batches of bounded size."""
    sizes = np.array([len(shingles) for shingles in sets])
    # Sort by size bucket, then by first shingle, so that likely duplicates are adjacent.
    size_bucket = np.floor(np.log(sizes) * 8)
    order = np.lexsort(
        (
            [shingles[0] for shingles in sets],
            size_bucket,
            np.arange(len(sets)) >= (split or 0),
        )
    )
    levels = [
        _build_leaf_level([sets[index] for index in order], sizes[order], seen[order])
    ]
    widths = [split, len(sets) - split] if split else [len(sets)]
    while max(widths) > 1:
        child_offsets = [
            np.arange(start, end, FAN_OUT)
            for start, end in pairwise(lengths_to_offsets(widths))
        ]
        levels.append(levels[-1].parents(np.concatenate(child_offsets)))
        widths = [-(-width // FAN_OUT) for width in widths]

    stack = [(len(levels) - 1, np.array([0]), np.array([len(widths) - 1]))]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            left, right = levels[0].promising(
                left[left != right], right[left != right], threshold
            )
            if len(left):
                yield order[left], order[right]
        else:
            left, right = levels[height].child_pairs(
                *levels[height].promising(left, right, threshold)
            )
            for i in range(0, len(left), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        left[i : i + _PAIR_BATCH_SIZE],
                        right[i : i + _PAIR_BATCH_SIZE],
                    )
                )


def _build_leaf_level(
    sets: list[np.ndarray], sizes: np.ndarray, seen: np.ndarray
) -> Level:
    width = 64 * -(-int(BITS_PER_SHINGLE * sizes.mean()) // 64)
    bits = (np.concatenate(sets) % np.uint64(width)).astype(np.int64)
    bitmaps = build_bit_matrix(
        bits, np.repeat(np.arange(len(sets)), sizes), len(sets), width
    )
    return Level(
        bitmaps,
        sizes,
        sizes,
        sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
        seen,
    )
