"""A trie keyed on letter counts, for finding words at edit distance one.

The first level is the word's length. Each further level is its letter count for one group of the
alphabet. An edit adds at most one letter and removes at most one, so a search follows the query's
counts, except that it may take one branch with a surplus of one and one with a deficit of one.

Large counts and lengths are clamped to their level's last branch, which adds candidates but loses no matches.
Within a leaf, a word is indexed by both of its halves, since an edit leaves one of them intact. A leaf
full of anagrams therefore needs no all-pairs comparison and can be split across shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
    splitmix64,
    unpack,
)

# A word's 63-bit sort key packs its length, its count in each group, and a short hash of one of its halves.
LENGTH_BITS = 6
GROUPS = 15
COUNT_BITS = 3
HALF_BITS = 12
LAST_LENGTH = (1 << LENGTH_BITS) - 1
LAST_COUNT = (1 << COUNT_BITS) - 1
SURPLUS, DEFICIT = 1, -1
# The count deviations allowed in a search, keyed by target length minus query length.
EDITS_BY_BUDGET = {-1: {DEFICIT}, 0: {SURPLUS, DEFICIT}, 1: {SURPLUS}}
LETTERS_PER_BLOCK = 1 << 19

# Maps (level, word rows, current nodes, requested counts) to the rows that remain active and their child nodes.
Step = Callable[
    [int, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


class LetterGroups:
    """An alphabet partitioned into groups of similar total frequency. Unknown letters are assigned by code point."""

    def __init__(self, frequencies: Mapping[str, int]):
        loads = [(0, group) for group in range(GROUPS)]
        assignments = {0: 0}
        for letter in sorted(
            frequencies, key=lambda letter: (-frequencies[letter], letter)
        ):
            load, assignments[ord(letter)] = loads[0]
            heapq.heapreplace(
                loads, (load + frequencies[letter], assignments[ord(letter)])
            )
        self._letters, self._groups = np.array(sorted(assignments.items())).T

    def of(self, letters: np.ndarray) -> np.ndarray:
        """Return the group of each code point."""
        nearest = np.searchsorted(self._letters, letters, "right") - 1
        return np.where(
            self._letters[nearest] == letters, self._groups[nearest], letters % GROUPS
        )


class EncodedWords:
    """A batch of non-empty words as code points, with their ``lengths`` and per-group letter ``counts``."""

    def __init__(self, column: pa.Array, groups: LetterGroups):
        text = unpack(column, np.uint8)[0].tobytes().decode()
        self.letters = np.frombuffer(text.encode("utf-32-le"), np.int32)
        self.lengths = pc.utf8_length(column).to_numpy().astype(np.int64)
        self.bounds = lengths_to_bounds(self.lengths)
        word_indices = bounds_to_row_indices(self.bounds)
        raw_counts = np.bincount(
            groups.of(self.letters) * len(self) + word_indices,
            minlength=GROUPS * len(self),
        )
        self.counts = (
            np.minimum(raw_counts, LAST_COUNT)
            .astype(np.int8)
            .reshape(GROUPS, len(self))
        )
        offsets = concat_ranges(0, self.lengths)
        letter_hashes = (
            splitmix64(pos << 21 | self.letters)
            for pos in (offsets, offsets - self.lengths[word_indices])
        )
        self._heads, self._tails = (
            np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
            for hashes in letter_hashes
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def first_branch(self, length_delta: int = 0) -> np.ndarray:
        """Return the root branch for each word's length plus ``length_delta``."""
        return np.minimum(self.lengths + length_delta, LAST_LENGTH)

    def paths(self) -> np.ndarray:
        """Return each word's bit-packed root-to-leaf path."""
        paths = self.first_branch()
        for counts in self.counts:
            paths = paths << COUNT_BITS | counts
        return paths

    def halves(self, length_delta: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, sized as the halves of a word that is longer by ``length_delta``."""
        starts = self.bounds[:-1]
        ends = self.bounds[1:]
        target_lengths = self.lengths + length_delta
        prefix_len = target_lengths // 2
        suffix_len = target_lengths - target_lengths // 2
        return (
            self._heads[starts + prefix_len] - self._heads[starts],
            self._tails[ends] - self._tails[ends - suffix_len],
        )


class TrieShards:
    """A range partitioning of the trie into similarly sized shards, defined by sorted boundary keys."""

    def __init__(self, boundaries: np.ndarray):
        self._cuts = boundaries

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def holding(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that contains each key."""
        return np.searchsorted(self._cuts, keys, "right")

    def visits(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return a (word, shard) pair for every shard that a word's search reaches, including its own shards."""
        routes = []

        def route_to_shards(
            levels_below: int, rows: np.ndarray, prefixes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Route searches whose subtree lies within one shard, and return the rest for further traversal."""
            bits = levels_below * COUNT_BITS + HALF_BITS
            first = self.holding(prefixes << bits)
            last = self.holding(prefixes << bits | (1 << bits) - 1)
            routes.append(rows[first == last] * len(self) + first[first == last])
            return rows[first != last], prefixes[first != last]

        def step(
            level: int, rows: np.ndarray, prefixes: np.ndarray, counts: np.ndarray
        ):
            in_range = (counts >= 0) & (counts <= LAST_COUNT)
            return route_to_shards(
                GROUPS - level - 1,
                rows[in_range],
                (prefixes << COUNT_BITS | counts)[in_range],
            )

        for length_delta, budget in EDITS_BY_BUDGET.items():
            frontier, halves = route_to_shards(
                GROUPS, np.arange(len(words)), words.first_branch(length_delta)
            ), words.halves(length_delta)
            for rows, paths in _search_depth_first(words, *frontier, budget, step):
                routes += [
                    rows * len(self)
                    + self.holding(get_sort_keys(paths, half_hashes[rows]))
                    for half_hashes in halves
                ]
        return np.divmod(np.unique(np.concatenate(routes)), len(self))


class Subtrie:
    """A search index over the words of one shard."""

    def __init__(self, words: EncodedWords, shards: TrieShards, shard: int):
        self._words, paths = words, words.paths()
        nodes, leaves = np.unique(paths, return_inverse=True)
        # Per level, each node's children indexed by count, padded to allow lookups of -1 and LAST_COUNT + 1.
        self._children: list[np.ndarray] = []
        for _ in range(GROUPS):
            parents, parent_indices = np.unique(
                nodes >> COUNT_BITS, return_inverse=True
            )
            children = np.full((len(parents), LAST_COUNT + 3), -1, np.int32)
            children[parent_indices, (nodes & LAST_COUNT) + 1] = np.arange(len(nodes))
            self._children.insert(0, children)
            nodes = parents
        self._by_length = np.full(LAST_LENGTH + 1, -1, np.int32)
        self._by_length[nodes] = np.arange(len(nodes))

        self._halves, self._filed = words.halves(), []
        for half_hashes in self._halves:
            rows = np.flatnonzero(
                shards.holding(get_sort_keys(paths, half_hashes)) == shard
            )
            index_keys = _hash_leaf_half(leaves[rows], half_hashes[rows])
            order = np.argsort(index_keys)
            self._filed.append((index_keys[order], rows[order]))

    def near(self, queries: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (query, word) row pairs at edit distance one. Each pair appears once across all shards."""
        for length_delta, budget in EDITS_BY_BUDGET.items():
            roots = self._by_length[queries.first_branch(length_delta)]
            halves = queries.halves(length_delta)
            for rows, leaves in _search_depth_first(
                queries,
                np.flatnonzero(roots >= 0),
                roots[roots >= 0],
                budget,
                self._step,
            ):
                for side, half_hashes in enumerate(halves):
                    for query_rows, candidates in self._filed_under(
                        side,
                        _hash_leaf_half(leaves, half_hashes[rows]),
                        rows,
                        queries.lengths,
                    ):
                        is_eligible = (
                            self._words.lengths[candidates]
                            == queries.lengths[query_rows] + length_delta
                        )
                        if side:
                            is_eligible &= (
                                self._halves[0][candidates] != halves[0][query_rows]
                            )
                        query_rows = query_rows[is_eligible]
                        candidates = candidates[is_eligible]
                        is_match = _one_edit_apart(
                            queries, query_rows, self._words, candidates
                        )
                        yield query_rows[is_match], candidates[is_match]

    def _step(
        self, level: int, rows: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ):
        children = self._children[level][nodes, counts + 1]
        return rows[children >= 0], children[children >= 0]

    def _filed_under(
        self, side: int, wanted: np.ndarray, rows: np.ndarray, lengths: np.ndarray
    ):
        index_keys, index_rows = self._filed[side]
        first = np.searchsorted(index_keys, wanted)
        sizes = np.searchsorted(index_keys, wanted, "right") - first
        rows, first, sizes = (values[sizes > 0] for values in (rows, first, sizes))
        for start, end in pairwise(
            run_bounds(
                lengths_to_bounds(sizes * lengths[rows])[:-1] // LETTERS_PER_BLOCK
            )
        ):
            yield np.repeat(rows[start:end], sizes[start:end]), index_rows[
                concat_ranges(first[start:end], sizes[start:end])
            ]


def get_sort_keys(paths: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    """Build trie sort keys from leaf paths and the high bits of the half-word hashes."""
    return paths << HALF_BITS | (half_hashes >> np.uint64(64 - HALF_BITS)).astype(
        np.int64
    )


def _search_depth_first(
    words: EncodedWords,
    rows: np.ndarray,
    nodes: np.ndarray,
    budget: set[int],
    step: Step,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search depth first, batching words with the same remaining edit budget. Yield word rows and their leaves."""
    stack = [(0, rows, nodes, budget)]
    while stack:
        level, rows, nodes, budget = stack.pop()
        if level == GROUPS:
            yield rows, nodes
            continue
        query_counts = words.counts[level, rows]
        for count_delta in (0, *budget):
            active_rows, children = step(level, rows, nodes, query_counts + count_delta)
            if len(active_rows):
                stack.append((level + 1, active_rows, children, budget - {count_delta}))


def _hash_leaf_half(leaves: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    return splitmix64(leaves.astype(np.int64)) ^ half_hashes


def _one_edit_apart(
    left: EncodedWords,
    left_rows: np.ndarray,
    right: EncodedWords,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Check that two words differ and their common prefix and suffix cover all but at most one letter of the longer."""
    lengths = left.lengths[left_rows], right.lengths[right_rows]
    min_len = np.minimum(*lengths)
    max_len = np.maximum(*lengths)
    positions = concat_ranges(0, min_len)
    bounds = lengths_to_bounds(min_len)

    def get_match_length(
        left_starts: np.ndarray, right_starts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        left_pos = np.repeat(left_starts, min_len) + offsets
        right_pos = np.repeat(right_starts, min_len) + offsets
        mismatch_pos = np.where(
            left.letters[left_pos] != right.letters[right_pos],
            positions,
            np.repeat(min_len, min_len),
        )
        return reduce_rows(np.minimum, mismatch_pos, bounds)

    prefix_len = get_match_length(
        left.bounds[left_rows], right.bounds[right_rows], positions
    )
    suffix_len = get_match_length(
        left.bounds[left_rows + 1] - 1, right.bounds[right_rows + 1] - 1, -positions
    )
    return (prefix_len < max_len) & (prefix_len + suffix_len >= max_len - 1)
