"""Log-frequency Bloom filter for approximate counts without storing keys (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level
up to that one. A lookup probes successive levels until the first miss. False positives can overestimate
a count, rarely by more than one level, but a lookup never returns less than the true level.

The filter is partitioned into segments, each built by one task and sized for its own keys. All bits of
a probe fall in a single 64-bit word, so each probe costs one memory access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import concat_ranges, splitmix64

# These settings give a false positive rate of about 1% per probe.
BITS_PER_INSERTION, BITS_PER_PROBE = 12, 5
LEVEL_BASE = 1.5
# The minimum count for levels 0, 1, 2, ..., and each level's estimated count: the geometric midpoint of its range.
LEVEL_FLOORS = np.unique(np.ceil([0, *LEVEL_BASE ** np.arange(107)]).astype(np.int64))
LEVEL_COUNTS = np.sqrt(LEVEL_FLOORS[:-1] * (LEVEL_FLOORS[1:] - 1.0))


def get_segment_ids(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the segment ID for each signed 64-bit key, consistent with Spark's ``pmod``."""
    return keys % num_segments


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a segment's bit array, as 64-bit words, from distinct keys and their counts."""
    levels = np.searchsorted(LEVEL_FLOORS, counts, side="right") - 1
    words = np.zeros(1 + levels.sum() * BITS_PER_INSERTION // 64, np.uint64)
    word_indices, masks = _get_probe_positions(
        np.repeat(keys, levels), concat_ranges(1, levels), np.uint64(len(words))
    )
    np.bitwise_or.at(words, word_indices, masks)
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Segmented log-frequency Bloom filter. Segment i is ``words[bounds[i]:bounds[i + 1]]`` and is never empty."""

    words: np.ndarray
    bounds: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count from its level."""
        return LEVEL_COUNTS[self.levels(keys)]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's highest level before the first probe miss, as ``uint8``."""
        segment_ids = get_segment_ids(keys, len(self.bounds) - 1)
        starts = self.bounds[segment_ids]
        sizes = np.diff(self.bounds).astype(np.uint64)[segment_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(LEVEL_COUNTS)):
            word_indices, masks = _get_probe_positions(
                keys[active_indices], level, sizes[active_indices]
            )
            active_indices = active_indices[
                self.words[starts[active_indices] + word_indices] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _get_probe_positions(
    keys: np.ndarray, levels: np.ndarray | int, sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's word index (from the upper 32 hash bits) and bit mask (from the lower 32)."""
    hashes = splitmix64(keys + levels)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64), masks
