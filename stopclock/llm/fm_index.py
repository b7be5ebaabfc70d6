"""FM-index over one shard of passages, with search vectorized across all passages in a batch.

See Ferragina and Manzini (2000) for the index, Grossi, Gupta and Vitter (2003) for wavelet trees, and
Ohlebusch, Gog and Kügel (2010) for matching statistics by backward search.
"""

import numpy as np

from stopclock.llm.arrays import sizes_to_offsets, mark_run_starts

NO_LABEL = np.iinfo(np.int32).max


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per symbol bit, with rank counts for each 64-bit block."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = (symbols >> level) & 1 == 1
            blocks = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, block_ranks, len(bits) - int(block_ranks[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position. `positions` may be 2-D."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (blocks, block_ranks, zero_count) in enumerate(self._levels):
            block = positions >> 6
            ranks = block_ranks[block] + np.bitwise_count(
                blocks[block] & (~(-1 << (positions & 63))).view(np.uint64)
            )
            positions = np.where(
                (symbols >> level) & 1, zero_count + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """Index for finding sequences of up to `depth` symbols and the minimum label among their occurrences.

    `text` holds the concatenated passages as positive symbols, with each passage terminated by a 0. `labels` has
    one integer per text position. Neither the text nor its suffix array is retained.
    """

    def __init__(self, text: np.ndarray, labels: np.ndarray, depth: int):
        suffix_array = _build_suffix_array(text, depth)
        self._depth, self._size = depth, len(text)
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1], len(self._smaller) - 1)
        self._common = _build_lcp_array(text, suffix_array, depth)
        self._parents = _find_lcp_intervals(self._common, depth)
        self._least_labels = _build_range_min_table(labels[suffix_array])

    def matching_statistics(
        self, text: np.ndarray, before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and label of the longest match starting at each position of `text`.

        `text` must use the same layout as the indexed text. Passage `p` only matches occurrences with a label
        less than `before[p]`. Lengths are capped at the index depth.
        """
        lengths = np.zeros(len(text), np.int32)
        labels = np.full(len(text), NO_LABEL, np.int32)
        pos = np.flatnonzero(text == 0) - 1
        match_len = np.zeros(len(pos), np.int64)
        interval = np.stack([match_len, match_len + self._size])
        while (active := text[pos] > 0).any():
            pos = pos[active]
            match_len = match_len[active]
            interval = interval[:, active]
            before = before[active]
            in_alphabet = text[pos] < len(self._smaller) - 1
            symbols = text[pos] * in_alphabet
            extended_interval = self._smaller[symbols] + self._preceding.rank(
                symbols, np.ascontiguousarray(interval)
            )
            min_label = self._least_label(*extended_interval)
            found = in_alphabet & (min_label < before)
            interval = np.where(found, extended_interval, interval)
            match_len = match_len + found
            lengths[pos[found]], labels[pos[found]] = match_len[found], min_label[found]
            pos = pos - (found | (match_len == 0))

            # If a match cannot be extended to the left, truncate it on the right, which may widen its interval.
            boundary = np.where(
                self._common[interval[0]] >= self._common[interval[1]], *interval
            )
            match_len = np.where(
                found, np.minimum(match_len, self._depth - 1), self._common[boundary]
            )
            interval = np.where(
                self._common[boundary] == match_len,
                self._parents[:, boundary],
                interval,
            )
        return lengths, labels

    def _least_label(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        labels = np.full(len(low), NO_LABEL, np.int32)
        non_empty = low < high
        low, high = low[non_empty], high[non_empty]
        level = np.frexp(high - low)[1] - 1
        labels[non_empty] = np.minimum(
            self._least_labels[level, low],
            self._least_labels[level, high - (1 << level)],
        )
        return labels


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` symbols."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_len] |= ranks[prefix_len:]
        order = np.argsort(rank_pairs)
        if (prefix_len := 2 * prefix_len) >= depth:
            return order
        ranks[order] = np.cumsum(mark_run_starts(rank_pairs[order]))


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return longest common prefix (LCP) lengths of adjacent suffixes, capped at `depth`, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    indices = np.arange(1, len(text))
    for offset in range(depth):
        symbols = text[suffix_array[indices] + offset]
        indices = indices[
            (symbols > 0) & (symbols == text[suffix_array[indices - 1] + offset])
        ]
        lcp[indices] += 1
    return lcp


def _find_lcp_intervals(lcp: np.ndarray, depth: int) -> np.ndarray:
    """For each pair of adjacent suffixes, return the interval of all suffixes sharing their longest common prefix."""
    intervals = np.zeros((2, len(lcp)), np.int32)
    intervals[1] = len(lcp) - 1
    for length in range(1, depth):
        boundaries = np.flatnonzero(lcp < length)
        indices = np.flatnonzero(lcp == length)
        right = np.searchsorted(boundaries, indices)
        intervals[:, indices] = boundaries[right - 1], boundaries[right]
    return intervals


def _build_range_min_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries. Entry `[k, i]` is the minimum of `values[i : i + 2 ** k]`."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
