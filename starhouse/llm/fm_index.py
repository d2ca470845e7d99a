"""FM-index: a compressed full-text index over the words of one shard (Ferragina and Manzini, 2000).

All methods are vectorised over arrays of queries, so the work stays inside numpy.
"""

import numpy as np

from starhouse.llm.words import split_intervals, merge_intervals, lengths_to_offsets

SEPARATOR = 0
# A stream is split into lanes of this many positions, which are searched in lockstep.
LANE = 64


class WaveletTree:
    """Wavelet tree that stores a sequence of the symbols ``0..n`` in close to its entropy in bits.

    Every symbol must occur. Nodes split their symbols by frequency rather than at the middle of the alphabet, so
    frequent symbols have short paths.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        bits, splits, sizes, children = [], [], [], []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        n_nodes = 0
        while len(low):
            n_nodes += len(low)
            middle = (self.smaller[low] + self.smaller[high]) // 2
            splits.append(
                np.clip(np.searchsorted(self.smaller, middle), low + 1, high - 1)
            )
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            symbols = np.concatenate([symbols[~bits[-1]], symbols[bits[-1]]])
            low = np.concatenate([low, splits[-1]])
            high = np.concatenate([splits[-1], high])
            is_internal = high - low > 1
            # Leaves are stored as the bitwise complement of their symbol, so they are negative.
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, ~low)
                .reshape(2, -1)
                .T
            )
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(
            np.bitwise_count(self._bits)
        ).astype(np.int32)
        self._split = np.concatenate(splits).astype(np.int32)
        self._children = np.concatenate(children).ravel().astype(np.int32)
        self._start = lengths_to_offsets(np.concatenate(sizes))[:-1].astype(np.int32)
        self._ones_before_node = self._ones_before(self._start)

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def rank(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each end of its range. ``ranges`` is ``[starts, stops]``."""
        return self._descend(ranges, symbols)[1]

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each non-empty range."""
        return self._descend(ranges, None)[0]

    def _descend(
        self, ranges: np.ndarray, targets: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range down to its target symbol's leaf, or to its leftmost non-empty leaf if ``targets`` is None."""
        leaves = np.empty(ranges.shape[1], np.int64)
        leaf_ranges = np.empty_like(ranges)
        active = np.arange(len(leaves))
        node = np.zeros_like(leaves)
        while len(active):
            ones = (
                self._ones_before(ranges + self._start[node])
                - self._ones_before_node[node]
            )
            zeros = ranges - ones
            go_right = (
                zeros[0] == zeros[1]
                if targets is None
                else targets[active] >= self._split[node]
            )
            ranges = zeros + go_right * (ones - zeros)
            node = self._children[2 * node + go_right].astype(np.int64)
            finished = np.flatnonzero(node < 0)
            if len(finished):
                leaves[active[finished]], leaf_ranges[:, active[finished]] = ~node[
                    finished
                ], ranges.take(finished, 1)
                remaining = np.flatnonzero(node >= 0)
                active = active[remaining]
                node = node[remaining]
                ranges = ranges.take(remaining, 1)
        return leaves, leaf_ranges

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before_word[word_idx] + np.bitwise_count(
            self._bits[word_idx] & low_mask
        )


class FMIndex:
    """Index over ``SEPARATOR``-terminated passages that tracks the document rank of each position.

    Neither the text nor its suffix array is stored: only one wavelet tree over the Burrows-Wheeler transform, and one
    over the document ranks in suffix order.
    """

    def __init__(self, symbols: np.ndarray, doc_ranks: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self._everything = np.array([[0], [len(symbols)]])
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._owners = WaveletTree(doc_ranks[suffix_array])

    @property
    def nbytes(self) -> int:
        return self._preceding.nbytes + self._owners.nbytes

    def matching_statistics(
        self,
        stream: np.ndarray,
        query_ranks: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``stream[start:end]`` that occurs in an earlier document.

        ``query_ranks`` holds the document rank of each stream position. Backward search narrows a suffix array range
        one symbol at a time, until it contains no document ranked before the query document.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        ranges = np.repeat(self._everything, len(ends), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            symbols = stream[positions]
            ranges = self._preceding.smaller[symbols] + self._preceding.rank(
                symbols, ranges
            )
            matched = (symbols != SEPARATOR) & (ranges[0] < ranges[1])
            matched[matched] = (
                self._owners.smallest(ranges.compress(matched, 1))
                < query_ranks[positions[matched]]
            )
            lengths[active] += matched
            matched &= positions > starts[active]
            active = active[matched]
            ranges = ranges.compress(matched, 1)
        return lengths

    def long_matches(
        self, stream: np.ndarray, query_ranks: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of start positions where ``min_length`` symbols match an earlier-ranked document.

        One matching statistic resolves many positions: a long match accepts every window that lies within it, and a
        short one rules out every window that contains it and the preceding symbol. The search therefore probes the
        end of each lane first, then bisects the unresolved intervals.
        """
        separator_positions = np.flatnonzero(stream == SEPARATOR)
        starts = np.append(0, separator_positions[:-1] + 1)
        stops = separator_positions - min_length + 1
        _, low, high = split_intervals(starts, stops, LANE)
        probe, matches = high - 1, [(low[:0], high[:0])]
        while len(probe):
            match_start = (
                probe
                + min_length
                - self.matching_statistics(stream, query_ranks, low, probe + min_length)
            )
            matches.append(
                (match_start[match_start <= probe], probe[match_start <= probe] + 1)
            )
            low = np.concatenate([low, np.maximum(match_start, probe + 1)])
            high = np.concatenate([np.minimum(match_start, probe), high])
            low, high = low[low < high], high[low < high]
            probe = (low + high - 1) // 2
        return merge_intervals(*map(np.concatenate, zip(*matches)))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators are ranked by position, so comparisons never cross one."""
    is_separator = symbols == SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator) - 1, symbols + is_separator.sum()
    ).astype(np.int32)
    prefix_length = 1
    while True:
        pairs = ranks.astype(np.int64) << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(pairs).astype(np.int32)
        pairs = pairs[order]
        ranks[order[:1]], ranks[order[1:]] = 0, np.cumsum(
            pairs[1:] != pairs[:-1], dtype=np.int32
        )
        if ranks.max(initial=-1) == len(symbols) - 1:
            return order
        prefix_length *= 2
