"""Per-shard FM-index (Ferragina and Manzini, 2000) with vectorised search over many queries."""

import numpy as np

from beamsift.llm.arrays import RaggedArray, lengths_to_offsets


class WaveletTree:
    """A sequence of small integers stored as one packed bit vector per level, with rank support.

    Each level's nodes are contiguous, in wavelet matrix order (Claude et al., 2015), so the tree
    needs no pointers. It uses two bits per value per level and does not store the original values.
    """

    def __init__(self, values: np.ndarray, alphabet: int):
        self._levels = []
        for shift in reversed(range(max(alphabet - 1, 1).bit_length())):
            bits = (values >> shift) & 1 == 1
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            word_ranks = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (shift, words, word_ranks, len(values) - int(word_ranks[-1]))
            )
            values = np.concatenate([values[~bits], values[bits]])

    @staticmethod
    def _ones_before(
        words: np.ndarray, word_ranks: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        word_index = positions >> 6
        preceding_bits = words.take(word_index) << (64 - (positions & 63)).view(
            np.uint64
        )
        return word_ranks.take(word_index) + np.bitwise_count(preceding_bits)

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to each symbol's leaf, returning the leaf offset plus the symbol's rank."""
        for shift, words, word_ranks, num_zeros in self._levels:
            rank1 = self._ones_before(words, word_ranks, positions)
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> shift) & 1) * (rank1 + num_zeros - rank0)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval, given as a ``[starts, ends]`` array."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for _, words, word_ranks, num_zeros in self._levels if len(min_values) else ():
            rank1 = self._ones_before(words, word_ranks, intervals)
            rank0 = intervals - rank1
            all_ones = rank0[0] == rank0[1]
            min_values = 2 * min_values + all_ones
            intervals = rank0 + all_ones * (rank1 + num_zeros - rank0)
        return min_values


class FMIndex:
    """An index over sequences of symbols in ``[0, alphabet)``, each tagged with an owner id.

    One wavelet tree stores the Burrows-Wheeler transform and another each suffix's owner id. The
    longest common prefix (LCP) array lets a search shorten its match. The text and the suffix
    array are discarded after construction.
    """

    def __init__(self, sequences: RaggedArray, owner_ids: np.ndarray, alphabet: int):
        # Symbol 0 terminates each sequence, so matches cannot cross sequence boundaries.
        text = np.insert(sequences.values.astype(np.int32) + 1, sequences.bounds[1:], 0)
        suffixes, lcp = _suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], alphabet + 1)
        suffix_owners = np.repeat(owner_ids.astype(np.int32), sequences.lengths + 1)[
            suffixes
        ]
        self._owners = WaveletTree(suffix_owners, int(owner_ids.max()) + 1)

        symbols = np.arange(alphabet + 1)
        symbol_offsets = lengths_to_offsets(np.bincount(text, minlength=alphabet + 1))[
            :-1
        ]
        self._leaf_shift = symbol_offsets - self._transform.descend(
            symbols, np.zeros_like(symbols)
        )

        # The -1 sentinels at both ends terminate the previous/next smaller value searches.
        lcp_dtype = np.min_scalar_type(-int(sequences.lengths.max()) - 1)
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(lcp_dtype)
        self._previous_smaller = _previous_smaller(self._common)
        self._next_smaller = self._size - _previous_smaller(self._common[::-1])[::-1]

    def matching_statistics(
        self, queries: RaggedArray, before: np.ndarray, threshold: int = 1
    ) -> np.ndarray:
        """Return the longest match length at each query position, among owner ids below ``before``.

        Each query is scanned right to left (Ohlebusch et al., 2010). A backward search step
        prepends a symbol to the match; on failure, the match falls back to its parent interval
        and the symbol is retried. A query therefore takes at most two steps per symbol. Matches
        shorter than ``threshold`` are reported as 0, and a query stops once none can reach it.
        """
        statistics = np.zeros(len(queries.values), np.int32)
        query_ids = np.flatnonzero(queries.lengths)
        positions = queries.bounds[query_ids + 1] - 1
        match_lengths = np.zeros(len(query_ids), np.int64)
        intervals = np.tile([[0], [self._size]], len(query_ids))
        while len(query_ids):
            symbols = queries.values[positions].astype(np.int64) + 1
            next_intervals = (
                self._transform.descend(symbols, intervals) + self._leaf_shift[symbols]
            )
            # If every occurrence extends, the owners are unchanged and need no recheck.
            match_counts = next_intervals[1] - next_intervals[0]
            can_extend = match_counts == intervals[1] - intervals[0]
            narrowed = np.flatnonzero((match_counts > 0) & ~can_extend)
            can_extend[narrowed] = (
                self._owners.minimum(next_intervals.take(narrowed, 1))
                < before[query_ids[narrowed]]
            )

            should_advance = can_extend | (match_lengths == 0)
            failed = np.flatnonzero(~can_extend)
            match_lengths += 1
            next_intervals[:, failed], match_lengths[failed] = self._parents(
                intervals.take(failed, 1)
            )
            statistics[positions] = match_lengths * (match_lengths >= threshold)
            positions -= should_advance

            remaining = positions + 1 - queries.bounds[query_ids]
            active = np.flatnonzero(
                (remaining > 0) & (match_lengths + remaining >= threshold)
            )
            query_ids = query_ids[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = next_intervals.take(active, 1)
        return statistics

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and the common prefix length of each."""
        boundary_lcp = self._common[intervals]
        boundary = np.where(boundary_lcp[0] >= boundary_lcp[1], *intervals)
        parents = np.stack(
            [self._previous_smaller[boundary], self._next_smaller[boundary]]
        )
        prefix_lengths = np.maximum(boundary_lcp.max(axis=0), 0)
        return (
            np.where(prefix_lengths > 0, parents, [[0], [self._size]]),
            prefix_lengths,
        )


def _suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array."""
    size, is_terminator = len(text), text == 0
    # Unique terminator ranks make the number of passes depend only on the longest sequence.
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), text.astype(np.int64) + size
    )
    ranks_by_level = []
    while True:
        suffixes = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = np.cumsum(np.diff(keys[suffixes], prepend=-1) != 0)
        if ranks[suffixes[-1]] == size:
            break
        width = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-width] += ranks[width:]

    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest previous smaller value for each positive value."""
    pointers = np.arange(-1, len(values) - 1, dtype=np.int32)
    unresolved = np.flatnonzero(values > 0)
    while len(
        unresolved := unresolved[values[pointers[unresolved]] >= values[unresolved]]
    ):
        pointers[unresolved] = pointers[pointers[unresolved]]
    return pointers
