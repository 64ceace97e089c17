"""Detect and collapse consecutive repeats in text, such as the output of a model stuck in a generation loop.

A *run* is a word sequence with smallest period q that spans at least two periods and cannot be extended either way.
A *maximal pair* is two occurrences of a phrase whose preceding words differ and whose following words differ.
If they are q words apart and the phrase has at least q words, they are adjacent or overlap, and form a run of period q.
Runs therefore correspond to nearby maximal pairs and need no extension step (Kolpakov and Kucherov, FOCS 1999).

Pairs are found by a bottom-up traversal of the suffix array's LCP intervals (Abouelhoda, Kurtz and Ohlebusch,
JDA 2004). Occurrences from different children of an interval are right-maximal. They are grouped by preceding word,
so pairs from different groups are also left-maximal.
"""

from __future__ import annotations

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from factorframe.llm.batches import (
    sizes_to_offsets,
    map_texts,
    offsets_to_parent_indices,
    split_words,
    to_list_array,
    to_struct_array,
)
from factorframe.llm.suffixes import build_lcp_array, build_suffix_array

MIN_RUN_WORDS = 12
CHUNK_BYTES = 512 << 10
RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Maps each (start, end) range to the smallest period found so far.
Periods = dict[tuple[int, int], int]


class _LcpInterval:
    """The occurrences of a phrase of ``depth`` words, grouped by preceding word.

    Groups are bucketed by text region. A region is longer than the phrase, by at most a factor of eight, so nearby
    pairs fall in the same or adjacent regions. Overlapping occurrences share a preceding word, so a region has few
    groups.
    """

    __slots__ = ("depth", "size", "shift", "regions")

    def __init__(self, depth: int):
        self.depth = depth
        self.size = 0
        self.shift = depth.bit_length()
        self.regions: dict[int, dict[int, list[int]]] = {}

    def shorten(self, depth: int) -> _LcpInterval:
        """Convert this first child into its parent interval in place, rebucketing if the regions are too large."""
        self.depth = depth
        if depth.bit_length() < self.shift - 2:
            occurrences, self.regions, self.size, self.shift = (
                self.occurrences(),
                {},
                0,
                depth.bit_length(),
            )
            for start, left_word in occurrences:
                self.file(start, left_word)
        return self

    def occurrences(self) -> list[tuple[int, int]]:
        """Return ``(start, left_word)`` for every occurrence."""
        return [
            (start, word)
            for bucket in self.regions.values()
            for word, starts in bucket.items()
            for start in starts
        ]

    def file(self, start: int, left_word: int) -> None:
        """Add an occurrence."""
        self.regions.setdefault(start >> self.shift, {}).setdefault(
            left_word, []
        ).append(start)
        self.size += 1

    def pair(self, start: int, left_word: int, periods: Periods) -> None:
        """Record the nearby maximal pairs between an occurrence from another child and those in this interval."""
        depth, region = self.depth, start >> self.shift
        for bucket in filter(
            None, map(self.regions.get, (region - 1, region, region + 1))
        ):
            for word, other_starts in bucket.items():
                if word != left_word:
                    for other_start in other_starts:
                        first, second = (
                            (other_start, start)
                            if other_start < start
                            else (start, other_start)
                        )
                        if second - first <= depth:
                            # Longer phrases are visited first, so the first period seen for a range is the smallest.
                            periods.setdefault((first, second + depth), second - first)

    def absorb(self, child: _LcpInterval, periods: Periods) -> _LcpInterval:
        """Merge in another child. Small-to-large merging moves each occurrence at most log n times."""
        small, large = (
            (child, self)
            if child.size <= self.size
            else (self, child.shorten(self.depth))
        )
        to_merge = small.occurrences()
        for start, left_word in to_merge:
            large.pair(start, left_word, periods)
        for start, left_word in to_merge:
            large.file(start, left_word)
        return large


def find_nearby_maximal_pairs(
    starts: list[int], left_words: list[int], lcp_with_next: list[int]
) -> Periods:
    """Traverse the LCP-interval tree bottom-up, given its leaves in suffix order. The last LCP value must be 0."""
    periods: Periods = {}
    stack = [_LcpInterval(0)]
    for start, left_word, lcp in zip(starts, left_words, lcp_with_next):
        if lcp > stack[-1].depth:
            stack.append(_LcpInterval(lcp))
        stack[-1].pair(start, left_word, periods)
        stack[-1].file(start, left_word)
        while stack[-1].depth > lcp:
            child = stack.pop()
            if stack[-1].depth < lcp:
                stack.append(child.shorten(lcp))
            elif len(stack) > 1:
                stack[-1] = stack[-1].absorb(child, periods)
    return periods


def find_runs(symbols: np.ndarray, least_words: int) -> np.ndarray:
    """Return ``(start, length, period)`` for all runs, sorted by start and period. The last symbol must be unique."""
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    left_words = symbols[suffix_array - 1]
    # The repeated phrase covers at least half of a run, so prune shallower intervals. Also skip subtrees with only
    # one distinct preceding word, which contain no maximal pairs.
    lcp[2 * lcp < least_words] = 0
    subtree_ids = np.cumsum(lcp == 0)
    is_left_diverse = np.zeros(len(suffix_array) + 1, bool)
    is_left_diverse[subtree_ids[(lcp > 0) & (left_words != np.roll(left_words, 1))]] = (
        True
    )
    leaf_mask = is_left_diverse[subtree_ids]
    periods = find_nearby_maximal_pairs(
        *(
            values[leaf_mask].tolist()
            for values in (suffix_array, left_words, np.roll(lcp, -1))
        )
    )
    runs = [
        (start, end - start, period)
        for (start, end), period in periods.items()
        if end - start >= least_words
    ]
    return np.array(sorted(runs, key=itemgetter(0, 2)), np.int64).reshape(-1, 3)


def _analyze_runs(least_words: int, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    # Give each text its own symbol range and end sentinel, so one suffix array can cover the whole chunk.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    codes = np.insert(words.codes.astype(np.int64), words.bounds[1:], -1)
    starts, lengths, periods = find_runs(
        offsets_to_parent_indices(text_offsets) * (len(words.distinct) + 1) + codes,
        least_words,
    ).T
    run_offsets = np.searchsorted(starts, text_offsets)
    runs = to_struct_array(
        start=starts - text_offsets[offsets_to_parent_indices(run_offsets)],
        length=lengths,
        period=periods,
    )

    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(codes))
        for offsets in (periods, lengths)
    )
    keep_mask = (np.cumsum(start_counts - end_counts) == 0) & (codes >= 0)
    retained_words = to_list_array(
        words.distinct.cast(pa.string()).take(codes[keep_mask]),
        sizes_to_offsets(keep_mask)[text_offsets],
    )
    collapsed = pc.binary_join(retained_words, " ")
    return to_struct_array(
        n_words=np.diff(words.bounds),
        runs=to_list_array(runs, run_offsets),
        collapsed=collapsed,
    )


def periodic_runs(text: Column | str, least_words: int = MIN_RUN_WORDS) -> Column:
    """Find the periodic runs in a text and return a ``(n_words, runs, collapsed)`` struct.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists every run of at least
    ``least_words`` words as ``(start, length, period)``, sorted by start and period, including nested and overlapping
    runs. ``collapsed`` drops the words after the first period of each run and joins the rest with single spaces.
    A text that is null or has no words yields no runs and collapses to an empty string. Texts are never truncated,
    and the search takes O(n log n) time and linear memory.
    """
    if least_words < 2:
        raise ValueError("a run has at least two words")
    return map_texts(
        text, lambda: partial(_analyze_runs, least_words), RUNS_SCHEMA, CHUNK_BYTES
    )


def collapse_runs(documents: DataFrame, least_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``(doc_id, n_words, runs, collapsed, longest)`` for every row, without a shuffle.

    See ``periodic_runs``. ``longest`` is the longest run, with ties broken by start and then period, or null if there
    are no runs. Duplicate rows and null ids are preserved. Other columns are ignored regardless of name, and empty
    input returns no rows.
    """
    runs_df = documents.select(
        "doc_id", periodic_runs("text", least_words).alias("found")
    ).select("doc_id", "found.*")
    return runs_df.selectExpr(
        "*",
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest",
    )
