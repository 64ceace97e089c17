"""Compile a byte-pair encoding (BPE) tokenizer into a deterministic transducer that counts tokens.

A token sequence is the encoding of its text if and only if the same holds for every adjacent pair (Berglund,
Martens and van der Merwe, CIAA 2024). An NFA can therefore choose token boundaries nondeterministically, tracking
only which tokens may follow the previous one. Every text has exactly one accepting path, so the NFA can be
determinized by subset construction (Mohri, Computational Linguistics 1997). Each transition outputs a token count
delta, which is negative when a character causes several tokens to merge.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from factorframe.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    splitmix64_finalize,
)

# A transition is packed into one integer: the target state in the high bits and the count delta in these low bits.
COUNT_BITS = 6
ZERO_COUNT_DELTA = 1 << (COUNT_BITS - 1)
COUNT_MASK = (1 << COUNT_BITS) - 1
STATES_PER_PASS = 2_000
# The first code point that takes 1, 2, 3 and 4 bytes in UTF-8, followed by the end of the Unicode range.
UTF8_BOUNDS = (0, 0x80, 0x800, 0x10000, 0x110000)
# The first symbols are reserved for characters that never merge, grouped by their token count.
UTF8_BYTE_COUNTS = np.arange(1, 5)


@dataclass(frozen=True)
class Transducer:
    """A token-counting transducer. A state is the offset of its transition row in ``table``; the start state is 0.

    Attributes:
        symbols: the symbol class of each code point.
        columns: for each pair of adjacent symbols, the column of the second in the row of any state reached by the
            first. It is -1 if no token contains the pair, in which case the second symbol transitions from the start
            state, whose row covers all symbols.
        table: the concatenated transition rows of all states.
        reached_by: the possible target states of each symbol.
    """

    symbols: np.ndarray
    columns: np.ndarray
    table: np.ndarray
    reached_by: list[np.ndarray]


def _last_merge(token: str, rank: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the pair whose merge produces the token, or None if the token's text does not encode to the token."""
    parts, max_rank = list(token), -math.inf
    while len(parts) > 2:
        best_rank, i = min(
            (rank.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(zip(parts, parts[1:]))
        )
        if best_rank == math.inf:
            return None
        parts[i : i + 2], max_rank = [parts[i] + parts[i + 1]], max(best_rank, max_rank)
    if max_rank > rank[token]:
        raise ValueError(
            f"{token!r} ranks before one of its own parts, so this is no trained byte-pair vocabulary"
        )
    return parts[0], parts[1]


class _Vocabulary:
    """The reachable tokens. A set of tokens with a common prefix is a bitmask over that prefix's sorted index range."""

    def __init__(self, rank: Mapping[str, float]):
        merges = {token: _last_merge(token, rank) for token in rank if len(token) > 1}
        self._rank = rank
        self._parts = {token: parts for token, parts in merges.items() if parts}
        self.alphabet = sorted(set("".join(self._parts)))
        if not all(char in rank for char in self.alphabet):
            raise ValueError("every character of a token must be a token too")
        self.tokens = sorted([*self.alphabet, *self._parts])
        self.runs: dict[str, range] = {}
        self.extensions = defaultdict(list)
        self.followers = defaultdict(set)
        by_left_part = defaultdict(list)
        for index, token in enumerate(self.tokens):
            for length in range(1, len(token) + 1):
                prefix = token[:length]
                if prefix not in self.runs:
                    self.extensions[prefix[:-1]].append(prefix)
                    self.followers[prefix[-2:-1]].add(prefix[-1])
                self.runs[prefix] = range(self.runs.get(prefix, [index])[0], index + 1)
            for part, parent_rank in self._edge(token, 0):
                by_left_part[part].append(
                    (parent_rank, index - self.runs[token[0]].start)
                )
        # A merge across a token boundary takes priority over any later merge, and over an equal-rank one to its right.
        self._threats = defaultdict(list)
        for token, (left, right) in self._parts.items():
            conflict_mask = sum(
                1 << bit
                for parent_rank, bit in by_left_part[right]
                if parent_rank >= rank[token]
            )
            self._threats[left].append((rank[token], right[0], conflict_mask))

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """Yield each part along one side of a token's merge tree, with the rank of the merge that consumes it."""
        yield token, math.inf
        while token in self._parts:
            yield self._parts[token][side], self._rank[token]
            token = self._parts[token][side]

    def barred_after(self, token: str) -> dict[str, int]:
        """Return bitmasks, keyed by first character, of the tokens that cannot follow this one without a merge."""
        forbidden: dict[str, int] = defaultdict(int)
        for part, parent_rank in self._edge(token, 1):
            for rank, char, conflict_mask in self._threats[part]:
                if rank < parent_rank:
                    forbidden[char] |= conflict_mask
        return forbidden


class _TokenBoundaryNFA:
    """An NFA over possible token boundaries. A state is the offset of its transition row; 0 is the dead state.

    A row has one entry for each character that can come next within a token. ``onward`` holds the target state if the
    token continues after that character, and ``ended`` holds the target state if it ends there.
    """

    def __init__(self, vocabulary: _Vocabulary):
        self._vocabulary = vocabulary
        self.columns = {
            last_char: {
                char: column
                for column, char in enumerate(sorted(vocabulary.followers[last_char]))
            }
            for last_char in ("", *vocabulary.alphabet)
        }
        self._cells = array("i")
        self._reserve("")
        self._moves: dict[tuple[str, int], tuple[int, int]] = {}
        self._rows: dict[tuple[str, bytes], int] = {}
        self.start, self._after = self._reserve(""), {}
        boundary_states = {("", ()): self.start}
        for token in vocabulary.tokens:
            context = token[-1], tuple(sorted(vocabulary.barred_after(token).items()))
            if context not in boundary_states:
                boundary_states[context] = self._reserve(token[-1])
            self._after[token] = boundary_states[context]
        for (last_char, forbidden), state in boundary_states.items():
            masks = dict(forbidden)
            self._fill(
                state,
                self._row(
                    last_char,
                    {char: ~masks.get(char, 0) for char in self.columns[last_char]},
                ),
            )
        del self._moves, self._rows
        self.onward, self.ended = np.frombuffer(self._cells, np.intc).reshape(-1, 2).T

    def _reserve(self, last_char: str) -> int:
        state = len(self._cells) // 2
        self._cells.extend([0, 0] * max(len(self.columns[last_char]), 1))
        return state

    def _fill(self, state: int, row: array) -> int:
        self._cells[2 * state : 2 * state + len(row)] = row
        return state

    def _row(self, last_char: str, allowed_masks: Mapping[str, int]) -> array:
        row = array("i", [0, 0]) * len(self.columns[last_char])
        columns = self.columns[last_char]
        for prefix, mask in allowed_masks.items():
            key = (prefix, mask & ((1 << len(self._vocabulary.runs[prefix])) - 1))
            offset = 2 * columns[prefix[-1]]
            if key[1]:
                row[offset], row[offset + 1] = self._moves.get(
                    key
                ) or self._moves.setdefault(key, self._move(*key))
        return row

    def _move(self, prefix: str, allowed_mask: int) -> tuple[int, int]:
        """Return the ``(onward, ended)`` states after a prefix of an allowed token. Identical rows share a state."""
        ranges = self._vocabulary.runs
        last_char = prefix[-1]
        end_state = self._after.get(prefix, 0) if allowed_mask & 1 else 0
        if end_state and allowed_mask == 1:
            return 0, end_state
        children = self._vocabulary.extensions[prefix]
        row = self._row(
            last_char,
            {
                child: allowed_mask >> (ranges[child].start - ranges[prefix].start)
                for child in children
            },
        )
        key = last_char, row.tobytes()
        return (
            self._rows.get(key)
            or self._rows.setdefault(key, self._fill(self._reserve(last_char), row)),
            end_state,
        )


def _advance_subsets(
    nfa: _TokenBoundaryNFA, subsets: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each subset by one character and return the new subsets and token count deltas.

    Each subset member packs an NFA state into the high bits. The low bits hold its number of completed tokens,
    relative to the running count.
    """
    indices = (subsets >> COUNT_BITS) + columns[:, None]
    residuals = (subsets & COUNT_MASK) - ZERO_COUNT_DELTA
    next_states = nfa.onward[indices].astype(np.int64)
    end_states = nfa.ended[indices].astype(np.int64)
    deltas = (residuals * (end_states > 0)).sum(axis=1) + 1
    continuing = (
        next_states << COUNT_BITS | residuals - deltas[:, None] + ZERO_COUNT_DELTA
    ) * (next_states > 0)
    return (
        np.column_stack(
            [continuing, end_states.max(axis=1) << COUNT_BITS | ZERO_COUNT_DELTA]
        ),
        deltas,
    )


def _determinize(
    nfa: _TokenBoundaryNFA, alphabet: list[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run a breadth-first subset construction. Return the transition table and each character's target states."""
    char_ids = {char: i for i, char in enumerate(alphabet)}
    successors = [
        [char_ids[char] for char in nfa.columns[last_char]]
        for last_char in (*alphabet, "")
    ]
    widths = np.array(list(map(len, successors)))
    flat_successors = np.concatenate(successors).astype(np.int64)
    successor_offsets = sizes_to_offsets(widths)
    rows = [UTF8_BYTE_COUNTS + ZERO_COUNT_DELTA]
    table_size = len(UTF8_BYTE_COUNTS) + len(alphabet)
    state_by_digest = {}
    queue = deque(
        [
            (
                np.array([[nfa.start << COUNT_BITS | ZERO_COUNT_DELTA]]),
                np.array([len(alphabet)]),
            )
        ]
    )
    discovered = []
    while queue:
        subsets, last_chars = queue.popleft()
        offsets = sizes_to_offsets(widths[last_chars])
        sources = offsets_to_parent_indices(offsets)
        columns = np.arange(offsets[-1]) - offsets[sources]
        targets, deltas = _advance_subsets(nfa, subsets[sources], columns)
        digests = splitmix64_finalize(targets.view(np.uint64)).sum(axis=1)
        digests, first_indices, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        states = np.array(
            [state_by_digest.get(digest, 0) for digest in digests.tolist()], np.int64
        )
        unseen = np.flatnonzero(states == 0)
        chars = flat_successors[
            (successor_offsets[last_chars[sources]] + columns)[first_indices[unseen]]
        ]
        row_offsets = table_size + sizes_to_offsets(widths[chars])
        states[unseen], table_size = row_offsets[:-1], row_offsets[-1]
        if table_size >= 1 << (31 - COUNT_BITS):
            raise ValueError(
                "the vocabulary needs more transitions than a table can hold"
            )
        state_by_digest.update(zip(digests[unseen].tolist(), states[unseen].tolist()))
        rows.append(
            (states[inverse] << COUNT_BITS | deltas + ZERO_COUNT_DELTA).astype(np.int32)
        )
        discovered.append(np.stack([states[unseen], chars]))
        members = np.sort(targets[first_indices[unseen]], axis=1)
        members = members[:, members.any(axis=0)]
        for start in range(0, len(unseen), STATES_PER_PASS):
            queue.append(
                (
                    members[start : start + STATES_PER_PASS],
                    chars[start : start + STATES_PER_PASS],
                )
            )
    states, chars = np.hstack(discovered).astype(np.int32)
    return np.concatenate(rows, dtype=np.int32), [
        states[chars == char] for char in range(len(alphabet))
    ]


def compile_transducer(rank: Mapping[str, float]) -> Transducer:
    """Compile a BPE vocabulary into a token-counting transducer.

    Encoding starts from single characters and repeatedly merges the adjacent pair that forms the token with the
    lowest ``rank``, leftmost first on ties. An out-of-vocabulary character counts as one token per UTF-8 byte.
    """
    vocabulary = _Vocabulary(rank)
    if not 1 < max(map(len, vocabulary.tokens), default=0) <= ZERO_COUNT_DELTA // 2:
        raise ValueError(
            f"the longest token must have 2 to {ZERO_COUNT_DELTA // 2} characters"
        )
    nfa = _TokenBoundaryNFA(vocabulary)
    alphabet = vocabulary.alphabet
    table, reached_by = _determinize(nfa, alphabet)
    symbol_ids = {char: i for i, char in enumerate(alphabet, len(UTF8_BYTE_COUNTS))}
    symbols = np.repeat(
        np.arange(len(UTF8_BYTE_COUNTS), dtype=np.int32), np.diff(UTF8_BOUNDS)
    )
    for token in rank:
        if len(token) == 1:
            symbols[ord(token)] = symbol_ids.get(token, 0)
    columns = np.full([len(UTF8_BYTE_COUNTS) + len(alphabet)] * 2, -1, np.int32)
    for last_char in alphabet:
        columns[
            symbol_ids[last_char], [symbol_ids[char] for char in nfa.columns[last_char]]
        ] = list(nfa.columns[last_char].values())
    return Transducer(
        symbols,
        columns,
        table,
        [np.zeros(1, np.int32)] * len(UTF8_BYTE_COUNTS) + reached_by,
    )
