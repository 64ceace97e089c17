"""Brute-force reference implementations of periodic run detection and Merkle trees."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_of(words, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Find periodic runs by comparing words at every lag. Returns ``(start, length, period)`` by start and period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in bounds[
            bounds[:, 1] - bounds[:, 0] >= max(period, min_words - period)
        ].tolist():
            min_periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def runs_report(doc_id, words) -> tuple:
    runs = runs_of(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    lines = (f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(*lines),
        sha256(collapsed(words, runs)),
    )


def leaf_of(row) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str | None, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof: the concatenated left and right siblings at every level."""
    nodes, proofs, positions = leaves, [[] for _ in leaves], range(len(leaves))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            sha256(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return next(iter(nodes), None), proofs


def build_manifest(rows, fanout: int = 16) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each row. A row's first two fields must be its id and source."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    trees = [
        (group, *build_merkle_tree(list(map(leaf_of, group)), fanout))
        for _, group in sorted(by_source.items())
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in trees], fanout
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for (group, subroot, proofs), subroot_proof in zip(trees, subroot_proofs)
        for row, proof in zip(group, proofs)
    ]


def compute_merkle_root(leaf: str, proof) -> str:
    for left_siblings, right_siblings in proof:
        leaf = sha256(left_siblings, leaf, right_siblings)
    return leaf


def run_audit(rows, tamper=lambda row: row) -> list[tuple]:
    report = []
    for row, leaf, subroot, root, proof in build_manifest(rows):
        computed_root = compute_merkle_root(leaf_of(tamper(row)), proof)
        report.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                sha256(*map("".join, proof)),
                computed_root,
                computed_root == root,
            )
        )
    return report
