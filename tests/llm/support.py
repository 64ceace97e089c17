"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.plans.workspace import small_table

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vi do ne pa".split(),
    "bb": "schö ung keit berg zü ach lich st ei pf".split(),
}
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    score label lang_pred guess found key node other root bucket leader kept count spans carried entries verdict ids
    piece start length tokens offset sequence_id vector copies n_links component_id frame fold word term odd.name
    tree digest lo hi copy entry leaf subroot proof runs collapsed longest n_words n_bytes n_tokens code part crowd
    """.split()
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "no id"),
    (903, "twice"),
    (903, "twice"),
    (904, "😀 \x00 ß"),
]


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        content_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else content_word

    return " ".join(generate_word() for _ in range(n_words)) + "."


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose column name collisions in operators."""
    return add_conflicting_columns(
        small_table(spark, rows, "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@contextmanager
def shuffle_writes(spark: SparkSession) -> Iterator[dict]:
    """Yield a dict whose ``bytes`` entry is set on exit to the shuffle bytes written inside the block."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = {}
    bytes_before = get_total_shuffle_bytes()
    yield metrics
    metrics["bytes"] = get_total_shuffle_bytes() - bytes_before


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, checking every pair for an edge."""
    root = {node: node for node in nodes}
    edges = [pair for pair in itertools.combinations(root, 2) if has_edge(*pair)]
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root
