"""Top-k maximum inner product search of query vectors against target vectors.

Targets are indexed in a cone tree. Each query first follows the most promising path to get a score threshold, then
visits only the other nodes whose upper bound meets that threshold, so the result is exact. Approximate search narrows
every cone by a factor (``reach``) that is calibrated on a sample to meet the requested recall.

Each task receives a bounded subset of one node's targets and queries, and returns only the top k matches per query.
Neither side is broadcast, and candidate pairs are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.plans.arrays import to_matrix
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, save_and_measure
from factorframe.search.cones import normalize_vectors
from factorframe.search.levels import (
    Layout,
    build_index,
    to_cone_directory,
    apply_to_cogroups,
    rows_per_task,
)
from factorframe.search.matches import LISTS_SCHEMA, Ranking, ShardSearch, merge_lists

CALIBRATION_QUERIES = 1000
REACHES = [step / 10 for step in range(2, 11)]
# A visit is a query routed to a node. `query` identifies one search for an id's vector; `floor` is its minimum score.
VISITS_SCHEMA = "query bigint, id bigint, features array<double>, reach double, floor double, node bigint"


class InnerProductSearch:
    """Inner product search index over targets ``(id, features)``.

    Args:
        targets: the candidate vectors to index.
        rank: the dimension of all vectors.
        ranking: how many matches to keep and how to compare them.
        excluded: pairs ``(id, target)`` that must not be returned.
        layout: the shape of the tree, which does not affect exact results.

    Attributes:
        pairs_scored: an accumulator of the pairs scored so far by the latest search, excluding calibration.
    """

    def __init__(
        self,
        targets: DataFrame,
        rank: int,
        ranking: Ranking,
        excluded: DataFrame,
        layout: Layout = Layout(),
    ):
        self._rank = rank
        self._ranking = ranking
        self._layout = layout
        self._index = build_index(targets, rank, layout)
        target_shards = self._index.members.selectExpr("id AS target", "node", "shard")
        exclusions_by_shard = lookup_join(
            excluded, target_shards, "target", "inner"
        ).groupBy("id", "node", "shard")
        self._excluded = materialize(
            exclusions_by_shard.agg(F.collect_set("target").alias("excluded"))
        )
        self.pairs_scored = targets.sparkSession.sparkContext.accumulator(0)

    def search(self, queries: DataFrame, recall: float | None = None) -> DataFrame:
        """Return the top matches for each query ``(id, features)`` as ``(id, place, target, score)``.

        If ``recall`` is set, only about that fraction of the true matches is found. In both modes, scores are exact
        and match lists are full length.
        """
        reach = 1.0 if recall is None else self._reach_needed(queries, recall)
        self.pairs_scored.value = 0
        top_matches = self._best(
            queries.selectExpr("id AS query", "id", "features", f"{reach}D AS reach")
        )
        exploded = top_matches.select("query", "scores", F.posexplode("targets"))
        return exploded.selectExpr(
            "query AS id", "pos + 1 AS place", "col AS target", "scores[pos] AS score"
        )

    def _reach_needed(self, queries: DataFrame, recall: float) -> float:
        """Return the smallest of ``REACHES`` that meets ``recall`` on a sample, using 1.0 as the exact baseline."""
        sample = queries.orderBy(F.xxhash64("id")).limit(CALIBRATION_QUERIES)
        trials = sample.withColumn("reach", F.explode(F.lit(REACHES)))
        trials = materialize(
            trials.select(
                F.monotonically_increasing_id().alias("query"),
                "id",
                "features",
                "reach",
            )
        )
        results = (
            self._best(trials)
            .join(trials, "query")
            .select("reach", "id", "targets")
            .collect()
        )
        matches = {reach: set() for reach in REACHES}
        for reach, query_id, targets in results:
            matches[reach].update((query_id, target) for target in targets)
        return next(
            reach
            for reach in REACHES
            if len(matches[reach] & matches[1.0]) >= recall * len(matches[1.0])
        )

    def _best(self, queries: DataFrame) -> DataFrame:
        initial_visits = self._descend(
            queries.withColumn("floor", F.lit(-math.inf)), only_best=True
        )
        initial_matches = self._visit(initial_visits)
        if not self._index.levels:
            return initial_matches
        initial_matches = materialize(self._merge(initial_matches))
        last_idx = self._ranking.count - 1
        threshold_sql = f"if(exists(features, x -> x != 0), get(scores, {last_idx}), -double(get(targets, {last_idx})))"
        with_threshold = initial_visits.join(
            initial_matches, "query", "left"
        ).withColumn("floor", F.expr(f"coalesce({threshold_sql}, floor)"))
        remaining_visits = self._descend(with_threshold, only_best=False).join(
            initial_visits, ["query", "node"], "anti"
        )
        return self._merge(initial_matches.union(self._visit(remaining_visits)))

    def _descend(self, queries: DataFrame, only_best: bool) -> DataFrame:
        """Route queries to the last level and return ``VISITS_SCHEMA`` rows.

        Each query goes to its most promising node if ``only_best``, otherwise to all nodes that can meet its ``floor``.
        """
        rank = self._rank
        ranking = self._ranking
        columns = ["query", "id", "features", "reach", "floor"]

        def route_to_children(batch: pa.Table, cones: pa.Table) -> pa.Table:
            cones = cones.sort_by("child")
            directory, (unit_vectors, norms) = to_cone_directory(
                cones, rank
            ), normalize_vectors(to_matrix(batch["features"], rank))
            if only_best:
                query_idx = np.arange(len(batch))
                cone_idx = directory.most_promising(unit_vectors, norms)
            else:
                thresholds = batch["floor"].to_numpy()[:, None] - ranking.margin(
                    norms * directory.longest
                )
                upper_bounds = directory.best_possible(
                    unit_vectors, norms, batch["reach"].to_numpy()[:, None]
                )
                query_idx, cone_idx = np.nonzero(upper_bounds >= thresholds)
            return (
                batch.select(columns)
                .take(query_idx)
                .append_column("node", cones["child"].take(cone_idx))
            )

        visits = queries.selectExpr(*columns, "0L AS node")
        for level in self._index.levels:
            visits = materialize(
                apply_to_cogroups(
                    visits, level, ["node"], route_to_children, VISITS_SCHEMA
                )
            )
        return visits

    def _visit(self, visits: DataFrame) -> DataFrame:
        """Search every shard of each visited node and return one match list per visit and shard."""
        rank = self._rank
        ranking = self._ranking
        leaf_size = self._layout.leaf_size
        pairs_scored = self.pairs_scored

        def search_shard(queries: pa.Table, targets: pa.Table) -> pa.Table:
            search = ShardSearch(queries, targets, rank, ranking)
            match_lists = search.run(leaf_size)
            pairs_scored.add(search.n_scored)
            return match_lists

        shard_visits = lookup_join(visits, self._index.shards, "node", "inner")
        shard_visits = shard_visits.withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        )
        shard_queries = shard_visits.join(
            self._excluded, ["id", "node", "shard"], "left"
        )
        shard_queries = materialize(
            shard_queries.select(
                "query", "features", "reach", "floor", "excluded", "node", "shard"
            )
        )
        return apply_to_cogroups(
            shard_queries,
            self._index.members,
            ["node", "shard"],
            search_shard,
            LISTS_SCHEMA,
        )

    def _merge(self, match_lists: DataFrame) -> DataFrame:
        ranking = self._ranking
        match_lists, metrics = save_and_measure(match_lists, count=F.count("*"))
        n_tasks = (
            metrics["count"]
            // rows_per_task(match_lists.sparkSession, metrics["count"])
            + 1
        )
        grouped = match_lists.withColumn(
            "task", F.pmod(F.xxhash64("query"), F.lit(n_tasks))
        ).groupBy("task")
        return grouped.applyInArrow(
            lambda batch: merge_lists(batch, ranking), LISTS_SCHEMA
        )
