"""Approximate nearest neighbours from a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random plane, and keeps the strings
sorted. Vectors that share a longer prefix with the query are likelier to be near. A search starts
at the longest match in each tree and climbs all trees together, one bit at a time, until enough
candidates are below. Exact cosines then rank them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlens.llm.vectors import in_parts, unit_rows, usable

TREES, BITS = 24, 62
#: Candidates per query and block, before widening, and rows and queries that meet in one task.
CANDIDATES = 512
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Queries per task compared with brute force, and the share of their neighbours to be found.
AUDITED, RECALL = 64, 0.95
SEED = 11


class PrefixForest:
    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.planes = np.random.default_rng(SEED).standard_normal((TREES, rows.shape[1], BITS))
        keys = self.strings(rows)
        self.order = np.argsort(keys, 1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 1)

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """One row per tree: every vector's bits as a number, so that sorting compares prefixes."""
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(rows @ planes > 0) @ weights for planes in self.planes])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, enough: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, cosines) of each query's ``k`` best candidates. ``own`` is its row here, or -1."""
        keys = self.strings(queries)
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        climbing = np.arange(len(queries))
        for cut in range(BITS + 1):  # bits given up, from none to all
            for t in range(TREES):
                start = keys[t, climbing] >> cut << cut
                low[t, climbing] = np.searchsorted(self.keys[t], start)
                high[t, climbing] = np.searchsorted(self.keys[t], start + (1 << cut))
            climbing = climbing[(high - low)[:, climbing].sum(0) < enough]
            if not len(climbing):
                break
        out = []
        for q, query in enumerate(queries):
            found = np.unique(np.concatenate([self.order[t, low[t, q] : high[t, q]] for t in range(TREES)]))
            found = found[found != own[q]]
            # Row by row, so that equal vectors get equal cosines.
            cosines = (self.rows[found] * query).sum(1)
            # Rows are sorted by id, so a stable order gives ties to the smaller one.
            best = np.argsort(-cosines, kind="stable")[:k]
            out.append((found[best], cosines[best]))
        return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``embedding``; a query never finds its own id. Vectors that are
    null, zero or not finite take no part, nor do null ids; repeated ids count once, with their
    smallest vector. Vectors of another length than the query's aren't compared with it. Every block
    of vectors meets every block of queries in a task of its own, which widens its search until an
    audit against brute force finds ``RECALL`` of the true neighbours.
    """

    def ready(rows: DataFrame) -> DataFrame:
        once = rows.where(usable() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        return once.withColumn("size", F.size("embedding"))

    blocks = in_parts(ready(vectors), "vec_id", BLOCK_ROWS, ["size"], "block")
    groups = in_parts(ready(queries), "vec_id", BLOCK_QUERIES, ["size"], "part")
    n_blocks = blocks.select("size", "blocks").distinct()
    n_parts = groups.select("size", "parts").distinct()
    count_to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = blocks.join(n_parts, "size").select("size", "block", count_to("parts").alias("part"), "vec_id", "embedding")
    right = groups.join(n_blocks, "size").select("size", count_to("blocks").alias("block"), "part", F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))

    def searched(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if rows.empty or asked.empty:
            return pd.DataFrame({c: [] for c in columns})
        rows, asked = rows.sort_values("vec_id"), asked.sort_values("query_id")
        ids, units = rows["vec_id"].to_numpy(), unit_rows(asked["asked"])
        forest = PrefixForest(unit_rows(rows["embedding"]))
        at = np.minimum(np.searchsorted(ids, asked["query_id"]), len(ids) - 1)
        own = np.where(ids[at] == asked["query_id"], at, -1)
        sample = np.linspace(0, len(units) - 1, min(AUDITED, len(units))).astype(int)
        true = units[sample] @ forest.rows.T
        true[own[sample] >= 0, own[sample][own[sample] >= 0]] = -2
        due = min(k, len(ids) - 1) or 1
        last = -np.partition(-true, due - 1, 1)[:, due - 1]
        enough = CANDIDATES
        while enough < TREES * len(ids):
            found = forest.search(units[sample], own[sample], k, enough)
            if sum((c[:due] >= b - 1e-12).sum() for (_, c), b in zip(found, last)) >= RECALL * due * len(sample):
                break
            enough *= 2
        results = forest.search(units, own, k, enough)
        names = np.repeat(asked["query_id"].to_numpy(), [len(f) for f, _ in results])
        return pd.DataFrame({"query_id": names, "vec_id": ids[np.concatenate([f for f, _ in results])], "score": np.concatenate([c for _, c in results])})

    keys = ["size", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(searched, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
