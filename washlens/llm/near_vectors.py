"""Near-duplicate vectors: a navigable small-world graph per shard, queried by every vector.

Vectors are compared within their label. Each label is cut into shards of bounded size. A shard's
graph has layers, each with a sixteenth of the nodes below it; a search walks greedily through the
upper layers and keeps a beam of the best nodes in the lowest. Beams are widened while everything
in them is a link, and for the whole shard until an audit against brute force finds enough. Cosines
in double precision decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.llm.components import connected_components
from washlens.llm.storage import stored
from washlens.llm.vectors import in_parts, unit_rows, usable

SHARD_ROWS = 16_384
#: Links per node and of these the nearest that are kept when a node has too many; the rest are its
#: oldest, which lead far.
DEGREE, NEAREST = 32, 20
LAYER = 16
BEAM = 48
BATCH = 512
#: Queries per shard pair compared with brute force, and the share of their links to be found.
AUDITED, RECALL = 128, 0.995


class Graph:
    """Layers of neighbour lists over unit vectors; layer k holds every LAYER**k-th node."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.layers = []
        step = 1
        while len(rows) // step > 2 * LAYER or step == 1:
            self.layers.append(self.linked(np.arange(0, len(rows), step)))
            step *= LAYER
        self.top = np.arange(0, len(rows), step)

    def linked(self, nodes: np.ndarray) -> np.ndarray:
        """Neighbour lists (-1: none) of one layer, whose nodes join in batches that double it."""
        links = np.full((len(self.rows), DEGREE), -1, np.int32)
        done = 0
        while done < len(nodes):
            new = nodes[done : done + max(LAYER, min(done, BATCH))]
            sims = self.rows[new] @ self.rows[new].T
            np.fill_diagonal(sims, -2)
            near = new[np.argsort(-sims, 1)[:, : DEGREE // 4]] if len(new) > 1 else np.full((1, 1), -1)
            if done:
                start = np.repeat(nodes[None, : min(done, 4)], len(new), 0)
                far, _ = self.beam(links, self.rows[new], start, BEAM)
                near = np.concatenate([far[:, : DEGREE // 2], near], 1)
            links[new, : near.shape[1]] = near
            # Links run both ways; a full list drops middling neighbours.
            ends, starts = near.ravel(), np.repeat(new, near.shape[1])
            ends, starts = ends[ends >= 0], starts[ends >= 0]
            for end in np.unique(ends):
                known = links[end][links[end] >= 0]
                both = np.concatenate([known, np.setdiff1d(starts[ends == end], known)])
                if len(both) > DEGREE:
                    order = np.argsort(-(self.rows[both] @ self.rows[end]), kind="stable")
                    keep = np.concatenate([order[:NEAREST], np.setdiff1d(np.arange(len(both)), order[:NEAREST])[: DEGREE - NEAREST]])
                    both = both[np.sort(keep)]
                links[end] = -1
                links[end, : len(both)] = both
            done += len(new)
        return links

    def beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes for each query that a walk from its start nodes reaches."""
        n, each = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.rows) + 1), bool)
        seen[:, -1] = True  # -1 stands for no neighbour
        seen[each, start] = True
        ids = np.full((n, width), -1)
        sims = np.full((n, width), -2.0)
        ids[:, : start.shape[1]] = start[:, :width]
        sims[:, : start.shape[1]] = np.einsum("qkd,qd->qk", self.rows[start[:, :width]], queries)
        opened = ids < 0
        active = np.arange(n)
        while len(active):
            waiting = np.where(opened[active], -2.0, sims[active])
            best = np.argsort(-waiting, 1)[:, :4]
            fresh = np.take_along_axis(waiting, best, 1) > -2
            active, best, fresh = active[fresh[:, 0]], best[fresh[:, 0]], fresh[fresh[:, 0]]
            if not len(active):
                break
            row = active[:, None]
            opened[row, best] = True
            around = np.where(fresh[:, :, None], links[ids[row, best]], -1).reshape(len(active), -1)
            around = np.sort(around, 1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around = np.where(seen[row, around], -1, around)
            seen[row, around] = True
            found = np.einsum("qkd,qd->qk", self.rows[around], queries[active])
            all_ids = np.concatenate([ids[active], around], 1)
            all_sims = np.concatenate([sims[active], np.where(around < 0, -2.0, found)], 1)
            all_opened = np.concatenate([opened[active], around < 0], 1)
            order = np.argsort(-all_sims, 1)[:, :width]
            ids[active] = np.take_along_axis(all_ids, order, 1)
            sims[active] = np.take_along_axis(all_sims, order, 1)
            opened[active] = np.take_along_axis(all_opened, order, 1)
        return ids, sims

    def within(self, queries: np.ndarray, least: float, width: int) -> list[np.ndarray]:
        """For each query, the nodes found with a cosine of ``least`` or more."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(queries)
        rest = np.arange(len(queries))
        while len(rest):
            if width >= len(self.rows):  # the beam holds the whole shard
                for k in rest:
                    out[k] = np.flatnonzero(self.rows @ queries[k] >= least)
                break
            again = []
            for k in range(0, len(rest), BATCH):
                part = rest[k : k + BATCH]
                start = np.repeat(self.top[None, :width], len(part), 0)
                for links in self.layers[:0:-1]:
                    start = self.beam(links, queries[part], start, max(4, start.shape[1]))[0][:, :4]
                ids, sims = self.beam(self.layers[0], queries[part], start, width)
                for q, i, s in zip(part, ids, sims):
                    out[q] = i[s >= least]
                again.append(part[sims[:, -1] >= least])
            rest, width = np.concatenate(again), 4 * width
        return out


def audited_links(graph: Graph, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """Links of all queries, from beams widened until the audited ones have enough of theirs."""
    width = BEAM
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = queries[sample] @ graph.rows.T >= least
    while True:
        found = graph.within(queries[sample], least, width)
        # A beam as wide as the shard has compared everything. Cosines on the threshold may still be
        # rounded differently here and there.
        if width >= len(graph.rows) or sum(map(len, found)) >= RECALL * true.sum():
            return graph.within(queries, least, width)
        width *= 2


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Vectors of one label that are linked by a cosine of ``least`` or more, and their groups.

    Takes ``vec_id, embedding, label``; returns for each row ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable, its own included) and ``kept``.
    Rows without a label, and vectors that are null, zero or not finite, link with nothing. Vectors
    of different lengths never link. Equal vectors are compared once and counted as often as they
    occur.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    good = rows.where(usable() & F.col("label").isNotNull()).withColumn("size", F.size("embedding"))
    distinct = good.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    # A null id can't name a group of copies, so such rows stay alone.
    shards = stored(in_parts(distinct.where("node IS NOT NULL"), "node", SHARD_ROWS, ["label", "size"], "shard"), "shards")
    # Each pair of a label's shards is one task, and each shard with itself.
    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other")
    paired = shards.select("*", other).select(
        "label", "size", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"),
        (F.col("shard") > F.col("other")).alias("asks"), "node", "copies", "embedding",
    )

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        same = group["low"].iloc[0] == group["high"].iloc[0]
        asks = np.ones(len(group), bool) if same else group["asks"].to_numpy()
        held = np.arange(len(group)) if same else np.flatnonzero(~asks)
        asking = np.flatnonzero(asks)
        units, copies = unit_rows(group["embedding"]), group["copies"].to_numpy()
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        if len(held) and len(asking):
            for q, found in zip(asking, audited_links(Graph(units[held]), units[asking], least)):
                found = held[found]
                found = found[found != q]
                links[q] += copies[found].sum()
                if not same:
                    links[found] += copies[q]
                for k in found:
                    a, b = top(q), top(k)
                    root[max(a, b)] = min(a, b)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[[top(k) for k in range(len(nodes))]]})

    found = stored(paired.groupBy("label", "size", "low", "high").applyInPandas(linked, "node long, links long, root long"), "found")
    parts = connected_components(found, "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).join(parts, "node", "left")
    named = distinct.join(counts, "node").select(
        "label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked_rows = good.where("vec_id IS NOT NULL").join(named, ["label", "embedding"])
    alone = rows.where(~(usable() & F.col("label").isNotNull()) | F.col("vec_id").isNull())
    return (
        linked_rows.select("vec_id", "n_links", "component_id")
        .unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
