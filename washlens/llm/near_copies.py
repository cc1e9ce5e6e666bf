"""Near-duplicate documents: bottom-k sketches from one hash function, then exact Jaccard.

A document is the set of its word shingles. Its sketch keeps the ``SKETCH`` smallest hash values of
that set. Documents that share enough of their words share most of their sketches, so an inverted
list per retained value brings them together. Only the rarest values of a sketch need lists, which
keeps passages and word pairs that many documents share from pairing those documents up. Sketches
of a pair's union then estimate its similarity, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlens.llm.components import connected_components
from washlens.llm.storage import SMALL_ROWS, in_pieces, leaving_no_memory, small_or_shuffled, stored

#: Hash values that a sketch retains.
SKETCH = 32
#: Rarest values of a full sketch that get inverted lists. Two documents at the threshold share
#: 25.6 of 32 values on average and fewer than 14 once in about 500,000 pairs; with 14 in common,
#: they share ``TOGETHER`` of their 22 rarest values at least.
LISTED, TOGETHER = 22, 4
#: Estimates may fall this far below the threshold before a pair is given up without a look at the
#: full sets. That loses about one in five million pairs whose similarity is exactly 0.8, fewer above.
SLACK = 0.4
#: Lists in which a large set must meet a typical member before the two are compared at once. Other
#: pairs wait until it is known which sets are connected anyway.
MEETINGS = 2
#: Members that each list is linked through before the pairs left over are compared.
CENTERS = 3
#: Lists longer than this look at their members' full sets before pairing them.
CROWD = 64
#: A shingle that so many sets hold at most pairs them up directly.
FEW = 32
#: Members this close to a crowded list's center (by Jaccard distance) are compared through their
#: differences from it.
REACH = 0.3
#: Bits of a full set's outline. Sets of up to some 1,000 shingles differ visibly in so many.
OUTLINE = 512


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.

    Words are what ASCII white space separates. A text with fewer words than a shingle is one
    shingle; without words, none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode("utf-8", "replace").lower().split()), np.uint64)
    if not len(hashes):
        return hashes.view(np.int64)
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def content_of(shingle_set: np.ndarray) -> bytes | None:
    """A 128-bit name for a shingle set; None for the empty one."""
    return xxhash.xxh3_128_digest(shingle_set.tobytes()) if len(shingle_set) else None


def outline(shingle_set: np.ndarray) -> np.ndarray:
    """For each of ``OUTLINE`` bits, whether an odd number of the set's shingles fall on it.

    Shingles that two sets share cancel out when their outlines are compared, so the sets differ by
    at least as many shingles as their outlines differ by bits.
    """
    odd = np.bincount(shingle_set & (OUTLINE - 1), minlength=OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, content, n_shingles, sketch``; equal ``content`` means equal shingle sets."""

    @leaving_no_memory
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "content": [content_of(s) for s in sets],
                "n_shingles": [len(s) for s in sets],
                "sketch": [s[:SKETCH] for s in sets],
            })

    return docs.select("doc_id", "text").mapInPandas(
        sketched, "doc_id long, content binary, n_shingles long, sketch array<long>"
    )


def rare_values(classes: DataFrame, similarity: float) -> DataFrame:
    """``value, content, typical``: classes under the rarest values of their sketches that others hold too.

    ``typical`` is higher the fewer values of a sketch are its own: in a group of edited copies, the
    version that the others derive from has none.

    Values are ranked by how many sketches hold them. Those of one sketch alone pair nothing, but
    take their places in the ranking.
    """
    held = classes.select("content", "n_shingles", F.explode("sketch").alias("value"))
    shared = held.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    found = held.join(shared, "value")
    mine = Window.partitionBy("content")
    kept = F.least("n_shingles", F.lit(SKETCH))
    # Small sets are their own sketches, where the threshold bounds the difference exactly.
    listed = F.when(F.col("n_shingles") > SKETCH, LISTED).otherwise(
        F.floor(kept * (1 - similarity) + 1e-9) + 1
    )
    return (
        found.withColumn("alone", kept - F.count("*").over(mine))
        .withColumn("place", F.col("alone") + F.row_number().over(mine.orderBy("holders", "value")))
        .withColumn("typical", -F.col("alone"))
        .where(F.col("place") <= listed)
        .select("value", "content", "typical", "n_shingles")
    )


def short(values: str) -> F.Column:
    """Hash values cut to 32 bits, in the same order. They need half the space in tables of pairs."""
    return F.transform(values, lambda v: F.shiftright(v, 32).cast("int"))


def estimated(a: str, b: str) -> F.Column:
    """Jaccard estimate from the smallest values of two sketches' union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def close_sizes(a: str, b: str, percent: int) -> F.Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def close_outlines(a: str, b: str, total: F.Column, percent: int) -> F.Column:
    """Whether sets with these outlines and ``total`` shingles can be similar enough; true if an outline is missing."""
    bits = sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(OUTLINE // 64))
    return F.coalesce((100 + percent) * bits <= (100 - percent) * total, F.lit(True))


def star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each list's members paired with its ``CENTERS`` most typical ones, if their sizes allow it and they meet often enough."""
    member = F.struct("content", "n_shingles")
    chosen = [F.max_by(member, F.struct("typical", F.xxhash64("content", F.lit(k)))) for k in range(CENTERS)]
    centers = stored(members.groupBy("value").agg(F.array_distinct(F.array(*chosen)).alias("centers")), "centers")
    pairs = members.join(centers, "value").select("content", "n_shingles", F.explode("centers").alias("center"))
    pairs = pairs.where(F.col("content") != F.col("center.content")).where(close_sizes("n_shingles", "center.n_shingles", percent))
    meetings = F.when(F.least("n_shingles", "center.n_shingles") > SKETCH, MEETINGS).otherwise(1)
    pairs = pairs.select(F.least("content", "center.content").alias("a"), F.greatest("content", "center.content").alias("b"), meetings.alias("needed"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("n >= needed").select("a", "b")


def crowd_shingles(crowd: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What the full sets of a crowd say about their pairs, as two tables.

    ``content, component, shingle`` lists the shingles held by few sets (two to ``FEW``) that lead a
    set: ordered from rare to common, a set and one similar to it share at least one of these, or
    none that few sets hold, since otherwise too little would be left to share.
    ``content, n_wide`` counts a set's widely held shingles.
    """
    held = sets.select("content", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("content").alias("content"))
    counts = stored(counts.where(F.col("holders") <= FEW), "counts")
    alone = counts.where("holders = 1").groupBy("content").agg(F.count("*").alias("n_alone"))
    sizes = stored(crowd.join(alone, "content", "left").fillna(0, ["n_alone"]), "sizes")
    mine = Window.partitionBy("content").orderBy("holders", "shingle")
    few = held.join(counts.where("holders > 1").select("shingle", "holders"), "shingle")
    few = stored(few.withColumn("place", F.row_number().over(mine)), "few")
    n_few = few.groupBy("content").agg(F.count("*").alias("n_few"))
    wide = sizes.join(n_few, "content", "left").fillna(0, ["n_few"])
    leads = 100 * (F.col("n_alone") + F.col("place") - 1) <= (100 - percent) * F.col("n_shingles")
    return (
        few.join(sizes, "content").where(leads).select("content", "component", "n_shingles", "shingle"),
        wide.select("content", (F.col("n_shingles") - F.col("n_alone") - F.col("n_few")).alias("n_wide")),
    )


def spokes(crowded: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of crowded lists beside their list's most typical member, the center, as two tables.

    ``value, content, component, center`` has a row for each place in a list. ``content, center,
    component, n_shingles, n_center, outline, delta, distance`` says once for both how they differ; ``delta``
    holds the shingles that one has and the other lacks.
    """
    typical = F.max_by("content", F.struct("typical", F.xxhash64("content")))
    centers = stored(crowded.groupBy("value").agg(typical.alias("center")), "centers")
    members = stored(crowded.select("value", "content", "component").join(centers, "value"), "spokes")
    center_sets = stored(sets.join(centers.select(F.col("center").alias("content")).distinct(), "content"), "center-sets")
    # Sent to every executor if small, so that the members of a frequent center stay spread out.
    if (center_sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= SMALL_ROWS:
        center_sets = F.broadcast(center_sets)
    delta = F.array_union(F.array_except("shingles", "center_shingles"), F.array_except("center_shingles", "shingles"))
    measured = (
        members.select("content", "component", "center").distinct()
        .join(sets, "content")
        .join(center_sets.select(F.col("content").alias("center"), F.col("shingles").alias("center_shingles")), "center")
        .select("content", "center", "component", F.size("shingles").alias("n_shingles"), F.size("center_shingles").alias("n_center"), "outline", delta.alias("delta"))
        .withColumn("distance", 2 * F.size("delta") / (F.col("n_shingles") + F.col("n_center") + F.size("delta")))
    )
    return members, stored(measured, "deltas")


def pairs_around_centers(around: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that could be similar enough, judged by their differences from a center.

    Two sets differ by what is in one ``delta`` but not in the other. So a pair may differ little
    only if its deltas have much in common: at least ``needed`` shingles. Ordered from rare to
    common, the deltas then share one of their first ``size - needed + 1`` shingles. Sets similar to
    the center are paired with it alone. Of any other pair, one is not similar to the center, which
    bounds ``needed`` from below for each side alone. Copies with edits of their own therefore don't
    meet, however many copies the center has. Pairs that do meet must also have close outlines.
    """
    # Similar sets a and b differ by at most this share of |a| + |b|.
    share = (100 - percent) / (100 + percent)
    at_least = lambda number: F.greatest(F.lit(1), F.ceil(number - 1e-9))
    each = around.withColumn("size", F.size("delta")).drop("distance")
    parts = stored(each.withColumn("shingle", F.explode("delta")).drop("delta"), "parts")
    holders = parts.groupBy("center", "shingle").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("center", "content").orderBy("holders", "shingle")
    excess = F.col("size") - share * (F.col("n_shingles") + F.col("n_center"))
    with_far = (F.col("size") + share * (F.col("n_center") - F.col("n_shingles"))) / 2
    placed = stored(
        parts.join(holders, ["center", "shingle"])
        .withColumn("place", F.row_number().over(order))
        .where("holders > 1")
        .withColumn("far", excess > 1e-9)
        .withColumn("first", F.col("place") <= F.col("size") - at_least(with_far) + 1)
        .where(F.col("first") | (F.col("far") & (F.col("place") <= F.col("size") - at_least(excess / (1 + share)) + 1))),
        "leading",
    )
    to_center = each.where((excess <= 1e-9) & (F.col("content") != F.col("center")))
    far = placed.where("far").select("center", "shingle", *(F.col(c).alias(f"far_{c}") for c in ("content", "component", "n_shingles", "size", "place", "outline")))
    needed = at_least((F.col("size") + F.col("far_size") - share * (F.col("n_shingles") + F.col("far_n_shingles"))) / 2)
    pairs = (
        far.join(placed.where("first"), ["center", "shingle"])
        .where("component != far_component")
        .where((F.col("place") <= F.col("size") - needed + 1) & (F.col("far_place") <= F.col("far_size") - needed + 1))
        .where(close_outlines("outline", "far_outline", F.col("n_shingles") + F.col("far_n_shingles"), percent))
        .select(F.col("far_content").alias("a"), F.col("content").alias("b"))
    )
    pairs = pairs.unionByName(to_center.select(F.col("content").alias("a"), F.col("center").alias("b")))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def open_pairs(members: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of list members that are not connected yet and could be similar enough.

    Members of a list's largest component are not paired with each other, so the number of pairs
    follows the list's length times the few members outside that component. Crowded lists look at
    full sets first. Two texts either share a shingle that few others hold, which pairs them up
    directly, or have at most their widely held shingles in common. If even all of those wouldn't
    reach the threshold, the pair is left out. Members near their list's center are compared through
    their differences from it, and only those far from it one by one.
    """
    parts = members.groupBy("value", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("value").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
    largest = stored(largest.where("all > top.n").select("value", F.col("top.component").alias("home"), (F.col("all") > CROWD).alias("crowded")), "homes")
    lists = short(F.collect_list("value").over(Window.partitionBy("content")))
    placed = stored(members.join(largest, "value").withColumn("lists", lists), "placed")
    crowd = placed.where("crowded").select("content", "component").distinct()
    crowd = stored(crowd.join(classes.select("content", "doc_id", "n_shingles"), "content"), "crowd")
    sets = shingle_sets(crowd, classes, docs, words)
    few, wide = crowd_shingles(crowd, sets, percent)
    partner = few.select("shingle", F.col("content").alias("b"), F.col("component").alias("part"), F.col("n_shingles").alias("n_partner"))
    direct = few.withColumnRenamed("content", "a").join(partner, "shingle").where("a < b AND part != component")
    direct = direct.where(close_sizes("n_shingles", "n_partner", percent)).select("a", "b")
    able = stored(
        placed.join(wide.join(sets.select("content", "outline"), "content"), "content", "left")
        .withColumn("most", F.when(F.col("crowded"), F.col("n_wide")).otherwise(F.col("n_shingles")))
        .fillna(0, ["most"])
        .where(100 * F.col("most") >= percent * F.col("n_shingles"))
        .select("value", "content", "component", "home", "n_shingles", "most", "lists", "crowded", "typical", "outline"),
        "able",
    )
    places, deltas = spokes(able.where("crowded"), sets)
    # A set similar to one within reach is at most this much farther away.
    around = pairs_around_centers(deltas.where(F.col("distance") <= REACH + 1 - percent / 100 + 1e-9), percent)
    near = places.join(deltas.where(F.col("distance") <= REACH).select("content", "center"), ["content", "center"]).select("value", "content")
    able = stored(able.join(near, ["value", "content"], "left_anti"), "distant")
    others = able.where("component != home").select(
        "value", *(F.col(c).alias(f"other_{c}") for c in ("content", "component", "n_shingles", "most", "lists", "outline"))
    )
    most = F.least("most", "other_most")
    # A pair that meets in several lists is taken from the first of them.
    shared = F.array_intersect("lists", "other_lists")
    needed = F.when(F.least("n_shingles", "other_n_shingles") > SKETCH, TOGETHER).otherwise(1)
    listed = (
        others.join(able, "value")
        .where("other_component != component AND (component = home OR other_content < content)")
        .where(100 * most >= percent * (F.col("n_shingles") + F.col("other_n_shingles") - most))
        .where(close_outlines("outline", "other_outline", F.col("n_shingles") + F.col("other_n_shingles"), percent))
        .where((F.size(shared) >= needed) & (F.shiftright("value", 32) == F.array_min(shared)))
        .select(F.least("other_content", "content").alias("a"), F.greatest("other_content", "content").alias("b"))
    )
    return listed.unionByName(direct).unionByName(around)


def shingle_sets(rows: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``content, shingles, outline``: the full sets of the classes that ``rows`` names, from one document of each."""
    ids = stored(classes.select("content", "digest", "doc_id").join(rows.select("content").distinct(), "content"), "ids")

    @leaving_no_memory
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            sets = pd.DataFrame({"content": batch["content"], "shingles": [shingles(t, words) for t in batch["text"]]})
            sets["outline"] = [outline(s) for s in sets["shingles"]]
            # A repeated id may bring texts of other classes too.
            yield sets[[content_of(s) == d for s, d in zip(sets["shingles"], batch["digest"])]]

    texts = docs.select("doc_id", "text").join(small_or_shuffled(ids), "doc_id").select("content", "digest", "text")
    sets = stored(texts.mapInPandas(full, "content long, shingles array<long>, outline array<long>"), "sets")
    # Only a repeated id brings a class twice. Without one, the sets needn't be shuffled to tell.
    once = sets.select("content").distinct().count() == sets.count()
    return sets if once else sets.dropDuplicates(["content"])


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: contents) whose full shingle sets are similar enough."""

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("content").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    brief = classes.select("content", "n_shingles", short("sketch").alias("sketch"))
    likely = stored(
        pairs.distinct()
        .join(side(brief, "a", "sketch", "n_shingles"), "a")
        .join(side(brief, "b", "sketch", "n_shingles"), "b")
        .where(close_sizes("n_shingles_a", "n_shingles_b", percent))
        .where(estimated("sketch_a", "sketch_b") >= percent / 100 - SLACK)
        .select("a", "b"),
        "likely",
    )
    sets = shingle_sets(likely.select(F.explode(F.array("a", "b")).alias("content")), classes, docs, words)
    # The first set of each pair goes to the second one; sets that are never second stay where they are.
    firsts = side(sets, "a", "shingles").join(small_or_shuffled(likely), "a")
    seconds = side(sets, "b", "shingles").join(small_or_shuffled(stored(likely.select("b").distinct(), "seconds")), "b")
    both = firsts.join(seconds, "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(100 * common >= percent * (F.size("shingles_a") + F.size("shingles_b") - common)).select("a", "b")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; returns, for each row, ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over such links, its own included) and ``kept``
    (whether that is its own id). Null, empty and blank texts link with nothing. Repeated ids are
    rows of their own and may share a component. A null id is never another row's component; its
    ``kept`` is null.

    Exact copies are merged first. Each list of candidates is linked over a few stars, and only
    pairs that these leave unconnected are compared one by one, so a group of copies costs
    comparisons in proportion to its size and no link between groups is lost but for the rare misses
    of sketches (see ``LISTED`` and ``SLACK``).
    """
    base = stored(sketches(docs, words), "sketches")
    classes = stored(
        base.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        # A number for each class, half as long as its digest.
        .withColumnRenamed("content", "digest")
        .withColumn("content", F.monotonically_increasing_id()),
        "classes",
    )
    lists = stored(rare_values(classes, percent / 100), "lists")
    near = lambda pairs: stored(similar_pairs(pairs, classes, docs, words, percent), "links")
    links = near(star_pairs(lists, percent))
    parts = connected_components(links).withColumnRenamed("node", "content")
    members = lists.join(parts, "content", "left").withColumn("component", F.coalesce("component", "content"))
    rest = near(open_pairs(stored(members, "members"), classes, docs, words, percent))
    parts = connected_components(links.unionByName(rest)).withColumnRenamed("node", "content")
    placed = classes.select("content", "digest", "doc_id").join(parts, "content", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "content")), "placed")
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select(F.col("digest").alias("content"), "component_id")
    return (
        base.select("doc_id", "n_shingles", "content")
        .join(named, "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
