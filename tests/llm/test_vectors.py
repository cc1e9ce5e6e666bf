"""Vector operators against brute force on small random vectors."""

import numpy as np
from washlens.llm.near_vectors import Graph, audited_links, near_vectors
from washlens.llm.prefix_forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def made_vectors():
    rnd = np.random.default_rng(2)
    centers = rnd.standard_normal((12, 16))
    rows = [(k, [float(np.float32(x)) for x in centers[k % 12] + 0.2 * rnd.standard_normal(16)], k % 2, "x") for k in range(600)]
    rows += [(600 + k, rows[5][1], 1, "x") for k in range(4)]
    return rows, [(700, None, 1, "x"), (701, [0.0] * 16, 1, "x"), (702, [float("nan")] * 16, 1, "x"), (703, rows[5][1], None, "x"), (704, [None] * 16, 0, "x"), (705, [], 0, "x")]


def test_links_and_groups(spark):
    good, odd = made_vectors()
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(good + odd, SCHEMA)).collect()}
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    links = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    ids, part = np.array([r[0] for r in good]), np.array([r[0] for r in good])
    for _ in range(50):
        part = np.minimum(part, np.where(links, part, 10**6).min(1))
    # The search may miss a few links, never invent any.
    true = links.sum(1)
    assert all(found[i][0] <= n for i, n in zip(ids, true)) and sum(found[i][0] for i in ids) >= 0.99 * true.sum()
    assert np.mean([found[i][1] == p for i, p in zip(ids, part)]) > 0.99
    assert all(found[r[0]] == (0, r[0]) for r in odd)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest(spark):
    good, odd = made_vectors()
    vectors = spark.createDataFrame(good + odd, SCHEMA)
    rows = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    units = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in good + odd[3:4]}
    hits = 0
    queries = [i for i in units if i % 50 == 0]
    for q in queries:
        best = sorted((-(units[i] @ units[q]), i) for i in units if i != q)[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(units[i] @ units[q] - s) < 1e-9 for _, i, s in mine)
        hits += len({i for _, i in best} & {i for _, i, _ in mine})
    assert hits >= 0.9 * 5 * len(queries) and {r.query_id for r in rows} == set(queries)
    few = vectors.where("vec_id < 3")
    assert nearest_vectors(few, few, k=5).count() == 6
    assert nearest_vectors(few, few.limit(0), k=5).count() == 0


def test_equal_vectors_are_ranked_by_id(spark):
    rnd = np.random.default_rng(4)
    for size in (7, 16, 33):
        rows = [[float(np.float32(x)) for x in rnd.standard_normal(size)] for _ in range(400)]
        equal = sorted(rnd.choice(np.arange(1, 400), 9, replace=False).tolist())
        for k in equal:
            rows[k] = rows[equal[0]]
        rows[0] = [x + 0.01 for x in rows[equal[0]]]
        vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
        found = nearest_vectors(vectors, vectors.where("vec_id = 0"), k=5).orderBy("rank").collect()
        assert [r.vec_id for r in found] == equal[:5] and len({r.score for r in found}) == 1


def test_audit_ends_with_cosines_on_the_threshold():
    rnd = np.random.default_rng(5)
    units = rnd.standard_normal((300, 24))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = Graph(units)
    for pair in range(20):
        # The cosine of one pair, as the audit rounds it.
        least = float((units[pair : pair + 1] @ units.T)[0, pair + 1])
        assert len(audited_links(graph, units, least)) == 300
