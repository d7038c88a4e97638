import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import forest, near_duplicates, neighbour_graph


def groups(n, linked):
    top = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                old, new = max(top[a], top[b]), min(top[a], top[b])
                top = [new if x == old else x for x in top]
    return top


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(0)
    out = [None, "", " \n", "One two", "one TWO", "É a", "é a", "x" * 200_000]
    for _ in range(25):
        words = [f"w{k}" for k in rng.integers(0, 5_000, rng.integers(20, 200))]
        for edits in (0, 0, 1, 2, 4, 8):
            own = list(words)
            for k in rng.integers(0, len(own), edits):
                own[k] = "new"
            out.append(" ".join(own))
    return out


def test_near_duplicates_match_brute_force(spark, texts):
    df = spark.createDataFrame([(3 * k, t, 0) for k, t in enumerate(texts)] + [(None, texts[20], 0)], "doc_id long, text string, kept int")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    sets = [shingles(t) for t in texts]
    top = groups(len(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert {k: (found[3 * k].n_shingles, found[3 * k].component_id) for k in range(len(sets))} == {
        k: (len(s), 3 * top[k]) for k, s in enumerate(sets)
    }
    assert found[None].component_id is None and not found[None].kept
    left = near_duplicates.without_near_duplicates(df.unionByName(df.where("doc_id = 12")))
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({3 * x for x in top})
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 1_500, dtype=np.uint64)
    both = np.concatenate((pool[:1_000], pool[500:]))  # a third of the union in common
    signed = near_duplicates.signatures(both, np.array([0, 1_000, 2_000]), slots=240)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.1


def test_linked_sets_skip_what_is_connected():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 100, 101)]
    starts = np.arange(0, 101, 20)
    assert list(near_duplicates.linked_sets(np.concatenate(sets), starts, 75)) == [(0, 1), (0, 2), (3, 4)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 16))
    rows = [(k, (c + rng.normal(scale=s, size=16)).tolist(), k % 2) for k, (c, s) in enumerate((c, s) for c in centres for s in (0, 0, 0.05, 0.15))]
    rows += [(10_000 + k, (centres[0] + rng.normal(scale=0.02, size=16)).tolist(), 1) for k in range(300)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows += [(20_000 + k, v, 1) for k, v in enumerate(odd)] + [(30_000, rows[1][1], None), (None, rows[1][1], 1), rows[5]]
    return rows


SCHEMA = "vec_id long, embedding array<double>, label int"


def test_vector_groups_match_brute_force(spark, vectors):
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbour_graph.vector_groups(spark.createDataFrame(vectors, SCHEMA)).collect()}
    good = sorted({(i, tuple(v), label) for i, v, label in vectors if i is not None and i < 20_000})
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([x[2] for x in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    top = groups(len(good), lambda a, b: near[a, b])
    assert {x[0]: found[x[0]] for x in good} == {x[0]: (int(near[k].sum()) - 1, good[top[k]][0]) for k, x in enumerate(good)}
    assert all(found[k] == (0, k) for k in (*range(20_000, 20_006), 30_000))
    assert neighbour_graph.vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audit_counts_each_vector_once(spark):
    rng = np.random.default_rng(4)
    large = np.eye(16)[0] + rng.normal(scale=0.001, size=(300, 16))
    pairs = np.repeat(rng.normal(size=(50, 16)), 2, axis=0) + rng.normal(scale=0.001, size=(100, 16))
    nodes = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate([*large, *pairs])], "node long, label long, vector array<double>")
    only_large = spark.createDataFrame([(k, 0) for k in range(300)], "id long, component long")
    assert 0.6 < neighbour_graph._audited(nodes, only_large, 0.98) < 0.9


def test_close_copies_do_not_hide_links_to_other_groups(spark):
    rng = np.random.default_rng(5)
    across = np.sqrt(1 - 0.985**2)
    centres = [(np.eye(16)[0], 600), (np.eye(16)[1], 10), (0.985 * np.eye(16)[1] + across * np.eye(16)[2], 10)]
    rows = [c + rng.normal(scale=0.0005, size=16) for c, n in centres for _ in range(n)]
    df = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbour_graph.vector_groups(df).collect()}
    assert found == {k: (599, 0) if k < 600 else (19, 600) for k in range(620)}


def test_missing_links_raise_an_error(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "ROUNDS", 1)
    monkeypatch.setattr(neighbour_graph, "_audited", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="lack links"):
        neighbour_graph.vector_groups(spark.createDataFrame(vectors, SCHEMA))


def test_nearest_neighbours_are_exact_in_what_they_find(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    found = forest.nearest_neighbours(df, F.col("vec_id") % 10 == 0).toPandas()
    good = sorted({(i, tuple(v)) for i, v, _ in vectors if i is not None and (i < 20_000 or i == 30_000)})
    ids, rows = np.array([x[0] for x in good]), np.array([x[1] for x in good])
    hits = 0
    for query, own in found.groupby("query_id"):
        gap = np.sqrt(((rows - rows[ids == query][0]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, gap)) if ids[k] != query][:10]
        hits += len(set(own.vec_id) & set(ids[order]))
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 11))
        assert own.score.tolist() == pytest.approx([gap[ids == x][0] for x in own.vec_id])
    assert hits / len(found) >= 0.9 and found.query_id.nunique() == sum(ids % 10 == 0)
    assert forest.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_ties_among_many_equal_vectors_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    same = rng.normal(size=16).tolist()
    rows = [(1_000 - k, same, 1) for k in range(200)] + [(5_000 + k, rng.normal(size=16).tolist(), 1) for k in range(50)]
    found = forest.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(801, 1_000)).collect()
    own = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (801, 1_000)}
    assert own == {801: list(range(802, 812)), 1_000: list(range(801, 811))}


def test_queries_of_a_full_leaf_are_dealt_out(spark, vectors, monkeypatch):
    df = spark.createDataFrame(vectors, SCHEMA)
    whole = forest.nearest_neighbours(df, F.lit(True)).collect()
    monkeypatch.setattr(forest, "ASKED", 50)
    assert sorted(forest.nearest_neighbours(df, F.lit(True)).collect()) == sorted(whole)


def test_queries_are_compared_a_few_at_a_time():
    rows = np.random.default_rng(7).normal(size=(1_500, 4)).tolist()
    columns = [pa.array([0] * 1_500), pa.array([k < 1_000 for k in range(1_500)]), pa.array(range(1_500)), pa.array(rows)]
    found = list(forest._nearest(10)(iter([pa.record_batch(columns, ["cell", "asks", "id", "vector"])])))
    assert max(x.num_rows for x in found) <= 10 * forest.STEP and sum(x.num_rows for x in found) == 10_000
