"""Sequence and graph operators against brute-force definitions, many random keys per Spark job."""

import random
from collections import Counter

import pytest

from quarry.operators import graphs, sequences as seq

KEYS = 300


def _sequences(seed, alphabet=None, low=-6, high=6, max_len=11):
    rng = random.Random(seed)
    out = {}
    for key in range(KEYS):
        n = rng.randint(1, max_len)
        out[key] = [rng.choice(alphabet) if alphabet else rng.randint(low, high) for _ in range(n)]
    return out


def _table(spark, seqs, schema="key bigint, pos bigint, value bigint"):
    rows = [(k, i + 1, v) for k, vs in seqs.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("chunk_rows", [2, 3, seq.CHUNK_ROWS])
def test_max_gain_and_contiguous_sum(spark, chunk_rows):
    seqs = _sequences(1 + chunk_rows)
    df = _table(spark, seqs)
    gains = {r.key: r.max_gain for r in seq.max_gain(df, "key", "pos", "value", chunk_rows=chunk_rows).collect()}
    best = {r.key: r.best_run for r in seq.max_contiguous_sum(df, "key", "pos", "value", chunk_rows=chunk_rows).collect()}
    for k, v in seqs.items():
        assert gains[k] == max([0] + [v[j] - v[i] for i in range(len(v)) for j in range(i + 1, len(v))])
        assert best[k] == max(sum(v[i : j + 1]) for i in range(len(v)) for j in range(i, len(v)))


def test_complement_pair(spark):
    seqs = _sequences(2, low=0, high=9)
    df = _table(spark, seqs)
    got = {r.key: (r.first_pos, r.second_pos) for r in seq.complement_pair(df, "key", "pos", "value", 9).collect()}
    for k, v in seqs.items():
        want = None
        for j in range(len(v)):
            partners = [i for i in range(j) if v[i] + v[j] == 9]
            if partners:
                want = (max(partners) + 1, j + 1)
                break
        assert got.get(k) == want


def test_leave_one_out_product(spark):
    seqs = _sequences(3, low=0, high=4)
    df = _table(spark, seqs)
    got = {(r.key, r.pos): r.product for r in seq.leave_one_out_product(df, ["key"], "value").collect()}
    for k, v in seqs.items():
        for i in range(len(v)):
            p = 1
            for j, x in enumerate(v):
                if j != i:
                    p *= x
            assert got[(k, i + 1)] == p


def _longest_streak(v, k):
    best = 0
    for i in range(len(v)):
        for j in range(i, len(v)):
            window = v[i : j + 1]
            if len(window) - max(Counter(window).values()) <= k:
                best = max(best, len(window))
    return best


@pytest.mark.parametrize("k,chunk_rows", [(0, seq.CHUNK_ROWS), (1, seq.CHUNK_ROWS), (2, seq.CHUNK_ROWS), (1, 2), (2, 3)])
def test_longest_streak(spark, k, chunk_rows):
    seqs = _sequences(4 + k + chunk_rows, alphabet="ABC")
    df = _table(spark, seqs, "key bigint, pos bigint, value string")
    got = {r.key: r.longest for r in seq.longest_streak(df, "key", "pos", "value", k, chunk_rows=chunk_rows).collect()}
    for key, v in seqs.items():
        assert got[key] == _longest_streak(v, k), (v, k)


@pytest.mark.parametrize("chunk_rows", [2, seq.CHUNK_ROWS])
def test_longest_distinct_run(spark, chunk_rows):
    seqs = _sequences(8 + chunk_rows, alphabet="abcd")
    df = _table(spark, seqs, "key bigint, pos bigint, value string")
    got = {r.key: r.longest for r in seq.longest_distinct_run(df, "key", "pos", "value", chunk_rows=chunk_rows).collect()}
    for key, v in seqs.items():
        want = max(j - i + 1 for i in range(len(v)) for j in range(i, len(v)) if len(set(v[i : j + 1])) == j - i + 1)
        assert got[key] == want


@pytest.mark.parametrize("chunk_rows", [2, seq.CHUNK_ROWS])
def test_merge_intervals(spark, chunk_rows):
    rng = random.Random(9 + chunk_rows)
    rows, raw = [], {}
    for key in range(KEYS):
        ivs = []
        for _ in range(rng.randint(1, 8)):
            s = rng.randint(0, 30)
            ivs.append((s, s + rng.randint(0, 6)))
        raw[key] = ivs
        rows += [(key, s, e) for s, e in ivs]
    df = spark.createDataFrame(rows, "key bigint, s bigint, e bigint")
    got = {}
    for r in seq.merge_intervals(df, "key", "s", "e", chunk_rows=chunk_rows).collect():
        got.setdefault(r.key, []).append((r.span_start, r.span_end, r.events))
    for key, ivs in raw.items():
        merged = []
        for s, e in sorted(ivs):
            if merged and s <= merged[-1][1]:
                merged[-1] = [merged[-1][0], max(merged[-1][1], e), merged[-1][2] + 1]
            else:
                merged.append([s, e, 1])
        assert sorted(got[key]) == [tuple(m) for m in merged]


def _balanced(events):
    stack = []
    for kind, is_open in events:
        if is_open:
            stack.append(kind)
        elif not stack or stack.pop() != kind:
            return False
    return not stack


@pytest.mark.parametrize("chunk_rows", [2, 3, seq.CHUNK_ROWS])
def test_balanced_nesting(spark, chunk_rows):
    rng = random.Random(10 + chunk_rows)
    rows, raw = [], {}
    for key in range(KEYS):
        if rng.random() < 0.4:
            # a valid sequence built by random nesting
            events, stack = [], []
            for _ in range(rng.randint(1, 6)):
                if stack and rng.random() < 0.5:
                    events.append((stack.pop(), False))
                else:
                    kind = rng.choice("AB")
                    stack.append(kind)
                    events.append((kind, True))
            events += [(k, False) for k in reversed(stack)]
        else:
            events = [(rng.choice("AB"), rng.random() < 0.5) for _ in range(rng.randint(1, 8))]
        raw[key] = events
        rows += [(key, i + 1, kind, is_open) for i, (kind, is_open) in enumerate(events)]
    df = spark.createDataFrame(rows, "key bigint, pos bigint, kind string, is_open boolean")
    got = {r.key: r.valid for r in seq.balanced_nesting(df, "key", "pos", "kind", "is_open", chunk_rows=chunk_rows).collect()}
    for key, events in raw.items():
        assert got[key] == _balanced(events), events
    examples = {
        0: [("P", True), ("S", True), ("S", False), ("P", False)],
        1: [("P", True), ("S", True), ("P", False), ("S", False)],
        2: [("P", False), ("P", True)],
    }
    ex = spark.createDataFrame(
        [(k, i + 1, kind, o) for k, evs in examples.items() for i, (kind, o) in enumerate(evs)],
        "key bigint, pos bigint, kind string, is_open boolean",
    )
    assert {r.key: r.valid for r in seq.balanced_nesting(ex, "key", "pos", "kind", "is_open").collect()} == {
        0: True, 1: False, 2: False,
    }


def test_multisets_and_duplicates(spark):
    seqs = _sequences(11, alphabet="abc", max_len=4)
    df = _table(spark, seqs, "key bigint, pos bigint, value string")
    dup = {r.key: r.has_duplicates for r in seq.has_duplicates(df, "key", "value").collect()}
    groups = {r.key: (r.group_id, r.group_size, r["items"]) for r in seq.group_by_multiset(df, "key", "value").collect()}
    canon = {k: tuple(sorted(v)) for k, v in seqs.items()}
    for k, v in seqs.items():
        assert dup[k] == (len(set(v)) < len(v))
        same = [j for j in seqs if canon[j] == canon[k]]
        assert groups[k] == (min(same), len(same), len(v))
    left = df.where("key % 2 = 0")
    right = df.where("key % 2 = 1").selectExpr("key - 1 AS key", "pos", "value")
    match = {r.key: r.same for r in seq.multiset_match(left, right, "key", "value").collect()}
    for k in range(0, KEYS, 2):
        assert match[k] == (Counter(seqs[k]) == Counter(seqs[k + 1]))


def test_drop_nth_from_end(spark):
    seqs = _sequences(12, max_len=5)
    df = _table(spark, seqs)
    kept = {}
    for r in seq.drop_nth_from_end(df, "key", ["pos"], 2).collect():
        kept.setdefault(r.key, []).append(r.pos)
    for k, v in seqs.items():
        want = [i + 1 for i in range(len(v)) if len(v) < 2 or i != len(v) - 2]
        assert sorted(kept.get(k, [])) == want


def _walk(nxt, start):
    seen, cur, steps = {start}, start, 0
    while nxt.get(cur) is not None:
        cur = nxt[cur]
        steps += 1
        if cur in seen:
            return None, None
        seen.add(cur)
    return cur, steps


def test_pointer_graphs(spark):
    rng = random.Random(13)
    n = 400
    ids = list(range(n))
    pointers = {}
    for i in ids:
        roll = rng.random()
        if roll < 0.08:
            pointers[i] = None
        elif roll < 0.10:
            pointers[i] = n + rng.randint(0, 50)  # names no row
        else:
            pointers[i] = rng.randint(0, n - 1)
    values = {i: rng.randint(0, 5) for i in ids}
    df = spark.createDataFrame([(i, pointers[i], values[i]) for i in ids], "id bigint, nxt bigint, val bigint")
    nxt = {i: (p if p is not None and p < n else None) for i, p in pointers.items()}
    got = {r.id: r for r in graphs.detect_cycles(df, "id", "nxt").collect()}
    on_cycle = set()
    for i in ids:
        seen, cur = [], i
        while cur is not None and cur not in seen:
            seen.append(cur)
            cur = nxt[cur]
        if cur is not None:
            on_cycle.update(seen[seen.index(cur) :])
    for i in ids:
        end, steps = _walk(nxt, i)
        assert got[i].in_loop == (i in on_cycle)
        assert got[i].reaches_loop == (end is None)
        assert got[i].depth == steps
    comps = {r.id: (r.component, r.size) for r in graphs.connected_components(
        df.selectExpr("id"), df.where(f"nxt < {n}").selectExpr("id AS src", "nxt AS dst")
    ).collect()}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, p in nxt.items():
        if p is not None:
            a, b = find(i), find(p)
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    for root, group in members.items():
        for i in group:
            assert comps[i] == (min(group), len(group))
    sums = {r.root_id: r for r in graphs.path_sums(df, "id", "nxt", "val", 7).collect()}
    children = {}
    for i, p in pointers.items():
        if p is not None:
            children.setdefault(p, []).append(i)
    for root in [i for i in ids if pointers[i] is None]:
        paths, stack = [], [(root, values[root])]
        while stack:
            node, total = stack.pop()
            kids = children.get(node, [])
            if not kids:
                paths.append(total)
            stack += [(c, total + values[c]) for c in kids]
        assert (sums[root].leaves, sums[root].max_path, sums[root].has_target) == (len(paths), max(paths), 7 in paths)
    assert set(sums) == {i for i in ids if pointers[i] is None}


def test_grid_components(spark):
    cells = spark.createDataFrame([(0, 0), (1, 1), (1, 2), (2, 2), (5, 5)], "r bigint, c bigint")
    comps = {(r.r, r.c): r.size for r in graphs.grid_components(cells, "r", "c").collect()}
    assert comps == {(0, 0): 1, (1, 1): 3, (1, 2): 3, (2, 2): 3, (5, 5): 1}
    snake = [(0, c) for c in range(12)] + [(r, 11) for r in range(1, 12)] + [(11, c) for c in range(12)]
    got = graphs.grid_components(spark.createDataFrame(snake, "r bigint, c bigint"), "r", "c")
    assert got.select("component").distinct().count() == 1


@pytest.mark.parametrize("buckets", [1, 5, 16])
def test_row_index_and_quantiles_with_heavy_ties(spark, buckets):
    import numpy as np

    from quarry.operators import aggregates as agg
    from quarry.operators.ordering import with_row_index

    rng = random.Random(20 + buckets)
    # a third of all values are one value, as a hot key would be
    values = [7] * 400 + [rng.randint(-50, 50) for _ in range(800)]
    rng.shuffle(values)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint").repartition(6)
    idx = with_row_index(df, ["v", "id"], name="i", num_buckets=buckets).collect()
    assert sorted(r.i for r in idx) == list(range(len(values)))
    in_order = [r.v for r in sorted(idx, key=lambda r: r.i)]
    assert in_order == sorted(values)
    grouped = with_row_index(df, ["id"], name="i", partition_by=["v"], num_buckets=buckets).collect()
    per_value = {}
    for r in grouped:
        per_value.setdefault(r.v, []).append((r.id, r.i))
    for pairs in per_value.values():
        assert [i for _, i in sorted(pairs)] == list(range(len(pairs)))
    q = agg.exact_quantiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()[0]
    expected = np.quantile(np.array(values, dtype=float), [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], method="linear")
    assert list(q) == pytest.approx(list(expected))
