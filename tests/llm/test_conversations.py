import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from quarry.llm import prefix_trie, turn_repair
from quarry.llm.shared import joined_digests

TURNS = "conv_id long, turn long, role string, text string, node string"


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(id)
    out = []
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        children = [p for p in under if len(p) == len(path) + 1]
        leaves = [p for p in under if not any(q[: len(p)] == p and q != p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), len(children), len(leaves), saved, ends))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [1, 3, 4_096])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, block):
    # the turns are made up for this test
    rng = random.Random(block)
    said = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "a" * 50)]
    conversations = {k: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 3, 5]))] for k in range(120)}
    conversations |= {k: [said[0], said[2]] for k in range(200, 290)}  # one that many repeat
    conversations[900] = [said[0]] * 60
    rows = [(k, n, r or None, t or None, "clash") for k, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", None))
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    listed = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.part):
        listed[bytes(r.node)] += r.ends
    digests = {bytes(r.node): r.digest for r in prefix_trie.end_digests(ends).collect()}
    got = []
    for r in nodes.collect():
        own = ",".join(map(str, listed[bytes(r.node)]))
        assert digests.get(bytes(r.node), hashlib.sha256(b"").hexdigest()) == hashlib.sha256(own.encode()).hexdigest()
        got.append((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, own))
    assert sorted(got, key=repr) == trie_by_hand(conversations)


def test_trie_of_nothing(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def cheapest(turns: list[int], most: int) -> tuple[int, str]:
    """All edits of turns, tried one by one: symbols as in ``turn_repair``."""
    best = (10**9, "")

    def go(k: int, cost: int, edits: str, roles: str) -> None:
        nonlocal best
        if cost > best[0] or len(edits) > most:
            return
        body = roles[1:] if roles[:1] == "s" else roles
        if body != ("ua" * len(body))[: len(body)]:
            return
        if k == len(turns) and (not roles or body and len(body) % 2 == 0):
            best = min(best, (cost, edits))
        for role in "ua":
            go(k, cost + 3, edits + "I", roles + role)
        if k < len(turns):
            go(k + 1, cost + 4, edits + "D", roles)
            if turns[k]:
                kind, late = divmod(turns[k] - 1, 2)
                go(k + 1, cost + 3 * late, edits + "K", roles + "sua?"[kind])
                for role in "ua":
                    go(k + 1, cost + 3 + 3 * late, edits + "R", roles + role)

    go(0, 0, "", "")
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    tables = turn_repair.BlockTables(3)
    symbols = range(turn_repair.SYMBOLS)
    for turns in [t for n in range(3) for t in itertools.product(symbols, repeat=n)]:
        assert tables.repaired(bytes(turns)) == cheapest(list(turns), 6), turns
    rng = random.Random(1)
    for _ in range(60):
        turns = [rng.choice(symbols) for _ in range(rng.randint(3, 6))]
        assert tables.repaired(bytes(turns)) == cheapest(turns, 9), turns


def test_blocks_of_any_width_agree():
    rng = random.Random(2)
    tables = [turn_repair.BlockTables(w) for w in (1, 2, 4)]
    for size in (0, 1, 5, 17, 1_000):
        turns = bytes(rng.choices(range(turn_repair.SYMBOLS), k=size))
        assert len({t.repaired(turns) for t in tables}) == 1


def test_repair(spark):
    # the turns are made up for this test
    said = {
        1: [(0, "user", "Hi."), (1, "assistant", "Yes!")],
        2: [(None, "system", "Be kind."), (3, "user", "Hi."), (3, "user", "Hi."), (7, "assistant", "Half a"), (8, "user", " \t")],
        3: [(1, "assistant", "Hello.")],
        4: [(1, None, None)],
        5: [(k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 3_001)],
    }
    rows = [(c, n, r, t, "clash") for c, turns in said.items() for n, r, t in turns] + [(None, 1, "user", "Nowhere.", None)]
    ids = spark.createDataFrame([(k,) for k in [*said, 6]], "conv_id long")
    report, repaired = turn_repair.repair_turns(spark.createDataFrame(rows, TURNS).repartition(4), ids)
    digests = {r.conv_id: r.digest for r in joined_digests(repaired.selectExpr("conv_id", "role || ':' || text as line"), "conv_id", "line", "\n").collect()}
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 1, 11, "KKDKD"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 0, "K" * 3_000),
        6: (0, 0, 0, 0, 0, 0, ""),
    }
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert texts[2] == ["system:Be kind.", "user:Hi.", "assistant:Half a"]
    assert texts[3] == ["user:", "assistant:Hello."] and 4 not in texts and 6 not in texts
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
