"""The conversation trie against nodes found by listing every prefix."""

import hashlib
import random

import pytest

from quotewise.llm import prefix_trie


def made_up_conversations():
    """Invented turns: shared starts, copies, a long run shared by many, null and repeated turn numbers."""
    rng = random.Random(8)
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "", "well"])) for _ in range(rng.randint(1, 5))]
             for i in range(0, 150)}
    shared = [("system", f"rule {i}") for i in range(12)]
    talks |= {i: shared + [("user", str(rng.randint(0, 30)))] * rng.randint(0, 3) for i in range(9000, 9080)}
    talks |= {i: shared for i in range(-5, 0)}
    return talks


def expected_nodes(talks):
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, total = {}, {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        below = [total[c] for c in children.get(prefix, [])]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        total[prefix] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    rows = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                     len(children.get(prefix, [])), *total[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [1, 7, 2000])
def test_trie_equals_listed_prefixes(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "CONTAINER", size)
    talks = made_up_conversations()
    # Texts of null, a null first turn number and a clashing column are made up for the test.
    rows = [(conv, None if at == 0 else at, role, text or None, "clash")
            for conv, turns in talks.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(3)
    silent = spark.createDataFrame([(777,), (778,), (0,)], "conv_id long")
    found = prefix_trie.build_trie(turns, silent)
    assert found.columns == prefix_trie.NODE_COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == expected_nodes(talks | {777: [], 778: []})


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.build_trie(none).count() == 0
