"""The dataset manifest against a tree that is hashed in plain loops."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quotewise.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The top digest, and the siblings of each leaf from the bottom up."""
    level, siblings, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 3 * 3:place // 3 * 3 + 3]
            siblings[i] += run[:place % 3] + run[place % 3 + 1:]
            at[i] = place // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], siblings


def made_up_rows():
    """Branches of many sizes, with null, empty and non-ASCII names, null and repeated keys."""
    sizes = {None: 4, "": 1, "a": 1, "b": 2, "c": 3, "d": 9, "e": 10, "é": 28, "zz": 40, "\U0001f600": 100, "f": 271}
    rows = [(k, b) for b, n in sizes.items() for k in range(n)] + [(None, "d"), (3, "d"), (3, "d"), (5, None)]
    random.Random(2).shuffle(rows)
    return [(k, b, f"text {k}" if k != 7 else None, "clash") for k, b in rows]


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_plain_hashing(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rows = spark.createDataFrame(made_up_rows(), "key long, branch string, text string, proof_note string").repartition(4)
    leaf = manifest.leaf_digest(F.col("key"), F.col("branch"), F.col("text"))
    built = manifest.build_manifest(rows.withColumn("leaf", leaf))
    found = built.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "digests", manifest.proof_digests(F.col("proof"))).collect()

    def own(key, branch, text, _):
        fields = [None if key is None else str(key), branch, text]
        return digest(*["-" if f is None else f"{len(f.encode())}:{f}" for f in fields])

    branches = {}
    for row in made_up_rows():
        branches.setdefault(row[1], []).append((-1 if row[0] is None else row[0], own(*row)))
    order = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    tops = {b: tree([leaf for _, leaf in sorted(branches[b])]) for b in order}
    root, upper = tree([tops[b][0] for b in order])
    expected = sorted(
        (str(b), leaf, tops[b][0], root, "".join(tops[b][1][i] + upper[order.index(b)]))
        for b in order for i, (_, leaf) in enumerate(sorted(branches[b])))
    assert sorted((str(r.branch), r.leaf, r.subroot, r.root, r.digests) for r in found) == expected
    assert all(r.folded == root and r.proof_note == "clash" for r in found)


def test_single_row_is_the_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, "a", "x")], "key long, branch string, leaf string")
    row = manifest.build_manifest(one).head()
    assert (row.subroot, row.root, row.proof) == ("x", "x", "")
    assert manifest.build_manifest(one.limit(0)).count() == 0
