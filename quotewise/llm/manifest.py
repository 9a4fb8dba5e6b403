"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Those of one branch (a source) are sorted and hashed together
in runs of `FANOUT` until one digest is left; the digests of the branches form
the root in the same way.  A proof holds what a row needs to get to the root by
itself, so any row can be checked without the others.

The leaves of a branch lie in aligned blocks of `BLOCK` rows.  A task hashes
each of its blocks to one digest.  The blocks then go through a butterfly: in
every round, `FANOUT` neighbouring groups of blocks swap their digests, each
block with the blocks that hold its place in the other groups.  All of them
hash the common ancestor, so after the last round every block knows its way to
the top, and nothing is sent down again.  A round moves one small row per block
to a key that at most `FANOUT` rows share.

A proof is text: one level after the other, separated by "/", each with the
digests of the run in order and "*" in the row's own place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.components import saved
from quotewise.operators.ordered import number_rows

FANOUT = 3
#: Rows hashed by one task at a time: FANOUT ** BLOCK_LEVELS.
BLOCK_LEVELS = 7
BLOCK = FANOUT ** BLOCK_LEVELS


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each as its length in UTF-8 bytes, a colon and its text, or "-" if null."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    levels = F.filter(F.split(proof, "/"), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda digest, level: sha256(F.replace(level, F.lit("*"), digest)))


def proof_digests(proof: Column) -> Column:
    """The digests of a proof, bottom to top and left to right, joined."""
    return F.translate(proof, "*/", "")


def hash_runs(digests: list[str]) -> tuple[str, list[str]]:
    """Hash digests in runs until one is left; returns it, and the proof of each digest."""
    proofs, held = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, members = [], []
        for start in range(0, len(digests), FANOUT):
            run = digests[start:start + FANOUT]
            for place, below in enumerate(held[start:start + FANOUT]):
                level = "".join([*run[:place], "*", *run[place + 1:], "/"])
                for i in below:
                    proofs[i] += level
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
            members.append([i for below in held[start:start + FANOUT] for i in below])
        digests, held = above, members
    return digests[0], proofs


def _hash_blocks(leaves: DataFrame, with_proofs: bool) -> DataFrame:
    """Hash each block of sorted leaves; one row per leaf with its proof, or one row per block.

    `leaves` is sorted by branch, block and place, and no block is spread over partitions.
    """
    kept = [c for c in leaves.columns if c != "place"]
    schema = (", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name in kept) + ", proof string"
              if with_proofs else "branch string, block long, digest string, n_leaves long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(block: pa.Table) -> pa.Table:
            digest, proofs = hash_runs(block.column("leaf").to_pylist())
            if with_proofs:
                return block.select(kept).append_column("proof", pa.array(proofs, pa.string()))
            return pa.table({"branch": block.column("branch")[:1], "block": block.column("block")[:1],
                             "digest": [digest], "n_leaves": pa.array([len(proofs)], pa.int64())})

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            first = [i for i, place in enumerate(table.column("place").to_pylist()) if place == 0 and i]
            done = [finished(table.slice(a, b - a)) for a, b in zip([0, *first], first)]
            held = table.slice(first[-1] if first else 0)
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
        if held:
            yield from finished(held).combine_chunks().to_batches()

    return leaves.mapInArrow(hashed, schema)


def exchange(nodes: DataFrame) -> DataFrame:
    """Give each node of a tree the digest at the top and its proof, by a butterfly.

    `nodes` holds `tree`, `node` (its place, from 0 without gaps) and `digest`;
    returns tree, node, top and proof.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    most = sizes.agg(F.max("size")).head()[0] or 0
    # An incomplete group has stand-ins without a digest of their own, so every place has partners.
    full = F.lit(1).cast("long")
    width = 1
    while width < most:
        full = F.when(F.col("size") > width, width * FANOUT).otherwise(full)
        width *= FANOUT
    places = F.filter(F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: F.col("node") + i * F.col("size")),
                      lambda place: place < full)
    state = nodes.join(sizes, "tree").select("tree", "size", "digest", F.explode(places).alias("node")).select(
        "tree", "size", "node", F.when(F.col("node") < F.col("size"), F.col("digest")).alias("top"), F.lit("").alias("proof"))
    step = 1
    while step < most:
        met = state.groupBy("tree", "size", F.floor(F.col("node") / (step * FANOUT)).alias("group"),
                            (F.col("node") % step).alias("offset")).agg(
            F.sort_array(F.collect_list(F.struct("node", "top", "proof"))).alias("run"))
        own = F.col("own")
        known = F.filter("run", lambda other: other.top.isNotNull())
        level = F.array_join(F.transform(known, lambda other: F.when(other.node == own.node, "*").otherwise(other.top)), "")
        joined = sha256(F.array_join(F.transform(known, lambda other: other.top), ""))
        grows = F.col("size") > step
        state = met.select("tree", "size", "run", F.explode("run").alias("own")).select(
            "tree", "size", own.node.alias("node"),
            F.when(grows & (F.size(known) > 0), joined).otherwise(own.top).alias("top"),
            F.when(grows, F.concat(own.proof, level, F.lit("/"))).otherwise(own.proof).alias("proof"))
        step *= FANOUT
    return state.filter("node < size").select("tree", "node", "top", "proof")


def build_manifest(rows: DataFrame) -> DataFrame:
    """Subroot, root and proof of every row.

    `rows` holds `key`, `branch` and `leaf` (a digest); any other columns are
    handed on.  Branches are ordered by their UTF-8 bytes, null first, and the
    rows of a branch by key, null first, then by leaf.  Repeated rows are leaves
    of their own; rows that are equal in key and leaf have interchangeable
    proofs.  A single row is its own subroot, a single branch the root.  No rows
    give no rows.
    """
    # A branch becomes a text that is never null and sorts alike.
    named = rows.withColumn("branch", F.coalesce(F.concat(F.lit("+"), "branch"), F.lit("")))
    numbered, _ = number_rows(named, ["branch", "key", "leaf"])
    starts = numbered.groupBy("branch").agg(F.min("position").alias("start"))
    place = F.col("position") - F.col("start")
    leaves = (numbered.join(starts, "branch")
              .withColumn("block", F.floor(place / BLOCK)).withColumn("place", place % BLOCK).drop("position", "start")
              .repartition("branch", "block").sortWithinPartitions("branch", "block", "place"))

    blocks = saved(_hash_blocks(leaves.select("branch", "block", "place", "leaf"), with_proofs=False))
    # A block hashes as far as its own leaves go; beside others, it goes on alone to their level.
    behind = sum((F.col("n_leaves") <= FANOUT ** n).cast("int") for n in range(BLOCK_LEVELS))
    several = F.max("block").over(Window.partitionBy("branch")) > 0
    alone = F.when(several, F.repeat(F.lit("*/"), behind)).otherwise(F.lit(""))
    blocks = blocks.withColumn("alone", alone)
    branches = saved(exchange(blocks.select(
        F.col("branch").alias("tree"), F.col("block").alias("node"), folded(F.col("digest"), F.col("alone")).alias("digest"))))
    ranked, _ = number_rows(branches.filter("node = 0").select(F.col("tree").alias("branch"), "top"), ["branch"], "rank")
    ranked = saved(ranked.withColumn("tree", F.lit("root")))
    roots = exchange(ranked.select("tree", (F.col("rank") - 1).alias("node"), F.col("top").alias("digest")))
    above = (blocks.join(branches.select(F.col("tree").alias("branch"), F.col("node").alias("block"),
                                         F.col("top").alias("subroot"), F.col("proof").alias("middle")), ["branch", "block"])
             .join(ranked.select("branch", "rank"), "branch")
             .join(roots.select((F.col("node") + 1).alias("rank"), F.col("top").alias("root"), F.col("proof").alias("upper")), "rank")
             .select("branch", "block", "subroot", "root", F.concat("alone", "middle", "upper").alias("rest")))
    proofs = _hash_blocks(leaves, with_proofs=True).join(saved(above), ["branch", "block"])
    return proofs.select(*[c for c in rows.columns if c != "branch"],
                         F.when(F.col("branch") != "", F.expr("substring(branch, 2)")).alias("branch"),
                         "subroot", "root", F.concat("proof", "rest").alias("proof"))
