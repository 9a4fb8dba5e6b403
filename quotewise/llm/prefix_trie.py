"""A trie of conversations that share their first turns, built by bursting.

A node stands for one sequence of turns from the start of a conversation, and
its members are the conversations that start with it.  Equal conversations are
merged first, so a group of copies is one row from then on.

Every conversation begins in one container below the root.  A container with
more than `CONTAINER` different conversations bursts: the turns that all of them
share become nodes at once, and its conversations move on to smaller containers
by their next turn.  What is left when no container is too large is sorted and
swept into nodes, container by container.  Totals over subtrees are summed per
container first and then added to the nodes of all containers that burst above.

Turns are compared by a 128-bit digest of role and text, so only 16 bytes and a
length per turn are shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.components import saved

#: Different conversations that a container may hold.
CONTAINER = 2_000
#: Burst containers up to which their table is sent to all executors; it has a few numbers and a path per row.
BROADCAST_ROWS = 10_000
#: Conversation ids that differ in so many low bits only are joined to one text.
ID_BITS = 12

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NODE_COLUMNS = [f.split()[0] for f in NODE.split(", ")]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, `ids` (digest of each turn) and `sizes` (bytes of each text), in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    listed = (turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), digest.alias("id"),
                                               F.octet_length(text).cast("long").alias("size")).alias("t"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
              .select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes")))
    if conversations is None:
        return listed
    none = [F.array().cast(listed.schema[c].dataType) for c in ("ids", "sizes")]
    return (conversations.select("conv_id").filter("conv_id is not null").distinct().join(listed, "conv_id", "full")
            .select("conv_id", F.coalesce("ids", none[0]).alias("ids"), F.coalesce("sizes", none[1]).alias("sizes")))


def merge_copies(sequences: DataFrame) -> DataFrame:
    """One row per different sequence: its conversations' number, smallest id and digest of all ids.

    Ids are joined to texts in blocks of neighbouring ids; the texts of one
    sequence then stream through the digest in order, without being held together.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = (sequences.groupBy(F.md5(F.array_join(F.transform("ids", F.hex), "").cast("binary")).alias("key"),
                                F.shiftright("conv_id", ID_BITS).alias("block"))
              .agg(joined.alias("text"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
                   F.first("ids").alias("ids"), F.first("sizes").alias("sizes")))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        schema = pa.schema([("n", pa.int64()), ("first", pa.int64()), ("ids", pa.list_(pa.binary())),
                            ("sizes", pa.list_(pa.int64())), ("ends", pa.string())])
        for batch in batches:
            rows = []
            texts = batch.column("text")
            keys, numbers, firsts = (batch.column(c).to_pylist() for c in ("key", "n", "first"))
            for i, key in enumerate(keys):
                if current and current["key"] == key:
                    digest.update(b"," + texts[i].as_py().encode())
                    current["n"] += numbers[i]
                    continue
                if current:
                    rows.append({**current, "ends": digest.hexdigest()})
                current = {"key": key, "n": numbers[i], "first": firsts[i],
                           "ids": batch.column("ids")[i].as_py(), "sizes": batch.column("sizes")[i].as_py()}
                digest = hashlib.sha256(texts[i].as_py().encode())
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if current:
            yield pa.RecordBatch.from_pylist([{**current, "ends": digest.hexdigest()}], schema)

    return (blocks.repartition("key").sortWithinPartitions("key", "block")
            .mapInArrow(merged, "n long, first long, ids array<binary>, sizes array<bigint>, ends string"))


def sweep(rows: Iterator[tuple], depth: int, parent: int | None) -> list[list]:
    """Nodes of one container, its top first, from sequences in sorted order.

    Each row is (ids, sizes, n, first, ends).  The top node lies at `depth`,
    where all rows agree.  A node is a list in the order of `NODE_COLUMNS`.
    """
    nodes, path, before = [], [], None
    for ids, sizes, n, first, ends in rows:
        shared = depth
        if before is not None:
            while shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
                shared += 1
            del path[shared - depth + 1:]
        for at in range(depth + len(path), len(ids) + 1):
            if path:
                path[-1][4] += 1
            path.append([first, at, path[-1] if path else parent, 0, 0, 0, sizes[at - 1] if at else 0, NO_ENDS])
            nodes.append(path[-1])
        for node in path:
            node[0] = min(node[0], first)
            node[3] += n
        path[-1][7] = ends
        before = ids
    # Children come after their parents: going backwards, every subtree is complete when its top is reached.
    for node in reversed(nodes):
        node[6] = (node[3] - 1) * node[6] + (node[8] if len(node) > 8 else 0)
        node[5] = node[5] or 1
        above = node[2]
        if isinstance(above, list):
            if len(above) == 8:
                above.append(0)
            above[8] += node[6]
            above[5] += node[5]
    return [[*node[:2], node[2][0] if isinstance(node[2], list) else node[2], *node[3:8]] for node in nodes]


def _sweep_containers(containers: DataFrame) -> DataFrame:
    """All nodes of all containers; the top node of each also carries the container's `path`."""
    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in NODE_COLUMNS]
                           + [("path", pa.list_(pa.string()))])

        def finished(held):
            nodes = sweep([row[4:] for row in held], held[0][1], held[0][2])
            columns = [pa.array(values, field.type) for values, field in zip(zip(*nodes), schema)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([held[0][3]] + [None] * (len(nodes) - 1), schema[-1].type)],
                                              schema=schema)

        held = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != row[0]:
                    yield finished(held)
                    held = []
                held.append(row)
        if held:
            yield finished(held)

    return (containers.select("container", "depth", "parent", "path", "ids", "sizes", "n", "first", "ends")
            .repartition("container").sortWithinPartitions("container", "ids")
            .mapInArrow(swept, f"{NODE}, path array<string>"))


def _burst(rows: DataFrame) -> DataFrame:
    """The containers of `rows` that are too large, with what all of their conversations share."""
    edge = F.struct("ids", "sizes")
    found = rows.groupBy("container").agg(
        F.count("*").alias("different"), F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"),
        F.min(edge).alias("low"), F.max("ids").alias("high"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("path").alias("path")).filter(F.col("different") > CONTAINER)
    apart = F.zip_with("low.ids", "high", lambda a, b: ~a.eqNullSafe(b))
    return saved(found.withColumn("shared", F.array_position(apart, True) - 1)
                 .withColumn("sizes", F.slice("low.sizes", 1, F.col("shared").cast("int"))).drop("low", "high", "different"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations.

    `turns` holds conv_id, turn, role and text; `conversations` may name further
    conv_ids, which have no turns.  Turns are ordered by turn, null first, then
    by role; null roles and texts are empty, rows without a conv_id are left
    out, and other columns are ignored.

    Returns a node's smallest member as conv_id, its depth, the smallest member
    of its parent, n_convs, n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (bytes of text that a shared prefix saves in its
    subtree) and ends_sha256, a digest of the members that end there.  The root
    has depth 0; no conversations give no rows.
    """
    sequences = turn_sequences(turns.filter("conv_id is not null"), conversations)
    rows = saved(merge_copies(sequences).select(
        F.lit("").alias("container"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.array().cast("array<string>").alias("path"), "ids", "sizes", "n", "first", "ends"))
    settled, bursts, ended = [], [], []
    while not (burst := _burst(rows)).isEmpty():
        few = burst.count() <= BROADCAST_ROWS
        large = burst.select("container", "shared", F.col("conv_id").alias("above"))
        tagged = rows.join(F.broadcast(large) if few else large, "container", "left")
        settled.append(tagged.filter("shared is null").select(*rows.columns))
        # At most one sequence ends where its container parts: they are all different.
        ended.append(tagged.filter("size(ids) = shared").select("container", "ends"))
        following = F.hex(F.element_at("ids", (F.col("shared") + 1).cast("int")))
        moving = tagged.filter("size(ids) > shared").select(
            F.md5(F.concat("container", F.col("shared").cast("string"), F.lit(":"), following).cast("binary")).alias("container"),
            (F.col("shared") + 1).alias("depth"), F.col("above").alias("parent"),
            F.concat("path", F.array("container")).alias("path"), "ids", "sizes", "n", "first", "ends")
        bursts.append(burst)
        rows = saved(moving)
    nodes = saved(_sweep_containers(_union([*settled, rows])))
    if not bursts:
        return nodes.select(*NODE_COLUMNS)
    return nodes.select(*NODE_COLUMNS).union(_burst_nodes(_union(bursts), _union(ended), nodes))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _burst_nodes(bursts: DataFrame, ended: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that burst containers share, with the totals of everything below them."""
    def bytes_from(depth: Column) -> Column:
        """Bytes of the shared texts from the given depth on."""
        return F.aggregate(F.slice("sizes", F.greatest(depth, F.lit(1)).cast("int"), F.size("sizes")),
                           F.lit(0).cast("long"), lambda total, size: total + size)

    tops = nodes.filter("path is not null").select("path", "n_leaves", "saved_tokens").union(
        bursts.select("path", F.lit(0).cast("long"), (F.col("n_convs") - 1) * bytes_from(F.col("depth"))))
    next_to = (F.col("place") == F.size("path") - 1).cast("long")
    below = (tops.select("path", F.posexplode("path").alias("place", "container"), "n_leaves", "saved_tokens")
             .groupBy("container").agg(F.sum(next_to).alias("children"), F.sum("n_leaves").alias("n_leaves"),
                                       F.sum("saved_tokens").alias("below")))
    whole = bursts.join(below, "container").join(ended, "container", "left")
    at, last = F.col("at"), F.col("at") == F.col("shared")
    return whole.withColumn("at", F.explode(F.sequence("depth", "shared"))).select(
        "conv_id", at.alias("depth"), F.when(at == F.col("depth"), F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * bytes_from(at)).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"))
