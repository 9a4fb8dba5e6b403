"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Two fingerprints within `MAX_BITS` differing bits agree on at least two of
`MAX_BITS` + 2 blocks of bits.  The upper nodes of the index are these shared
masked patterns: every distinct fingerprint goes under one node for each pair
of blocks.  Below such a node the fingerprints lie in Gray order, in which
neighbours share most bits, and are factored into groups that keep the bits all
members agree on.  Differences between groups add up on the way down, so whole
groups are dropped as soon as their shared bits differ in too many places.

Exact copies meet in one row before anything is compared, and a node returns
only the edges of a spanning forest, so neither grows with the square of a
group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.components import connected_components, merge_sets, saved

#: Words in a shingle, seed of its hash, and differing bits up to which fingerprints link.
SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
#: Fingerprints or groups that one node of the index holds.
FANOUT = 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is 1 if it is set in over half the shingle hashes.

    ASCII letters are lower-cased and ASCII white space separates words.  A
    text with fewer words is one shingle; one without words, or null, gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words, 0)
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:last + 1].tolist(), ends[len(parts) - 1 - last:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """`id` and `bits`, the fingerprint as a signed 64-bit number, of each document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        hashed, "id long, bits long")


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_sets(bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For distinct fingerprints in Gray order, the first member of each one's linked set."""
    n = len(bits)
    parent = np.arange(n)
    if n > 4 * FANOUT:  # most of a dense cluster links to its densest part at once
        for centre in range(0, n, max(1, n // 8)):
            near = np.flatnonzero(np.bitwise_count(bits ^ bits[centre]) <= max_bits)
            parent = merge_sets(parent, near, np.full(len(near), centre))
    levels = [(bits, np.full(n, ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        shared, mask = levels[-1]
        starts = np.arange(0, len(shared), FANOUT)
        ones = np.bitwise_and.reduceat(shared & mask, starts)
        same = np.bitwise_and.reduceat(mask, starts) & ~(np.bitwise_or.reduceat(shared & mask, starts) ^ ones)
        levels.append((ones, same))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if not level:
            parent = merge_sets(parent, a, b)
            continue
        shared, mask = levels[level - 1]
        step, size = np.arange(FANOUT), len(shared)
        for i in range(0, len(a), 4096):
            left = np.repeat(a[i:i + 4096, None] * FANOUT + step, FANOUT, axis=1).ravel()
            right = np.tile(b[i:i + 4096, None] * FANOUT + step, (1, FANOUT)).ravel()
            keep = (left <= right if level > 1 else left < right) & (right < size) & (left < size)
            left, right = left[keep], right[keep]
            near = np.bitwise_count((shared[left] ^ shared[right]) & mask[left] & mask[right]) <= max_bits
            left, right = left[near], right[near]
            if level > 1 and len(left):  # groups that are one linked set already need no look inside
                width = FANOUT ** (level - 1)
                low = np.minimum.reduceat(parent, np.arange(0, n, width))
                high = np.maximum.reduceat(parent, np.arange(0, n, width))
                open_ = (low[left] != high[left]) | (low[right] != high[right]) | (low[left] != low[right])
                left, right = left[open_], right[open_]
            if len(left):
                todo.append((level - 1, left, right))
    return parent


def _node_edges(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning edges of each index node; rows arrive sorted by node."""
    held: list[np.ndarray] = []

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        node, bits, ids = rows
        starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        sizes = np.diff(np.append(starts, len(node)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(bits[pairs].view(np.uint64) ^ bits[pairs + 1].view(np.uint64)) <= max_bits]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = bits[start:start + size].view(np.uint64)
            order = np.argsort(_gray_rank(own))
            root = linked_sets(own[order], max_bits)
            own_ids = ids[start:start + size][order]
            far = root != np.arange(size)
            a.append(own_ids[root[far]])
            b.append(own_ids[far])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        if not rows.shape[1]:
            continue
        last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last node may go on in the next batch
        if last:
            yield edges(np.concatenate([*held, rows[:, :last]], axis=1))
            held = []
        elif held and held[-1][0, -1] != rows[0, 0]:
            yield edges(np.concatenate(held, axis=1))
            held = []
        held.append(rows[:, last:])
    if held:
        yield edges(np.concatenate(held, axis=1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Link all documents whose fingerprints differ in at most `max_bits` bits.

    Returns `id`, `bits` and `component`, the smallest id reachable by links
    (the document itself if it has none).  Null, empty and blank texts share
    fingerprint 0 and are linked like any other.  Other columns are ignored.
    """
    prints = saved(with_fingerprints(docs, id_col, text_col, words))
    distinct = saved(prints.groupBy("bits").agg(F.min("id").alias("id")))
    blocks = max_bits + 2
    edges_of = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges_of[i + 1]) - (1 << edges_of[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    nodes = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m).cast("long"))) for i, m in enumerate(masks)])
    under = distinct.select(F.explode(nodes).alias("node"), "bits", "id")
    links = (under.repartition("node").sortWithinPartitions("node")
             .mapInArrow(lambda batches: _node_edges(batches, max_bits), "a long, b long"))
    roots = connected_components(links)
    groups = distinct.join(roots, "id", "left").select("bits", F.coalesce("component", "id").alias("component"))
    return prints.join(groups, "bits").select("id", "bits", "component")


def document_components(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint as hex digits."""
    from quotewise.sources.tables import read_table

    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
