"""Exact removal of passages that an earlier document already holds.

A byte goes if a string of `LENGTH` bytes over it also starts in a document with
a smaller id.  Comparing all such strings would mean sorting every suffix of
the corpus.  Instead, each string is represented by its anchor, the substring
of `ANCHOR` bytes with the smallest hash inside it: equal strings have equal
anchors in the same place.

1. Anchors are grouped by hash.  Those of one document only are dropped.
2. The bytes around the remaining anchors are ordered column by column: each
   round adds one byte of every string to the order of its neighbours, until
   all strings around an anchor are told apart exactly.  The smallest
   document of each class of equal strings keeps it.
3. The removed spans go back to their documents.

Each step leaves a table in the shared folder, so a lost executor costs one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.components import saved
from quotewise.session import shuffle_partitions
from quotewise.sources.tables import read_table

#: Bytes of a repeated string, and of the anchor inside it.
LENGTH = 50
ANCHOR = 25
SIDE = LENGTH - ANCHOR
#: Odd multipliers of the anchor hash.
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]

MARKS = "bucket int, hash array<long>, doc array<long>, place array<int>"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) over every run of `width` values."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = pick(out[:-reach], out[reach:]), 2 * reach
    rest = width - reach
    return pick(out[:-rest], out[rest:]) if rest else out


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all LENGTH-byte strings of a text."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(raw) - ANCHOR + 1
    data = np.frombuffer(raw, np.uint8)
    words = np.ndarray(len(raw) - 7, np.uint64, data, strides=(1,)).copy()
    mixed = words[:n] * MIX[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += words[8:8 + n] * MIX[1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[2]
    mixed += words[ANCHOR - 8:ANCHOR - 8 + n] * MIX[3] + data[16:16 + n]
    mixed ^= mixed >> np.uint64(31)
    mixed *= MIX[0]
    mixed ^= mixed >> np.uint64(33)
    least = _sliding(mixed, SIDE + 1, np.minimum)
    ends = np.zeros(SIDE, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate((ends, least, ends)), SIDE + 1, np.maximum) == mixed)
    return places, mixed[places]


def _dealt(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int, around: np.ndarray | None = None):
    """One row for each bucket of anchors."""
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((hashes, bucket))  # copies lie side by side, which compresses well
    found, starts = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    columns = [pa.array(found.astype(np.int32))] + [
        pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (hashes.view(np.int64), docs, places.astype(np.int32))]
    names = ["bucket", "hash", "doc", "place"]
    if around is not None:
        cuts = np.append(starts, len(order))
        columns.append(pa.array([pa.compress(around[order[a:b]].tobytes(), "zstd", asbytes=True)
                                 for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()))
        names.append("around")
    return pa.RecordBatch.from_arrays(columns, names)


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    return rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """Anchors of one bucket that more than one document holds, in order of document."""
    hashes, docs, places = (_flat(rows, c) for c in ("hash", "doc", "place"))
    order = np.lexsort((docs, hashes))
    hashes, docs, places = hashes[order], docs[order], places[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    ends = np.append(starts[1:], len(hashes))
    shared = np.repeat(docs[starts] != docs[ends - 1], ends - starts) if len(hashes) else np.zeros(0, bool)
    order = np.argsort(docs[shared], kind="stable")
    return pa.table({"doc": docs[shared][order], "hash": hashes[shared][order], "place": places[shared][order]})


def _finer(order: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Order classes after one more symbol of every string."""
    return np.unique(order.astype(np.int64) << 8 | symbols, return_inverse=True)[1].astype(np.int32)


def repeated_spans(hashes: np.ndarray, docs: np.ndarray, around: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the first and last shift of a string over it that an earlier document holds.

    `around` has the SIDE bytes before and after each anchor, `room` how many of
    them exist.  A shift is the number of bytes the string starts before the
    anchor; without such a string the first shift is SIDE + 1.
    """
    n = len(hashes)
    right = [np.zeros(n, np.int32)]
    for column in range(SIDE):
        right.append(_finer(right[-1], around[:, SIDE + column]))
    left = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
    first, last = np.full(n, SIDE + 1), np.full(n, -1)
    for shift in range(SIDE + 1):
        if shift:
            left = _finer(left, around[:, SIDE - shift])
        whole = np.flatnonzero((room[:, 0] >= shift) & (room[:, 1] >= SIDE - shift))
        same = left[whole].astype(np.int64) << 32 | right[SIDE - shift][whole]
        order = np.argsort(same, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(same[order]) != 0)) if len(order) else order
        if not len(order):
            continue
        earliest = np.repeat(np.minimum.reduceat(docs[whole][order], starts), np.diff(np.append(starts, len(order))))
        found = whole[order[earliest < docs[whole][order]]]
        first[found] = np.minimum(first[found], shift)
        last[found] = shift
    return first, last


def _removed(rows: pa.Table) -> pa.Table:
    hashes, docs, places = (_flat(rows, c) for c in ("hash", "doc", "place"))
    width = 2 * SIDE + 2
    packed = zip(rows.column("around").to_pylist(), pc.list_value_length(rows.column("place")).to_pylist())
    around = np.frombuffer(b"".join(pa.decompress(x, n * width, "zstd", asbytes=True) for x, n in packed),
                           np.uint8).reshape(-1, width)
    first, last = repeated_spans(hashes, docs, around[:, :-2], around[:, -2:])
    hit = last >= 0
    return pa.table({"doc": docs[hit], "start": (places[hit] - last[hit]).astype(np.int32),
                     "end": (places[hit] - first[hit] + LENGTH).astype(np.int32)})


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte spans to remove from each document: doc and `spans` of start and end, unordered and overlapping."""
    spark = docs.sparkSession
    buckets = 2 * shuffle_partitions(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("raw")).filter("length(raw) >= 50")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.int64(d), *anchors(raw.as_py())) for d, raw in zip(batch.column(0).to_pylist(), batch.column(1))]
            if found:
                owner = np.repeat([d for d, _, _ in found], [len(p) for _, p, _ in found])
                yield _dealt(np.concatenate([h for _, _, h in found]), owner, np.concatenate([p for _, p, _ in found]), buckets)

    shared = texts.mapInArrow(marked, MARKS).groupBy("bucket").applyInArrow(
        _shared_anchors, "doc long, hash long, place int")
    by_doc = saved(shared.groupBy("doc").agg(F.collect_list("hash").alias("hash"), F.collect_list("place").alias("place")))

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.concatenate((np.arange(-SIDE, 0), np.arange(ANCHOR, LENGTH)))
        for batch in batches:
            hashes, owners, places, around = [], [], [], []
            for doc, raw, h, p in zip(*(batch.column(c) for c in ("doc_id", "raw", "hash", "place"))):
                data = np.frombuffer(raw.as_py(), np.uint8)
                p = p.values.to_numpy()
                hashes.append(h.values.to_numpy())
                owners.append(np.full(len(p), doc.as_py()))
                places.append(p)
                room = np.minimum(np.stack((p, len(data) - ANCHOR - p), axis=1), SIDE).astype(np.uint8)
                around.append(np.hstack((data[np.clip(p[:, None] + steps, 0, len(data) - 1)], room)))
            if hashes:
                yield _dealt(np.concatenate(hashes).view(np.uint64), np.concatenate(owners), np.concatenate(places),
                             buckets, np.concatenate(around))

    strings = saved(texts.join(by_doc, texts.doc_id == by_doc.doc).select("doc_id", "raw", "hash", "place")
                    .mapInArrow(surrounded, f"{MARKS}, around binary"))
    spans = strings.groupBy("bucket").applyInArrow(_removed, "doc long, start int, end int")
    return saved(spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal spans, in order; spans that touch are one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()))


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    `kept` takes the place of `text`: the remaining bytes or, with `as_text`,
    their text, without the rest of any character that lost some of its bytes.
    New columns are n_bytes, n_removed and n_spans (maximal removed runs); they
    replace columns of the same name, all others stay.  Null texts count as
    empty; texts shorter than LENGTH bytes stay whole.  doc_id must be unique.
    """
    spans = find_repeats(docs).toDF("__doc", "__spans")
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    stay = [c for c in docs.columns if c not in ("text", *new)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, runs = [], [], [], []
            for raw, found in zip(batch.column("__raw"), batch.column("__spans")):
                raw, parts, free, removed = raw.as_py(), [], 0, []
                if found.is_valid:
                    removed = merged(*(found.values.field(i).to_numpy() for i in (0, 1)))
                for start, end in removed:
                    parts.append(raw[free:start])
                    free = end
                rest = b"".join([*parts, raw[free:]])
                kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
                sizes.append(len(raw))
                gone.append(len(raw) - len(rest))
                runs.append(len(removed))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in stay), pa.array(kept, pa.string() if as_text else pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, gone, runs))], [*stay, *new])

    schema = docs.select(*stay).schema.add("kept", "string" if as_text else "binary")
    for name in new[1:]:
        schema = schema.add(name, "long")
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("__raw")
    return docs.select(*stay, raw).join(spans, F.col("doc_id") == F.col("__doc"), "left").drop("__doc").mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated-passage removal took from every stored document, and a digest of what it left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
