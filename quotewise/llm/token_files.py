"""Token-id files coded by a static range asymmetric numeral system.

A segment holds the ids of consecutive documents.  It has one frequency table,
shared by its blocks of `LANES` x `STEPS` ids; each block interleaves its lanes
in one stream of 32-bit words.  Next to the streams lie the checkpoints, the
states and the word at which each block starts, and a checksum per block, so
any block can be decoded and verified without the others.

Layout of a segment, little-endian:

    magic 4s | documents, ids, blocks, symbols, words: u8 each
    doc_id i8 and number of ids u8 of each document
    symbol u4 and frequency u4 of each symbol, frequencies adding up to 2 ** SCALE
    first word u8, crc32 u4, lane states LANES x u8 of each block
    words u4

Segments are rows of a Parquet table, keyed by their first doc_id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.llm.token_ids import default_vocabulary, encoder
from quotewise.session import new_work_dir
from quotewise.sources.tables import read_table

MAGIC = b"RTI1"
HEADER = struct.Struct("<4s5Q")
#: Frequencies add up to 2 ** SCALE; lane states stay at or above LOW.
SCALE = 20
LOW = np.uint64(1 << 31)
LANES, STEPS = 64, 1024
#: Blocks coded side by side, and ids after which a segment ends with its document.
TOGETHER = 64
SEGMENT_IDS = 4_000_000
#: Ends every document.
END_ID = 2


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, scaled to a power of two and never 0."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE
    if len(symbols) > total // 2:
        raise ValueError("too many distinct ids for the scale of the frequency table")
    scaled = np.maximum(1, counts * (total - len(symbols)) // max(counts.sum(), 1))
    if len(symbols):
        scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def _encode_blocks(codes: np.ndarray, used: np.ndarray, frequency: np.ndarray, before: np.ndarray):
    """Code blocks of shape (blocks, STEPS, LANES), last step first."""
    state = np.full((len(codes), LANES), LOW)
    words = np.zeros(codes.shape, "<u4")
    full = np.zeros(codes.shape, bool)
    for step in range(STEPS - 1, -1, -1):
        code, here = codes[:, step], used[:, step]
        f = frequency[code]
        over = here & (state >= f << np.uint64(63 - SCALE))
        words[:, step], full[:, step] = state, over
        small = np.where(over, state >> np.uint64(32), state)
        whole = small // f
        state = np.where(here, (whole << np.uint64(SCALE)) + (small - whole * f) + before[code], state)
    return state, words[full], full.sum(axis=(1, 2))


def encode_segment(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """Code the ids of some documents as one segment."""
    ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
    symbols, scaled = _frequencies(ids)
    frequency = scaled.astype(np.uint64)
    before = np.cumsum(frequency) - frequency
    code_of = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 1, np.int32)
    code_of[symbols] = np.arange(len(symbols))
    size = LANES * STEPS
    n_blocks = -(-len(ids) // size)
    starts, states, words = [0], [], []
    for block in range(0, n_blocks, TOGETHER):
        part = ids[block * size:(block + TOGETHER) * size]
        shape = (-(-len(part) // size), STEPS, LANES)
        codes = np.zeros(shape, np.int32)
        codes.reshape(-1)[:len(part)] = code_of[part]
        used = np.arange(codes.size).reshape(shape) < len(part)
        state, out, lengths = _encode_blocks(codes, used, frequency, before)
        states.append(state)
        words.append(out)
        starts.extend((starts[-1] + np.cumsum(lengths)).tolist())
    checks = [zlib.crc32(ids[i:i + size].astype("<u4")) for i in range(0, len(ids), size)]
    return b"".join([
        HEADER.pack(MAGIC, len(doc_ids), len(ids), n_blocks, len(symbols), starts[-1]),
        np.array(doc_ids, "<i8").tobytes(), np.array([len(d) for d in documents], "<u8").tobytes(),
        symbols.tobytes(), scaled.tobytes(), np.array(starts[:-1], "<u8").tobytes(), np.array(checks, "<u4").tobytes(),
        *[s.astype("<u8").tobytes() for s in states], *[w.tobytes() for w in words]])


def decode_segment(segment: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The doc_id and ids of each document; a damaged block raises ValueError."""
    magic, n_docs, n_ids, n_blocks, n_symbols, n_words = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    at = HEADER.size

    def column(kind, count):
        nonlocal at
        values = np.frombuffer(segment, kind, count, at)
        at += values.nbytes
        return values

    doc_ids, lengths = column("<i8", n_docs), column("<u8", n_docs).astype(np.int64)
    symbols, scaled = column("<u4", n_symbols), column("<u4", n_symbols)
    starts, checks = column("<u8", n_blocks).astype(np.int64), column("<u4", n_blocks)
    states, words = column("<u8", n_blocks * LANES).reshape(-1, LANES), column("<u4", n_words)
    frequency = scaled.astype(np.uint64)
    before = np.cumsum(frequency) - frequency
    code_at = np.repeat(np.arange(n_symbols, dtype=np.int32), scaled)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    ids, size = np.empty(n_blocks * LANES * STEPS, np.uint32), LANES * STEPS
    for block in range(0, n_blocks, TOGETHER):
        state = states[block:block + TOGETHER].copy()
        place = starts[block:block + TOGETHER].copy()
        codes = np.zeros((len(state), STEPS, LANES), np.int32)
        left = n_ids - (block + np.arange(len(state)))[:, None] * size - np.arange(LANES)
        for step in range(STEPS):
            here = left > step * LANES
            slot = state & np.uint64((1 << SCALE) - 1)
            code = code_at[slot.astype(np.int64)]
            new = frequency[code] * (state >> np.uint64(SCALE)) + slot - before[code]
            low = here & (new < LOW)
            taken = np.cumsum(low, axis=1)
            word = words[np.minimum(place[:, None] + taken - 1, n_words)]
            state = np.where(low, new << np.uint64(32) | word, np.where(here, new, state))
            place += taken[:, -1]
            codes[:, step] = code
        ids[block * size:(block + len(state)) * size] = symbols[codes.reshape(-1)]
    ids = ids[:n_ids]
    for block, check in enumerate(checks.tolist()):
        if zlib.crc32(ids[block * size:(block + 1) * size]) != check:
            raise ValueError(f"block {block} of the token segment is damaged")
    end = 0
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
        yield doc_id, ids[end:end + length]
        end += length


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Tokenize all documents, end each with END_ID and write them to `path` by ascending doc_id.

    Null texts count as empty.  Repeated doc_ids stay, next to each other.
    """
    vocabulary = vocabulary or default_vocabulary()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        doc_ids, documents, size = [], [], 0

        def segment():
            return pa.RecordBatch.from_pydict({
                "first_doc": [doc_ids[0]], "n_ids": [size], "segment": [encode_segment(doc_ids, documents)]})

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                doc_ids.append(doc_id)
                documents.append(np.append(ids, np.uint32(END_ID)))
                size += len(documents[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, documents, size = [], [], 0
        if doc_ids:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, "first_doc long, n_ids long, segment binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    Without `with_ids`, every id is decoded and checked all the same but `ids` is null.
    """
    files = spark.read.schema("first_doc long, n_ids long, segment binary").parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, segment in zip(batch.column("first_doc"), batch.column("segment")):
                rows = list(decode_segment(segment.as_py()))
                lengths = np.array([len(ids) for _, ids in rows], np.int64)
                listed = pa.nulls(len(rows), pa.list_(pa.int32()))
                if with_ids:
                    offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
                    listed = pa.ListArray.from_arrays(offsets, np.concatenate([ids for _, ids in rows]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array([first.as_py()] * len(rows), pa.int64()), pa.array([d for d, _ in rows], pa.int64()),
                    pa.array(np.cumsum(lengths) - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(ids.astype("<u4")) for _, ids in rows], pa.int64()),
                    listed,
                ], ["first_doc", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])

    decoded = files.select("first_doc", "segment").mapInArrow(
        documents, "first_doc long, doc_id long, within long, n_tokens long, ids_crc32 long, ids array<int>")
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("first_doc", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return decoded.join(starts, "first_doc").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")


def stored_token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path, with_ids=False).drop("ids")
