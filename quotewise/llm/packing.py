"""Best-fit packing of tokenized documents into sequences of fixed length.

A document longer than a sequence is cut from its end into full pieces, so it
leaves at most one short piece.  What decides a piece's place is its length
alone, so documents and gaps are handled in order of size, by count: Spark
counts the pieces of each length, and each step sweeps the longest unplaced
length to its successor among the gaps, the smallest one that holds it.  As
many pieces move in together as there are such gaps, the remaining gaps are
put back in order, and the sweep repeats.  Lengths without a gap open new
sequences.  The counts have one row for each length up to the sequence length,
whatever the size of the corpus.

Pieces of one length then rank themselves, per partition first, and the rank
tells each piece which of the places for its length is its own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.llm.components import saved
from quotewise.llm.token_ids import default_vocabulary, encoder
from quotewise.sources.tables import read_table

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE_TOKENS = 2048
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length.

    Returns (length, first rank, pieces, first sequence, offset): pieces with
    consecutive ranks go to consecutive sequences, all at the same offset.
    """
    places, gaps, opened = [], [], 0  # gaps: (size, first sequence, sequences), in order of size
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                size, first, many = gaps.pop(at)
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            used = min(left, many)
            places.append((length, rank, used, first, capacity - size))
            for rest in ((size - length, first, used), (size, first + used, many - used)):
                if rest[0] and rest[2]:
                    insort(gaps, rest)
            rank, left = rank + used, left - used
    return places


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document, with the rank of each among those of its length in its partition."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            ids_of = encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), part, int(seen[end - start])))
                    seen[end - start] += 1
                    start = end
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents, each ended by END_ID, into sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id and offset, gapless from 0 in every
    sequence.  Null and empty texts are pieces of one token; repeated rows are
    packed as often as they occur; no documents give no rows.
    """
    pieces = saved(cut_documents(docs, vocabulary or default_vocabulary(), capacity))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    counts = {r.length: r.pieces for r in per_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity), "length long, low long, many long, sequence long, offset long")
    ranked = pieces.join(first, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    mine = (ranked.length == places.length) & (ranked.nth >= places.low) & (ranked.nth < places.low + places.many)
    return ranked.join(F.broadcast(places), mine).select(
        "doc_id", "piece", "start", ranked.length, "ids_crc32",
        (places.sequence + ranked.nth - places.low).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every stored document in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
