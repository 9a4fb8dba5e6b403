"""SentencePiece encoding and decoding by a max-plus parallel scan.

The merge rules of a SentencePiece vocabulary give a text exactly one row of
pieces, and a row of pieces is that one if every two neighbours in it stay as they
are when encoded together.  So a text is a graph: pieces are its nodes, and a step
from one to the next scores 0 if the two may stand side by side, `-inf` otherwise.

A giant document is split into chunks of fixed size.  The state at the border of
two chunks is the piece that ends there or reaches over it.  Each chunk yields a
matrix with the best score from every state at its start to every state at its end.
Such matrices combine by the max-plus product, which is associative, so prefixes are
combined by doubling.  The states on the best path tell where each chunk's pieces
begin and end, and each chunk is then encoded on its own.  The ids are those that
the library gives for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.components import saved
from quotewise.sources.tables import read_table

#: Characters in a chunk, and how many of its neighbours' it sees on both sides.
CHUNK = 1 << 15
MARGIN = 64
#: Pairs of pieces kept per worker process.
KEPT_PAIRS = 1 << 18
#: Ids after which a batch of rows is handed on.
BATCH_IDS = 500_000
BLANK = "▁"
#: Encoded apart from whatever follows it.
APART = "\n"


class PieceModel:
    """A SentencePiece model file with merge rules and byte fallback that leaves texts as they are."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_file)
        odd = f" {APART} a  b "
        if library.decode(library.encode(odd)) != odd:
            raise ValueError(f"{model_file} changes texts before it encodes them")
        self._front = library.encode(APART)
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        texts = [library.id_to_piece(i).replace(BLANK, " ") for i in ids]
        # A piece that its own text doesn't give never occurs.
        pieces = [t for i, t in zip(ids, texts) if self.encode_part(t) == [i]]
        self.longest = max(map(len, pieces))
        if self.longest > MARGIN or any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError(f"{model_file} has pieces that are too long or go on into the next word")
        #: Whether a text is a piece; False for mere beginnings of pieces.
        self.known = {p[:n]: False for p in pieces for n in range(1, len(p))} | dict.fromkeys(pieces, True)
        self.fit = lru_cache(KEPT_PAIRS)(self._fit)

    def encode_part(self, text: str) -> list[int]:
        """Pieces of a part of a text, without the blank that the library puts in front."""
        return self.library.encode(APART + text)[len(self._front):]

    def decode_part(self, ids: list[int]) -> str:
        """Text of pieces from the middle of a text, with the blank in front that the library drops."""
        return self.library.decode(self._front + ids)[len(APART):]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side."""
        return self.encode_part(left + right) == self.encode_part(left) + self.encode_part(right)

    def states(self, text: str, border: int) -> list[tuple[int, int]]:
        """Start and end of every piece that starts before a border and ends there or beyond."""
        if not border:
            return [(0, 0)]
        return [(i, j) for i in range(max(0, border - self.longest), border)
                for j in range(border, min(i + self.longest, len(text)) + 1) if j == i + 1 or self.known.get(text[i:j])]

    def follow(self, text: str, state: tuple[int, int], border: int, other: dict[int, int] | None = None) -> dict[int, int]:
        """Ends and starts of all pieces that can follow a state and start before a border.

        `other` is the result for another state.  Once both agree for as long as a piece
        can reach, they do so up to the border.
        """
        start, end = state
        found, alike = {end: start}, 0
        for i in range(end, border):
            if other is not None:
                alike = alike + 1 if found.get(i) == other.get(i) else 0
                if alike > self.longest:
                    return found | {j: s for j, s in other.items() if j >= i}
            if i not in found:
                continue
            left = text[found[i]:i]
            for j in range(i + 1, len(text) + 1):
                known = self.known.get(text[i:j])
                if (known or j == i + 1) and self.fit(left, text[i:j]):
                    found[j] = i
                if known is None:
                    break
        return found


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """One model per worker process and file."""
    return PieceModel(model_file)


def transfer_matrix(model: PieceModel, text: str, start: int, end: int) -> np.ndarray:
    """Best score of the chunk from `start` to `end` of a text, for every state at its start and at its end.

    Pieces never go on into the next word, so only the first and the last word of a
    chunk depend on the states.
    """
    before, after = model.states(text, start), model.states(text, end)
    first = next((i for i in range(start + 1, end) if text[i] == " " != text[i - 1]), None)
    if first is None:
        paths = [model.follow(text, before[0], end)]
        paths += [model.follow(text, state, end, paths[0]) for state in before[1:]]
        possible = np.array([[path.get(j) == i for i, j in after] for path in paths])
    else:
        last = next(i for i in range(end - 1, start, -1) if text[i] == " " != text[i - 1])
        head, paths = text[:first], []
        for state in before:
            paths.append(model.follow(head, state, first, paths[0] if paths else None))
        tail = model.follow(text, (last, last), end)
        possible = np.array([first in path for path in paths])[:, None] & np.array([tail.get(j) == i for i, j in after])
    return np.where(possible, 0.0, -np.inf)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of stacks of matrices."""
    best = a[..., :, :1] + b[..., :1, :]
    for k in range(1, a.shape[-1]):
        np.maximum(best, a[..., :, k:k + 1] + b[..., k:k + 1, :], out=best)
    return best


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """Position of the best path's state at the end of each chunk of a document."""
    side = max(max(m.shape) for m in matrices)
    steps = np.full((len(matrices), side, side), -np.inf)
    for step, m in zip(steps, matrices):
        step[:m.shape[0], :m.shape[1]] = m
    prefix, reach = steps.copy(), 1
    while reach < len(prefix):
        prefix[reach:] = max_plus(prefix[:-reach], prefix[reach:])
        reach *= 2
    states = [int(np.argmax(prefix[-1, 0]))]
    for k in range(len(steps) - 1, 0, -1):
        states.append(int(np.argmax(prefix[k - 1, 0] + steps[k, :, states[-1]])))
    return states[::-1]


def _with_ids(batch: pa.RecordBatch, encoded: Iterable[list[int]]) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with their ids, in batches of bounded size."""
    def rows():
        offsets = np.cumsum([0, *map(len, held)], dtype=np.int32)
        part = batch.slice(start, len(held))
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "chunk", "chunks")),
                                           pa.ListArray.from_arrays(offsets, np.concatenate(held))], ["doc_id", "chunk", "chunks", "ids"])

    start, held, size = 0, [], 0
    for ids in encoded:
        held.append(np.array(ids, np.int32))
        size += len(ids)
        if size > BATCH_IDS:
            yield rows()
            start, held, size = start + len(held), [], 0
    if held:
        yield rows()


def encode_documents(docs: DataFrame, model_file: str, size: int = CHUNK) -> DataFrame:
    """Pieces of every document, one row per chunk of `size` characters: doc_id, chunk, chunks (their number) and ids.

    Null and empty texts have one chunk without ids.  Characters without a piece are
    written as bytes.  doc_id must be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # The library puts a blank in front of every text.
    counted = texts.withColumn("length", F.char_length("text") + 1).withColumn("chunks", F.ceil(F.col("length") / size).cast("int"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(model_file).library
        for batch in batches:
            yield from _with_ids(batch, (library.encode(text.as_py()) for text in batch.column("text")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            matrices, ends = [], []
            for row in zip(*(batch.column(c) for c in ("text", "start", "end"))):
                text, start, end = (value.as_py() for value in row)
                matrices.append(transfer_matrix(model, text, start, end).ravel())
                ends.append([j - end for _, j in model.states(text, end)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), pa.array(matrices, pa.list_(pa.float64())),
                                              pa.array(ends, pa.list_(pa.int32()))], ["doc_id", "chunk", "matrix", "ends"])

    def fixed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        ends = rows.column("ends").to_pylist()
        states = border_states([m.values.to_numpy().reshape(-1, len(e)) for m, e in zip(rows.column("matrix"), ends)])
        over = [e[s] for e, s in zip(ends, states)]
        return pa.table({"doc": rows.column("doc_id"), "at": rows.column("chunk"),
                         "skipped": pa.array([0, *over[:-1]], pa.int32()), "over": pa.array(over, pa.int32())})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            yield from _with_ids(batch, (model.encode_part(text.as_py()[start.as_py():end.as_py()]) for text, start, end in
                                         zip(*(batch.column(c) for c in ("text", "start", "end")))))

    encoded = "doc_id long, chunk int, chunks int, ids array<int>"
    short = counted.filter("chunks = 1").select("doc_id", F.lit(0).alias("chunk"), "chunks", "text").mapInArrow(whole, encoded)
    begin = F.col("chunk") * size
    giant = saved(
        counted.filter("chunks > 1").withColumn("text", F.concat(F.lit(" "), F.translate("text", BLANK, " ")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("start", F.least(begin, F.lit(MARGIN)))
        .withColumn("end", F.col("start") + F.least(F.col("length") - begin, F.lit(size)))
        .select("doc_id", "chunk", "chunks", "start", "end",
                F.substring("text", begin - F.col("start") + 1, F.col("end") + MARGIN).alias("text"))
        .repartition("doc_id", "chunk"))
    states = (giant.mapInArrow(measured, "doc_id long, chunk int, matrix array<double>, ends array<int>").groupBy("doc_id")
              .applyInArrow(fixed, "doc long, at int, skipped int, over int"))
    placed = giant.join(states, (F.col("doc_id") == F.col("doc")) & (F.col("chunk") == F.col("at"))).select(
        "doc_id", "chunk", "chunks", "text", (F.col("start") + F.col("skipped")).alias("start"), (F.col("end") + F.col("over")).alias("end"))
    return short.unionByName(placed.mapInArrow(parts, encoded))


def decode_chunks(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of encoded documents with the `text` of each chunk.

    No character is spread over two chunks, so each is decoded on its own.  A
    document is the texts of its chunks in order.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            texts = [(model.decode_part if chunk else model.library.decode)(ids.values.to_numpy().tolist())
                     for chunk, ids in zip(batch.column("chunk").to_pylist(), batch.column("ids"))]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    rows = encoded.select("doc_id", "chunk", "chunks", "ids")
    return rows.mapInArrow(decoded, "doc_id long, chunk int, chunks int, ids array<int>, text string")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of encoded documents: doc_id and text."""
    parts = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    return (decode_chunks(encoded, model_file).groupBy("doc_id").agg(parts.alias("parts"))
            .select("doc_id", F.array_join("parts.text", "").alias("text")))


def default_model() -> str:
    """The 32k model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every stored document, by chunk, and the text that they decode to."""
    return decode_chunks(encode_documents(read_table(spark, tables_dir, "documents"), default_model()), default_model())
