"""Quality rules: simple counts, and a likelihood ratio between trusted text and the corpus.

Two multinomials over hashed n-grams, one of trusted documents and one of all
documents, say how much more likely each n-gram is in trusted text.  The mean of
the log ratios over a document's n-grams is its score, whatever its length.  A
document is kept if its score reaches a cut that is fixed before any document is
judged: the one that tells most labelled examples right.  The same document
gets the same verdict in every run.

N-grams are runs of `GRAM` bytes, so unseen words share their parts with known
ones.  They are counted over whole texts and all documents; only the examples
are a sample, of at most `EXAMPLES` documents of each kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import flat_bytes, sums, text_slices
from quotewise.llm.components import saved
from quotewise.sources.tables import read_table

#: Bytes in an n-gram, and the number of buckets as a power of two.
GRAM, BITS = 5, 18
#: Most labelled documents of each kind, trusted and rejected, that are learned from.
EXAMPLES = 20_000
#: Scores are counted in steps of this size when the cut is chosen.
STEP = 0.01
#: A document fails the simple rules with fewer words, or a larger percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5

SLICE_BYTES = 4_000_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grams(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of the n-grams that start at consecutive bytes, and which of them lie within one text."""
    inside = np.ones(len(data), bool)
    for back in range(1, GRAM):
        inside[np.maximum(starts[1:] - back, 0)[starts[1:] > 0]] = False
    for start in range(0, len(data) - GRAM + 1, SLICE_BYTES):
        part = data[start:start + SLICE_BYTES + GRAM - 1].astype(np.uint64)
        gram = np.zeros(len(part) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            gram = gram << np.uint64(8) | part[i:len(gram) + i]
        bucket = gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
        yield start, bucket.astype(np.int64), inside[start:start + len(gram)]


def count_grams(docs: DataFrame, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all documents, and in the trusted examples."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, trusted = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            good = pc.fill_null(batch.column("trusted"), False)
            for total, texts in ((corpus, batch.column("text")), (trusted, batch.column("text").filter(good))):
                for part in text_slices(texts, SLICE_BYTES):
                    for _, bucket, inside in _grams(*flat_bytes(part)):
                        total += np.bincount(bucket[inside], minlength=1 << BITS)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, corpus[used], trusted[used])],
                                         ["bucket", "corpus", "trusted"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left").select("text", "trusted")
            .mapInArrow(counted, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toArrow())
    counts = np.zeros((2, 1 << BITS))
    counts[:, rows.column(0).to_numpy()] = rows.column(1).to_numpy(), rows.column(2).to_numpy()
    return counts[0], counts[1]


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is in trusted text, every bucket counted once more; 0 without examples."""
    if not trusted.any():
        return np.zeros(len(corpus))
    return np.log((trusted + 1) / (trusted.sum() + len(trusted))) - np.log((corpus + 1) / (corpus.sum() + len(corpus)))


def repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of words of each text in windows of `WINDOW` words that occur twice or more in it."""
    covered = np.zeros(len(codes), bool)
    if len(codes) >= WINDOW:
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        n = len(codes) - WINDOW + 1
        key = _mixed(text[:n].astype(np.uint64) + np.uint64(1))
        for i in range(WINDOW):
            key = _mixed(key + codes[i:i + n].astype(np.uint64) + np.uint64(1))
        whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
        _, which, times = np.unique(key[whole], return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        for i in range(WINDOW):
            covered[again + i] = True
    return sums(covered, starts)


def simple_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """`COUNTS` of each text; words are runs of anything but the six ASCII blanks."""
    data, starts = flat_bytes(texts)
    blank = BLANKS[data]
    first = ~blank
    first[1:] &= blank[:-1] | np.isin(np.arange(1, len(data)), starts)
    words = pc.ascii_split_whitespace(texts).flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode().indices.to_numpy()
    n_words = sums(first, starts)
    word_starts = np.append(0, np.cumsum(n_words))

    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    spoken = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0).to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    keys = (text * max(len(spoken), 1) + codes)[spoken[codes]] if len(codes) else codes
    distinct = np.unique(keys) // max(len(spoken), 1)
    return {
        "n_words": n_words,
        "word_chars": sums(~blank & (data & 0xC0 != 0x80), starts),
        "n_symbols": sums(SYMBOLS[data], starts),
        "n_dup_lines": (np.bincount(keys // max(len(spoken), 1), minlength=len(texts))
                        - np.bincount(distinct, minlength=len(texts))),
        "n_repeat_words": repeated_words(words, word_starts),
    }


def scores(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text's n-grams; 0 for a text shorter than one."""
    data, starts = flat_bytes(texts)
    total = np.zeros(len(texts))
    for start, bucket, inside in _grams(data, starts):
        total += sums(np.where(inside, ratios[bucket], 0.0), np.clip(starts - start, 0, len(bucket)))
    return total / np.maximum(np.diff(starts) - GRAM + 1, 1)


def best_cut(counts: list[tuple[int, bool, int]]) -> float:
    """The score that parts most examples rightly, given as (step, trusted, documents); the lowest of equals.

    Without rejected examples nothing falls below it.
    """
    steps = sorted({step for step, _, _ in counts})
    right = below = sum(n for _, trusted, n in counts if trusted)
    cut = float("-inf")
    for step in steps:
        below += sum(n if not trusted else -n for at, trusted, n in counts if at == step)
        if below > right:
            right, cut = below, (step + 1) * STEP
    return cut


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, score and verdict of every document of `docs` (doc_id, text).

    `labels` holds doc_id and `trusted`: true for text to look for, false for
    text to reject; nulls don't count, and a doc_id with both counts as
    rejected.  Returns doc_id, `COUNTS`, base_failed, score and kept, one row per
    row of `docs`.  Null and empty texts have no words and fail the simple
    rules.  Without trusted examples the simple rules alone decide; an empty
    table gives no rows.  Other columns are ignored.
    """
    kinds = labels.filter("doc_id is not null and trusted is not null").groupBy("doc_id").agg(F.min("trusted").alias("trusted"))
    picked = [kinds.filter(F.col("trusted") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
              for kind in (True, False)]
    examples = saved(picked[0].union(picked[1]))
    ratios = log_ratios(*count_grams(docs, examples)).astype(np.float32)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                counts = simple_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *[pa.array(counts[c], pa.int64()) for c in COUNTS],
                     pa.array(scores(texts, ratios))], ["doc_id", *COUNTS, "score"])
                at += len(texts)

    found = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judged, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, score double"))
    steps = (found.join(F.broadcast(examples), "doc_id")
             .groupBy(F.floor(F.col("score") / STEP).alias("step"), "trusted").count().collect())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.select("doc_id", *COUNTS, failed.alias("base_failed"), "score",
                        (~failed & (F.col("score") >= best_cut([tuple(r) for r in steps]))).alias("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all stored documents; good documents that aren't toxic are trusted, poor ones are to be rejected."""
    trusted = F.when(F.col("quality") == 0, False).when((F.col("quality") == 1) & (F.col("toxic") == 0), True)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", trusted.alias("trusted"))
    return judge_documents(read_table(spark, tables_dir, "documents"), labels)
