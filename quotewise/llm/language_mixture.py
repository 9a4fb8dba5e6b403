"""Language identification by mixture inference.

A text is read in segments of 64 bytes.  Each language has a table of byte
trigram likelihoods, and a document is taken as a mixture: every segment was
written in one of its languages.  Expectation-maximisation estimates the shares.
The set of languages grows from the likeliest one for as long as another one
raises the likelihood by more than `PENALTY`; the share of the leading language
is the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.sources.tables import read_table

#: Labelled documents, about, from which the trigram tables are learned.
TRAINING_DOCUMENTS = 20_000
#: Bytes in a segment, buckets of a trigram table, and log-likelihood that a further language must add.
SEGMENT = 64
BUCKETS = 1 << 16
PENALTY = 12.0
ROUNDS = 15
#: Bytes whose trigrams are looked up at a time.
SLICE = 1 << 20
UNKNOWN = "und"

#: ASCII characters other than letters read as blanks.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _padded(text: str) -> bytes:
    """Letters of a text as UTF-8, filled up with blanks to whole segments."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
    return raw + b" " * (-len(raw) % SEGMENT)


def _buckets(raw: np.ndarray, start: int, end: int) -> np.ndarray:
    """Trigram buckets of the bytes from start to end; runs of blanks fall in bucket 0."""
    part = np.zeros(end - start + 2, np.uint32)
    known = raw[start:end + 2]
    part[:len(known)] = known
    part[len(known):] = 32
    code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
    code -= 0x202020  # blanks, the smallest trigram of cleaned text
    return code * np.uint32(0x9E3779B1) >> 16


def _segment_scores(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Log-likelihood of every segment of the padded texts in each language."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    scores = np.empty((len(raw) // SEGMENT, table.shape[1]), np.float32)
    for i in range(0, len(raw), SLICE):
        end = min(i + SLICE, len(raw))
        found = table[_buckets(raw, i, end)]
        scores[i // SEGMENT:end // SEGMENT] = found.reshape(-1, SEGMENT, table.shape[1]).sum(axis=1)
    return scores


def mixtures(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Language shares of documents, given the scores of their segments and each one's first segment.

    A language outside a document's chosen set has share 0.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    top = scores.max(axis=1, keepdims=True)
    relative = np.exp(scores - top)

    def fitted(allowed):
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            part = relative * share[owner] + 1e-300
            part /= part.sum(axis=1, keepdims=True)
            share = np.add.reduceat(part, starts) / sizes[:, None] * allowed
        likelihood = np.add.reduceat(np.log((relative * share[owner]).sum(axis=1) + 1e-300), starts)
        return share, likelihood

    everything, _ = fitted(np.ones((len(starts), scores.shape[1])))
    single = np.add.reduceat((scores - top).astype(np.float64), starts)
    rank = np.argsort(np.argsort(-everything - 1e-9 * np.exp(single - single.max(axis=1, keepdims=True)), axis=1), axis=1)
    chosen = (np.arange(scores.shape[1]) == single.argmax(axis=1)[:, None]).astype(float)
    best = single.max(axis=1)
    for size in range(2, scores.shape[1] + 1):
        if (best >= -PENALTY * (size - 1)).all():
            break  # likelihoods are 0 at most, so no document can gain from here on
        share, likelihood = fitted((rank < size).astype(float))
        better = likelihood - PENALTY * (size - 1) > best
        chosen[better], best[better] = share[better], (likelihood - PENALTY * (size - 1))[better]
    return chosen


def learn_languages(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Trigram log-likelihoods (buckets x languages) from rows of doc_id, text and lang.

    Learns from about `most` documents, chosen by a hash of their doc_id.  They
    are shared out evenly among the languages; one with fewer keeps them all.
    """
    usable = labelled.filter("text is not null and lang is not null")
    sizes = sorted((r["count"], r["lang"]) for r in usable.groupBy("lang").count().collect())
    if sum(n for n, _ in sizes) > most:
        limits, left = [], most
        for i, (n, lang) in enumerate(sizes):
            kept = min(n, max(left / (len(sizes) - i), 1))
            limits += [F.lit(lang), F.lit(math.ceil(kept / n * (1 << 30)))]
            left -= kept
        usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.create_map(*limits)[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                raw = np.frombuffer(_padded(text.as_py()), np.uint8)
                mine = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for i in range(0, len(raw), SLICE):
                    mine += np.bincount(_buckets(raw, i, min(i + SLICE, len(raw))), minlength=BUCKETS)
        for lang, mine in counts.items():
            seen = np.flatnonzero(mine)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": mine[seen]})

    found = (usable.select("lang", "text").repartition(8).mapInArrow(counted, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"].to_numpy(int), np.searchsorted(languages, found["lang"])] = found["n"]
    counts[0] = 0
    table = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32)
    table[0] = 0
    return languages, table


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Language shares of every document, from its text alone.

    Returns doc_id, `lang_pred`, `score` (the share of that language, 0 to 1)
    and `shares`, a map of all languages found.  A text that is null or has no
    letter is `und` with score 0, as is every text if no language was learned.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[tuple[str, float]]] = [[] for _ in range(batch.num_rows)]
            places, texts, size = [], [], 0

            def flush():
                if places:
                    segments = np.array([len(t) // SEGMENT for t in texts])
                    share = mixtures(_segment_scores(texts, shipped.value), np.cumsum(segments) - segments)
                    for place, row in zip(places, share):
                        order = np.argsort(-row, kind="stable")
                        rows[place] = [(languages[i], float(min(row[i], 1.0))) for i in order if row[i] > 0]
                places.clear()
                texts.clear()

            for place, text in enumerate(batch.column("text")):
                text = text.as_py()
                if languages and text and any(map(str.isalpha, text)):
                    places.append(place)
                    texts.append(_padded(text))
                    size += len(texts[-1])
                if size > 4 * SLICE:
                    flush()
                    size = 0
            flush()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([r[0][0] if r else UNKNOWN for r in rows], pa.string()),
                pa.array([r[0][1] if r else 0.0 for r in rows], pa.float64()),
                pa.array(rows, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identified, "doc_id long, lang_pred string, score double, shares map<string,double>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, *learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
