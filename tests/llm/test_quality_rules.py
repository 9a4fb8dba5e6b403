"""Quality rules against plain loops over small made-up texts, odd ones among them."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from quotewise.llm import quality_rules

LINES = ["a b c d e", "stone river", "", "  ", "\t|", "élan ½ #$%", "stone river ", "a b c d e f"]


def made_up_texts():
    """Invented texts: short and long repeats, blank lines, symbols, control characters, null and empty."""
    rng = random.Random(3)
    texts = ["\n".join(rng.choices(LINES, k=rng.randint(0, 9))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(200)]
    return texts + [None, "", " ", "a\x0bb\x0cc\r\nd", "x" * 5000, "a b c d e a b c d", "é" * 3, "abcd", "abcde"]


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def judged(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, trusted string")
    found = quality_rules.judge_documents(docs.repartition(3), spark.createDataFrame(labels, "doc_id long, trusted boolean"))
    return {r.doc_id: r for r in found.collect()}, found.columns


def test_simple_counts_equal_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "SLICE_BYTES", 700)
    texts = made_up_texts()
    found, _ = judged(spark, [(i, t, "clash", "clash") for i, t in enumerate(texts)], [])
    for i, text in enumerate(texts):
        row, expected = found[i], expected_counts(text)
        assert [row[c] for c in quality_rules.COUNTS] == expected, repr(text)
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert row.score == 0 and row.kept == (not row.base_failed)


def test_scores_equal_a_plain_sum():
    texts = [t or "" for t in made_up_texts()]
    ratios = np.random.default_rng(1).normal(size=1 << quality_rules.BITS)

    def bucket(gram):
        return (int.from_bytes(gram, "big") * 0x9E3779B97F4A7C15 % 2 ** 64) >> (64 - quality_rules.BITS)

    for text, score in zip(texts, quality_rules.scores(pa.array(texts), ratios)):
        raw = text.encode()
        found = [ratios[bucket(raw[i:i + 5])] for i in range(len(raw) - 4)]
        assert math.isclose(score, sum(found) / max(len(found), 1), abs_tol=1e-9)


def test_rejected_style_is_recognised_in_new_documents(spark):
    rng = random.Random(4)
    words = "stone river cloud winter lamp table quiet morning garden letter window paper silver number".split()

    def text(kind):
        drawn = rng.choices(words, k=80)
        return " ".join(drawn) if kind else " | ".join(w.upper() + "!!" for w in drawn)

    rows = [(i, text(i % 4), None, None) for i in range(400)]
    # Labels of the first half only, one of them given both ways and one of a document that doesn't exist.
    labels = [(i, i % 4 > 0) for i in range(200)] + [(0, True), (9999, True), (3, None)]
    found, _ = judged(spark, rows, labels)
    assert all(found[i].kept == (i % 4 > 0) for i in range(400))


def test_cut_parts_most_examples():
    assert quality_rules.best_cut([(-9, False, 5), (-3, False, 1), (-3, True, 2), (4, True, 7)]) == -8 * quality_rules.STEP
    assert quality_rules.best_cut([(0, True, 3)]) == quality_rules.best_cut([]) == float("-inf")


def test_no_documents_give_no_rows(spark):
    found, columns = judged(spark, [], [(1, True)])
    assert not found and columns == ["doc_id", *quality_rules.COUNTS, "base_failed", "score", "kept"]
