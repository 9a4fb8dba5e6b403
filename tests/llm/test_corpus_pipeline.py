"""Every stage of the corpus pipeline on small made-up documents, odd ones and clashing columns among them."""

import random

import pytest

import corpus_pipeline
from quotewise.llm import packing

WORDS = "stone river cloud winter lamp table quiet morning garden letter window paper silver number".split()
#: Names that the operators use for columns of their own.
CLASHING = ["n_chars", "lang_pred", "kept", "n_removed", "spans", "component", "id", "length", "piece", "score"]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, *["7"] * len(CLASHING)) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame(rows, schema).repartition(3)


def run(stage, docs):
    found = dict(corpus_pipeline.STAGES)[stage](docs.sparkSession, docs, "")
    assert found.columns == docs.columns
    return {r.doc_id: r for r in found.collect()}


def test_language_stage_drops_what_has_none(spark):
    found = run("language", documents(spark, [prose(1), prose(2), None, "", "12 ½ !", prose(1)]))
    assert set(found) == {0, 1, 5} and {r.lang for r in found.values()} == {"en"} and found[0].kept == "7"


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark):
    found = run("near duplicates", documents(spark, [prose(1, 300), prose(2, 300), prose(1, 300), prose(1, 300) + " end", None, ""]))
    assert set(found) == {0, 1, 4} and found[4].text is None and found[0].component == "7"


def test_repeated_passage_stage_cuts_later_copies(spark):
    passage = prose(9, 60)
    found = run("repeated passages", documents(spark, [f"first {passage}", f"{prose(3)} {passage}", passage, None, "", "short"]))
    assert set(found) == {0, 1, 3, 4, 5} and passage in found[0].text and passage[:60] not in found[1].text
    assert found[0].kept == "7" and int(found[1].n_chars) == len(found[1].text)


def test_personal_data_stage_redacts(spark):
    # An address made up for the test.
    found = run("personal data", documents(spark, ["write to someone@example.org now", None, "", "nothing here"]))
    assert [found[i].text for i in range(4)] == ["write to [EMAIL] now", None, "", "nothing here"]
    assert found[0].spans == "7" and int(found[0].n_chars) == len(found[0].text)


def test_packing_stage_places_every_document(spark):
    docs = documents(spark, [prose(1), None, "", prose(2, 5000)])
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3} and max(r.offset + r.length for r in rows) <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, stage):
    docs = documents(spark, ["a"]).limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, "").count() == 0
