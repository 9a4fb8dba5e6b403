"""Corpus operators against brute force and exact round trips, on small rows with odd ones among them."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotewise.llm import (chat_format, embedding_links, language_mixture, order_minhash, packing, personal_data,
                           piece_encoding, repeated_passages, simhash, token_files, token_ids)

WORDS = "stone river cloud winter lamp table quiet morning garden letter window paper silver number".split()


def made_up_documents(n=60):
    """Invented texts: random prose, copies, near copies, a shared passage, null, empty, blank and one long word."""
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=30))
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 150))) for _ in range(n)]
    texts += [texts[0], texts[1] + " end", texts[2] + passage, passage + texts[3], passage, None, None, "", "  \n", "é" * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_fingerprints_follow_equality_and_edits(spark):
    text = " ".join(str(i * i) for i in range(400))
    rows = [(text, text), (text, text[:-200] + "x"), (text, text[::-1]), (None, ""), ("a b a b a b", "b a b a b a")]
    found = spark.createDataFrame(rows, "a string, b string").select(order_minhash.likeness(
        order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))).collect()
    near = [r[0] for r in found]
    assert near[0] == 1 and near[3] == 1 and 0.3 < near[1] < 1 and near[2] < 0.1 and near[4] < 1


def test_fingerprints_survive_an_insertion_into_unspaced_text(spark):
    rng = random.Random(6)
    # Characters drawn at random for the test, not real text.
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1000)), "".join(rng.choices("ACGT", k=2000))]
    rows = [(text, text[:place] + "x" + text[place:]) for text in texts for place in (0, 500)] + [(texts[0], texts[0][::-1])]
    found = spark.createDataFrame(rows, "a string, b string").select(order_minhash.likeness(
        order_minhash.fingerprint(F.col("a")), order_minhash.fingerprint(F.col("b")))).collect()
    assert min(r[0] for r in found[:-1]) > 0.8 and found[-1][0] < 0.1


def test_simhash_components_equal_brute_force(docs, nothing):
    found = {r.id: r.component for r in simhash.near_duplicates(docs).collect()}
    bits = {i: simhash.fingerprint(t) for i, t in made_up_documents()}
    expected = {i: i for i in bits}
    for _ in bits:
        expected = {i: min(expected[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= simhash.MAX_BITS) for i in bits}
    assert found == expected
    assert simhash.near_duplicates(nothing).count() == 0


def test_dense_and_spread_fingerprints_link_alike():
    rng = np.random.default_rng(3)
    bits = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, np.uint64),
                                     np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) ^ (
                                         np.uint64(1) << rng.integers(0, 64, 900, np.uint64))]))
    bits = bits[np.argsort(simhash._gray_rank(bits))]
    found = simhash.linked_sets(bits)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= simhash.MAX_BITS
    expected = np.arange(len(bits))
    for _ in range(20):
        expected = np.where(near, expected[None], len(bits)).min(axis=1)
    assert (found == expected).all()


def test_repeated_passages_equal_brute_force(docs, nothing):
    seen, expected = set(), {}
    for doc_id, text in made_up_documents():
        raw = (text or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        expected[doc_id] = bytes(b for i, b in enumerate(raw) if i not in gone)
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert all(r.score == "clash" for r in rows)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 8))
    vectors = np.concatenate([base, base + 0.1 * rng.standard_normal(base.shape), base[:5]]).tolist()
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    rows = list(enumerate(vectors + odd))
    found = embedding_links.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert {r.id: r.n_links for r in found.collect()} == dict(enumerate([*links.tolist(), *[0] * len(odd)]))


def test_embedding_links_across_cells_keep_their_recall(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((2 * embedding_links.TILE, 16))
    vectors = np.concatenate([base, base + 0.42 * rng.standard_normal(base.shape)])
    assert embedding_links.hash_tables(len(vectors))[0] > 1
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.id: r.n_links for r in embedding_links.linked_embeddings(rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.99 * links.sum() > 1000
    exact = embedding_links.linked_embeddings(rows, recall=1).collect()
    assert {r.id: r.n_links for r in exact} == dict(enumerate(links.tolist()))
    component, neighbours = np.arange(len(links)), np.nonzero(unit @ unit.T >= 0.9)
    for _ in range(50):
        np.minimum.at(component, neighbours[0], component[neighbours[1]])
    assert {r.id: r.component for r in exact} == dict(enumerate(component.tolist()))


def test_embedding_links_do_not_depend_on_the_number_of_vectors(spark):
    rng = np.random.default_rng(7)
    base, other = np.linalg.qr(rng.standard_normal((2 * embedding_links.TILE, 32, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([base, 0.901 * base + (1 - 0.901 ** 2) ** 0.5 * other])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert links.min() == 1
    assert {r.id: r.n_links for r in embedding_links.linked_embeddings(rows).collect()} == dict(enumerate(links.tolist()))
    in_cells = {r.id: r.n_links for r in embedding_links.linked_embeddings(rows, recall=embedding_links.RECALL).collect()}
    assert all(in_cells[i] <= n for i, n in enumerate(links)) and sum(in_cells.values()) >= 0.99 * links.sum()


def test_int8_products_miss_no_pair():
    rng = np.random.default_rng(2)
    unit = rng.standard_normal((300, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    possible = set(zip(*(x.tolist() for x in embedding_links.possible_pairs(unit, unit, 0.9))))
    assert possible >= set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.9))))


def test_fixed_forms_and_learned_identifiers(spark):
    # Addresses and numbers made up for the test.
    assert personal_data.fixed_forms("a@b.c_d@e.f 1.2.3.4 1.2.3.999 +1 234 567 8901") == [
        ("email", 0, 5), ("email", 5, 11), ("ip", 12, 19), ("phone", 30, 45)]
    texts = [f"please mail: user{i}@example.org today" for i in range(40)] + ["please mail: member77812 today", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert out[0] == "please mail: [EMAIL] today" and out[40] == "please mail: [IDENTIFIER] today"
    assert out[41] is None and out[42] == ""


def test_other_numbers_speak_against_a_pattern(spark):
    # Addresses, build numbers and keys made up for the test.
    key = "k3y" * 60
    texts = [f"sent from: user{i}@example.org" for i in range(10)] + [f"built from: build-{i}77" for i in range(18)]
    texts += [f"please mail: user{i}@example.org" for i in range(40)] + ["please mail: member77812", f"please mail: {key}"]
    texts += ["the account: member77812", f"the account: {key}", "the account: 2024-01-05", "please mail: 2024-01-05"]
    texts += [f"{word} 2024-01-05" for word in ("on", "since", "until", "before")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert out[:10] == ["sent from: [EMAIL]"] * 10 and out[10:28] == texts[10:28]
    assert out[68:] == ["please mail: [IDENTIFIER]"] * 2 + ["the account: [IDENTIFIER]"] * 2 + [
        texts[72], "please mail: [IDENTIFIER]", *texts[74:]]


def test_identifiers_written_in_groups_are_learned(spark):
    # Addresses, phone and account numbers made up for the test.
    numbers = ["555 123 4567", "555.123.4567", "(555) 123 4567", "(555)123-4567", "DE89 3704 0044 0532 0130 00",
               "GB82 WEST 1234 5698 7654 32", "member77812"]
    texts = [f"reach me: user{i}@example.org today" for i in range(40)] + [f"reach me: {n} today" for n in numbers]
    texts += ["reach me: member77812 1.2.3.4.", "reach me: 12 34", "reach me: 555 123 4567. 12 days"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()][40:]
    assert out == ["reach me: [IDENTIFIER] today"] * len(numbers) + [
        "reach me: [IDENTIFIER] [IP].", "reach me: 12 34", "reach me: [IDENTIFIER]. 12 days"]


def test_chat_format_restores_texts_and_marks_rewriting(spark):
    # Chat turns made up for the test, some of them imitating control strings.
    turns = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<\\|im_end|>\n"), (2, None, None, None), (2, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = chat_format.format_conversations(rows).orderBy("conv_id", "start").collect()
    assert [chat_format.read_turns(r.piece)[0] for r in found] == [(r or "", t or "") for _, _, r, t in turns]
    assert chat_format.unescape(found[1].piece[found[1].text_start:found[1].text_end]) == turns[1][3]
    last_only = chat_format.render_turns(iter([("u", "one"), ("u", "two")]), lambda shown: f"{len(shown)}{shown[-1][1]}")
    assert [r[3] for r in last_only] == [False, True]


def test_templates_see_the_whole_conversation():
    # Chat turns made up for the test.
    turns = [("system", "be brief"), *[(("user", "assistant")[i % 2], f"text {i}") for i in range(99)]]

    def numbered(shown):
        return "".join(f"{i} {shown[0][1]} {role}: {text}\n" for i, (role, text) in enumerate(shown))

    def recounted(shown):
        return f"{len(shown) // 50} {numbered(shown)}"

    found = list(chat_format.render_turns(iter(turns), numbered))
    assert "".join(r[0] for r in found) == numbered(turns) and not any(r[3] for r in found)
    assert [piece[low:high] for piece, low, high, _ in found[1:]] == [text for _, text in turns[1:]]
    assert [i for i, r in enumerate(chat_format.render_turns(iter(turns), recounted)) if r[3]] == [49, 99]
    alone = list(chat_format.render_turns(iter(turns)))
    assert alone == list(chat_format.render_turns(iter(turns), lambda shown: chat_format.marked_turns(shown)))


def test_token_ids_equal_the_library(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_ids, "KEPT", 500)
    library = Tokenizer.from_file(token_ids.default_vocabulary())
    encoder = token_ids.TextEncoder(token_ids.default_vocabulary())
    rng = random.Random(7)
    # Made up for the test: parts that meet at every kind of border, special tokens among them.
    parts = ["a", "The", "é", "ſ", "1", "½", "²", "'s", "'", "'ll", ".", "!!", "|>", "<|endo", "<|endoftext|>", "你好", "😀", "’",
             " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\0", "\u0301"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)] + ["a <|endoftext|> b", None]
        expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in expected]


def test_token_files_return_every_id(spark, docs, nothing, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    encode = token_ids.encoder(token_ids.default_vocabulary())._library.encode
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = encode(made_up_documents()[row.doc_id][1] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert row.ids == ids and row.start == start and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    damaged = bytearray(token_files.encode_segment([1], [np.arange(5000, dtype=np.uint32)]))
    damaged[-9] ^= 1
    with pytest.raises(ValueError):
        list(token_files.decode_segment(bytes(damaged)))
    token_files.write_token_files(nothing, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_is_gapless_and_whole(docs, nothing):
    rows = packing.pack_documents(docs, capacity=64).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert {r.doc_id for r in rows} == {i for i, _ in made_up_documents()}
    assert packing.pack_documents(nothing).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    words = {"aa": ["katu", "kata", "tuka"], "bb": ["fingle", "flen", "gelf"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 ½ ² !", None)], "doc_id long, text string, lang string")
    model = language_mixture.learn_languages(docs.filter("doc_id < 40"))
    found = {r.doc_id: r for r in language_mixture.identify_languages(docs, *model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[90].lang_pred == found[91].lang_pred == language_mixture.UNKNOWN


def test_mixtures_do_not_depend_on_other_documents():
    # The first language fits every segment a little, each other one fits a third of them well.
    three = np.where(np.arange(12)[:, None] % 3 == np.arange(-1, 3), 0.0, -100.0)
    three[:, 0] = -5
    two = np.where(np.arange(12)[:, None] % 2 == np.arange(-1, 3), 0.0, -100.0)
    alone = language_mixture.mixtures(three, np.array([0]))
    together = language_mixture.mixtures(np.concatenate([three, two]), np.array([0, 12]))
    assert np.allclose(alone[0], [0, 1 / 3, 1 / 3, 1 / 3]) and np.allclose(together, [alone[0], [0, 0.5, 0.5, 0]])


def test_rare_languages_stay_in_the_sample(spark):
    rows = [(i, "fingle flen", "common") for i in range(400)] + [(400 + i, f"katu {i}", f"rare{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_mixture.learn_languages(docs, 40)[0] == sorted({lang for _, _, lang in rows})


def test_piece_encoding_equals_the_library(docs, nothing):
    model = piece_encoding.default_model()
    library = piece_encoding.piece_model(model).library
    for size in (70, piece_encoding.CHUNK):
        encoded = piece_encoding.encode_documents(docs, model, size)
        found = {}
        for row in encoded.orderBy("doc_id", "chunk").collect():
            found.setdefault(row.doc_id, []).extend(row.ids)
        assert found == {i: library.encode(text or "") for i, text in made_up_documents()}
    assert {r.doc_id: r.text for r in piece_encoding.decode_documents(
        piece_encoding.encode_documents(docs, model, 70), model).collect()} == {i: t or "" for i, t in made_up_documents()}
    assert piece_encoding.encode_documents(nothing, model).count() == 0
    assert piece_encoding.decode_documents(piece_encoding.encode_documents(nothing, model), model).count() == 0


def test_stored_documents_are_encoded_and_decoded(spark, tmp_path):
    long_text = "wide rivers é\U0001f30a\n " * 3000
    rows = [*made_up_documents(), (1000, long_text), (1001, "x" * (piece_encoding.CHUNK + 5))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = piece_encoding.encoded_documents(spark, str(tmp_path)).orderBy("doc_id", "chunk").collect()
    library, texts, ids = piece_encoding.piece_model(piece_encoding.default_model()).library, {}, {}
    for r in found:
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert texts == {i: t or "" for i, t in rows} and ids == {i: library.encode(t or "") for i, t in rows}
    assert sum(r.doc_id == 1000 for r in found) > 1


def test_transfer_matrices_find_the_merged_pieces():
    model, rng = piece_encoding.piece_model(piece_encoding.default_model()), random.Random(4)
    for parts in (["the ", "ing", "  ", "é", "tion ", "\0"], ["stand", "ing", "x", "99", "ab", "http", "://"], list("aab ")):
        for size in (1, 7, 33):
            text = " " + "".join(rng.choices(parts, k=80))
            borders = [*range(0, len(text), size), len(text)]
            states = piece_encoding.border_states(
                [piece_encoding.transfer_matrix(model, text, a, b) for a, b in zip(borders, borders[1:])])
            cuts = [0, *(model.states(text, b)[s][1] for b, s in zip(borders[1:], states))]
            ids = [i for a, b in zip(cuts, cuts[1:]) for i in model.encode_part(text[a:b])]
            assert ids == model.library.encode(text[1:])
