"""Near duplicates, packing, encoding and fingerprints against plain versions, on texts made up for these tests."""

import os
import random
from array import array
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spotcat.llm.bpe import codec, decoded, encode_documents, halves
from spotcat.llm.fingerprints import compare_edits, digest, edited_paragraphs, fingerprint, likeness, merkle_tree, with_next_text
from spotcat.llm.near_duplicates import near_duplicate_groups, shingles, signatures
from spotcat.llm.packing import pack, plan_sequences, tokenized_pieces, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
ODD = ["a", "'s", "'", "  ", "\n", "\t", "é", "世界", "👍", "12", "!!", "<|endoftext|>", "<|endof", "text|>", "Word", "　", "\x1c", "ll", "İ", "ſ", "_"]
VOCABULARY = [f"w{i}" for i in range(3000)]


@pytest.fixture(scope="module")
def bytes_tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(ODD), max_size=300).map("".join), st.integers(1, 60))
def test_joined_halves_encode_like_the_whole(bytes_tokenizer, text, most):
    known = codec(RANKS)
    joined = known.concatenated([known.encode(part) for part in halves(text, most)])
    assert joined.tolist() == bytes_tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(ODD), max_size=60).map("".join))
def test_word_by_word_encoding_is_the_tokenizers_own(text):
    encoder = word_encoder(WORDS)
    assert encoder.encode(text) == encoder.whole(text)


def test_documents_are_encoded_and_decoded(spark, bytes_tokenizer):
    texts = {1: "short text", 2: None, 3: "", 4: "abcdefgh" * 3000, 5: "many words " * 4000, 6: " " * 9000 + "x"}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string")
    found = encode_documents(docs, RANKS, most=1000).withColumn("back", decoded(F.col("ids"), RANKS)).collect()
    assert len(found) == 7
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["back"] == text and array("I", row["ids"]).tolist() == bytes_tokenizer.encode(text, add_special_tokens=False).ids
    ids = {row["doc_id"]: bytes(row["ids"]) for row in found}
    told = encode_documents(docs, RANKS, most=1000, digests=True).collect()
    assert len(told) == 7
    for row in told:
        packed, text = ids[row["doc_id"]], texts[row["doc_id"]] or ""
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(packed) // 4, sha256(packed).hexdigest(), sha256(text.encode()).hexdigest())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plans_hold_every_piece_and_overfill_nothing(lengths):
    groups = plan_sequences(lengths, 40)
    placed = dict.fromkeys(lengths, 0)
    for count, gap, content in groups:
        assert count > 0 and gap == 40 - sum(length * times for length, times in content) >= 0
        for length, times in content:
            placed[length] += count * times
    assert placed == lengths


def test_packed_pieces_are_gapless_and_rebuild_the_documents(spark):
    texts = {1: "one two three " * 30, 2: None, 3: "", 4: "x", 5: "some more words here " * 7}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, offset int")
    rows = pack(tokenized_pieces(docs, WORDS, 32), 32, ["doc_id", "piece"]).collect()
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0) and row["length"] * 4 == len(row["ids"])
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 32 and len(ends) == -(-sum(r["length"] for r in rows) // 32)
    for i, text in texts.items():
        ids = b"".join(bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == i)
        assert ids == word_encoder(WORDS).whole(text or "") + bytes(4)


def near_copies(draw, size=200, changes=3):
    base = draw.choices(VOCABULARY, k=size)
    copy = list(base)
    for at in draw.sample(range(size), changes):
        copy[at] = "changed"
    return " ".join(base), " ".join(copy)


def test_signatures_estimate_weighted_similarity():
    texts = [*near_copies(random.Random(2)), "a b", ""]
    elements, owner = shingles(texts)
    one, two = (set(elements[owner == i].tolist()) for i in (0, 1))
    signed = signatures(elements, owner, 4, 3000)
    assert abs((signed[0] == signed[1]).mean() - len(one & two) / len(one | two)) < 0.04
    assert (signed[0] == signed[2]).mean() < 0.01 and not signed[3].any()


def test_groups_hold_copies_and_near_copies_alone(spark):
    draw = random.Random(4)
    passage = " ".join(draw.choices(VOCABULARY, k=100))
    rows = [(i, " ".join(draw.choices(VOCABULARY, k=60)) + " " + passage) for i in range(10, 60)]
    one, two = near_copies(draw)
    rows += [(3, one), (2, two), (5, one.upper()), (70, None), (71, ""), (72, "?!"), (73, "two words"), (74, "Two words."), (74, "Two words."), (None, "null key")]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(groups) == len(rows)
    together = {r["doc_id"]: r["group_id"] for r in groups if r["doc_id"] != r["group_id"]}
    assert together == {3: 2, 5: 2, 74: 73}
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_separately_edited_copies_stay_with_their_original(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(2):
        original = draw.choices(VOCABULARY, k=400)
        texts.append(" ".join(original))
        for _ in range(300):
            copy = list(original)
            for at in draw.sample(range(400), 7):
                copy[at] = draw.choice(VOCABULARY)
            texts.append(" ".join(copy))
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [np.unique(shingles([text])[0]) for text in texts]
    for row in groups:
        start = row["doc_id"] // 301 * 301
        shared = len(np.intersect1d(sets[row["doc_id"]], sets[start], assume_unique=True))
        if shared >= 0.8 * (len(sets[row["doc_id"]]) + len(sets[start]) - shared):
            assert row["group_id"] == start


def test_groups_are_those_of_all_pairs(spark):
    """Copies on either side of the least similarity, some of them edited again: every link counts, however it is found."""
    draw = random.Random(8)
    texts = []
    for changes in (2, 9, 12, 14):
        copies = [draw.choices(VOCABULARY, k=300)]
        for _ in range(120):
            copy = list(copies[0] if draw.random() < 0.8 else draw.choice(copies))
            for at in draw.sample(range(300), changes):
                copy[at] = draw.choice(VOCABULARY)
            copies.append(copy)
        texts += [" ".join(copy) for copy in copies]
    elements, owner = shingles(texts)
    sets = [set(elements[owner == i].tolist()) for i in range(len(texts))]
    first = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]) and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in groups} == dict(enumerate(first)) and 20 < len(set(first)) < 400


def test_fingerprints_tell_equal_and_edited_texts(spark):
    old = "\n".join(f"Paragraph {i} says this and that. And more." for i in range(40))
    new = old.replace("Paragraph 7 says", "Paragraph 7 said")
    frame = spark.createDataFrame([(old, new, old, "Another text entirely, with nothing in common.")], "a string, b string, c string, d string")
    row = frame.select(*[merkle_tree(c).alias(c) for c in "abc"]).select(edited_paragraphs(F.col("a"), F.col("b")).alias("ab"), edited_paragraphs(F.col("a"), F.col("c")).alias("ac")).first()
    assert len(row["ab"]) == 1 and row["ac"] == []
    prints = frame.select(*[fingerprint(F.col(c)).alias(c) for c in "abcd"])
    near = prints.select(*[likeness(F.col("a"), F.col(c)).alias(c) for c in "bcd"]).first()
    assert 0.9 < near["b"] < 1 and near["c"] == 1 and near["d"] < 0.1


def test_edited_paragraphs_of_documents_are_located(spark):
    texts = ["\n".join(f"Text {i} has line {j}." for j in range(20)) for i in range(3)]
    rows = [(i, text, text[:200] + texts[i - 1][:200], texts[i - 1]) for i, text in enumerate(texts)]
    for row in compare_edits(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect():
        _, text, edited, _ = rows[row["doc_id"]]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == sha256(edited.encode()).hexdigest()
        new = set(edited.split("\n")) - set(text.split("\n"))
        assert set(row["edited_paragraphs"]) == {digest(line.encode()).hex() for line in new}


def test_each_document_meets_the_next_one(spark):
    texts = {i: f"text {i}" for i in np.random.default_rng(1).choice(10_000, 500, False).tolist()}
    found = with_next_text(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    order = sorted(texts, reverse=True)
    assert {r["doc_id"]: r["next_text"] for r in found} == {i: texts[j] for i, j in zip(order, order[1:] + order[:1])} and len(found) == 500
    odd = with_next_text(spark.createDataFrame([(1, None), (None, "x"), (1, "y")], "doc_id long, text string")).collect()
    assert sorted(r["next_text"] for r in odd) == ["", "x", "y"]


def test_documents_between_languages_are_kept(spark):
    rows = [(1, "re " * 9, "en"), (2, "re " * 9, "fr"), (3, "Re.", "en"), (4, "12 !!", "en"), (5, "世界", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.in_known_language(spark, docs, "").collect()} == {1, 2, 3}
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.in_known_language(spark, unknown, "").count() == 5


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, tmp_path):
    draw = random.Random(9)
    clean = [(i, " ".join(draw.choices(VOCABULARY, k=40)) + " the end", "en", "s", 1) for i in range(20)]
    rows = [*clean, (20, clean[0][1], "en", "s", 1), (1, clean[1][1], "en", "s", 1), (21, None, None, None, None), (22, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        docs, before = stage(spark, docs, str(tmp_path)), docs
        if name != "packing":
            assert docs.columns == before.columns
    assert sorted({r["doc_id"] for r in docs.collect()}) == list(range(20)) and docs.count() == 20
