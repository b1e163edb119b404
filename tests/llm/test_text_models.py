"""Language, toxicity, quality and language-model scores on small texts made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spotcat.llm import queries
from spotcat.llm.labels import fold, labelled_sample
from spotcat.llm.language import identify_language, learn_languages
from spotcat.llm.language_model import ADDED, PRIOR, cross_entropy_difference
from spotcat.llm.quality import learn_quality, quality, statistics, tree_rules
from spotcat.llm.text import in_groups, words
from spotcat.llm.toxicity import Lexicon, Matcher, context_weight, evidence, learn_lexicon, learn_toxicity, toxicity

SCHEMA = "doc_id long, text string, lang string, toxicity string"
ENGLISH = "the quick brown fox jumps over the lazy dog while they watch with their friends this morning".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund während sie heute morgen zuschauen und lachen".split()


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words, k=20)), lang, "kept") for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 30)]
    odd = [(900, None, "en", None), (901, "", None, None), (902, "12 34 !!", "de", None), (None, rows[0][1], "en", None), (0, rows[0][1], "en", None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_texts_are_grouped_whole():
    texts = ["word " * 500_000, None, "", "a", "b" * 9]
    groups = [(rows.tolist(), parts) for rows, parts in in_groups(texts, 8)]
    assert groups == [([0], texts[:1]), ([1, 2, 3], ["", "", "a"]), ([4], texts[4:])]


def test_statistics_of_long_texts_do_not_depend_on_the_group_size(monkeypatch):
    texts = pd.Series(["one two three! " * 200_000, "short", None])
    found = statistics(texts)
    assert found["distinct_words"][0] == 3 / 600_000
    monkeypatch.setattr(in_groups, "__defaults__", (1000,))
    assert found.equals(statistics(texts))


def test_equal_words_have_equal_hashes_wherever_they_are():
    hashes, places = words(["One two, ONE", "", "two"])
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and places.tolist() == [0, 0, 0, 2]


def test_language_of_texts(spark, docs):
    model = learn_languages(docs)
    found = {(r["doc_id"], r["text"]): r for r in docs.select("doc_id", "text", "lang", identify_language(docs, "text", model).alias("told")).collect()}
    assert all(r["told"]["lang_pred"] == r["lang"] for (i, _), r in found.items() if i is not None and i < 900)
    assert {found[key]["told"]["lang_pred"] for key in [(900, None), (901, ""), (902, "12 34 !!")]} == {"und"}


def test_a_language_with_many_trigrams_leaves_the_others_their_texts(spark, docs):
    signs = np.random.default_rng(1).integers(0x4E00, 0x9FA0, 500_000)
    many = "".join(map(chr, signs))
    model = learn_languages(docs.select("lang", "text").union(spark.createDataFrame([("aa", many)] * 3, "lang string, text string")))
    assert model.false_positives().max() <= 0.01
    told = model.decide([" ".join(ENGLISH), " ".join(GERMAN), many[:50]])
    assert told["lang_pred"].tolist() == ["en", "de", "aa"]


def test_no_known_language(spark, docs):
    model = learn_languages(docs.limit(0))
    assert docs.select(identify_language(docs, "text", model)["lang_pred"].alias("x")).distinct().collect()[0]["x"] == "und"


def distance(a, b):
    """Levenshtein distance, the plain way."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_the_distance_allows():
    terms = ["idiot", "moron", "scum", "clowns"]
    matcher = Matcher(Lexicon(terms, [False] * 4, [1.0] * 4))
    classes = matcher.classes()
    draw = random.Random(1)
    for _ in range(2000):
        word = list(draw.choice(terms))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "o", "i"])
        word = "".join(word)
        codes = np.array([10, *map(ord, word), 10])
        _, places, _, _ = matcher.matches(classes[codes])
        assert bool(len(places)) == any(distance(word, t) <= (len(t) >= 5) for t in terms if word), word


def test_stems_are_found_misspelled_and_with_endings(spark):
    draw = random.Random(6)
    insults = ["idiot", "idiots", "moron", "morons"]
    rows = [(" ".join(draw.choices(ENGLISH, k=15) + (draw.choices(insults, k=4) if i % 3 == 0 else [])), float(i % 3 == 0)) for i in range(120)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert dict(zip(lexicon.terms, lexicon.stems, strict=True)) == {"idiot": True, "moron": True}
    matcher = Matcher(lexicon)
    classes = matcher.classes()
    for word, edited in [("idiot", [False]), ("idiots", [False]), ("idioot", [True]), ("idot", [True]), ("idxots", [True]), ("mooron", [True]), ("morns", [True]), ("idt", []), ("more", [])]:
        assert matcher.matches(classes[np.array([10, *map(ord, word), 10])])[3].tolist() == edited, word


def test_quoted_terms_count_less():
    assert context_weight("you are an idiot", 11, "idiot") == 1
    assert context_weight('the word "idiot" is old', 10, "idiot") < 1
    assert context_weight("she said idiot", 9, "idiot") < 1


def test_toxicity_learns_terms_and_finds_misspelled_ones(spark, docs):
    draw = random.Random(5)
    insults = ["idiot", "worthless", "moron"]
    rows = [(" ".join(draw.choices(ENGLISH, k=15) + (draw.choices(insults, k=3) if i % 3 == 0 else [])), float(i % 3 == 0)) for i in range(120)]
    model = learn_toxicity(spark.createDataFrame(rows, "text string, label double"))
    assert set(insults) <= set(model.lexicon.terms)
    new = spark.createDataFrame([(1, "you worthles id*ot and mooron"), (2, "the lazy dog"), (3, None), (4, "")], "i int, text string")
    score = {r["i"]: r["toxicity"] for r in toxicity(new, "text", model).collect()}
    found = {r["i"]: r["e"] for r in new.select("i", evidence(model.lexicon, new, "text").alias("e")).collect()}
    assert found[1]["edited"] > 0 and found[2]["exact"] == found[2]["edited"] == 0
    assert max(score[i] for i in (2, 3, 4)) < 0.5 and score[1] > score[2]


@pytest.mark.parametrize("learn, score, name", [(learn_toxicity, toxicity, "toxicity"), (learn_quality, quality, "quality")])
def test_classifiers_without_examples_give_every_text_a_score(spark, docs, learn, score, name):
    model = learn(spark.createDataFrame([], "text string, label double"))
    scored = score(docs, "text", model)
    assert scored.count() == docs.count() and scored.where(f"{name} between 0 and 1").count() == docs.count()


def test_rules_are_all_paths_of_a_tree():
    tree = "Model\n  If (feature 0 <= 2.5)\n   If (feature 1 > 1.0E-4)\n    Predict: 1.0\n   Else (feature 1 <= 1.0E-4)\n    Predict: 0.0\n  Else (feature 0 > 2.5)\n   Predict: 0.0\n"
    assert sorted(len(rule.conditions) for rule in tree_rules(tree)) == [1, 1, 2, 2]


def test_quality_learns_to_tell_shouting_from_prose(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choices(ENGLISH, k=draw.randint(5, 60))) for _ in range(200)]
    rows = [(text.upper() + "!!", 0.0) if i % 2 else (text, 1.0) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "text string, label double")
    model = learn_quality(frame.limit(150))
    right = quality(frame, "text", model).where("(quality >= 0.5) = (label = 1)").count()
    assert right >= 195 and 0 < len(model.rules) < 100


def test_samples_are_bounded_and_keep_null_texts(spark, docs):
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    assert labelled_sample(docs, labels, "toxic", 5000).count() == 64
    assert labelled_sample(docs, labels, "toxic", 100).count() < 40
    assert spark.range(1).select(fold(F.lit(123), 5).alias("x")).first()["x"] == 0x884863D2 % 5


@pytest.mark.parametrize("frequent", [0, 5, 1024])
def test_losses_equal_those_counted_one_by_one(spark, docs, frequent):
    marked = docs.withColumn("target", F.when(F.col("lang").isNotNull(), F.col("lang") == "de"))
    found = cross_entropy_difference(marked, name="m", most=frequent)
    assert found.columns == ["doc_id", "lang", "toxicity", "m"]
    texts = [(r.doc_id, re.findall(r"\w+", (r.text or "").lower()), bool(r.target)) for r in marked.collect()]
    single, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for _, text, target in texts:
        for model in (0, 1) if target else (1,):
            single[model].update(text)
            pairs[model].update(zip(text, text[1:]))

    def loss(text, model):
        total = 0.0
        for i, word in enumerate(text):
            share = (single[model][word] + ADDED) / (single[model].total() + ADDED * len(single[1]))
            joint, context = (pairs[model][text[i - 1], word], single[model][text[i - 1]]) if i else (0, 0)
            total -= math.log((joint + PRIOR * share) / (context + PRIOR))
        return total / max(len(text), 1)

    def order(row):
        return str(row[0]), row[1:]

    want = sorted(((i, len(text), loss(text, 0), loss(text, 1)) for i, text, _ in texts), key=order)
    got = sorted(((r.doc_id, r.m.words, r.m.target_loss, r.m.background_loss) for r in found.collect()), key=order)
    assert [x[:2] for x in got] == [x[:2] for x in want]
    assert max(abs(a - b) for x, y in zip(got, want, strict=True) for a, b in zip(x[2:], y[2:], strict=True)) < 1e-6


def test_target_like_texts_score_higher(spark, docs):
    found = cross_entropy_difference(docs.withColumn("target", F.col("lang") == "de"), name="m").where("doc_id < 900").collect()
    assert min(r.m.score for r in found if r.lang == "de") > max(r.m.score for r in found if r.lang == "en")


def test_language_models_of_an_empty_table(spark, docs):
    assert cross_entropy_difference(docs.limit(0).withColumn("target", F.lit(True))).count() == 0


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_all_good_documents_are_counted(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(queries, "MOST_BROADCAST", broadcast)
    spark.range(200).select(F.col("id").alias("doc_id"), F.expr("concat('word', id, ' tail')").alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(200).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.documents_like_good_ones(spark, str(tmp_path)).collect()
    assert len(found) == 200 and max(abs(r["score"]) for r in found) < 1e-9
