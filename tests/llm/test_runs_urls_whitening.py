"""Periodic runs, URL rules and whitening against plain versions, on rows made up for these tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotcat.llm import queries
from spotcat.llm.runs import LENGTH, periodic_runs, repeats_passage, runs, runs_and_rest
from spotcat.llm.url_rules import host_and_path, judge_urls, listed, mine_rules, mined_verdict, tokens
from spotcat.llm.whitening import finite, right_singular, whiten


def plain_runs(words):
    """All runs, found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw):
    """Few different words, alone and in short phrases that repeat."""
    words = []
    while len(words) < 120:
        words += [draw.randrange(3) for _ in range(draw.randint(1, 10))] * draw.choice([1, 1, 2, 4, 9])
    return words


def test_runs_are_those_of_all_distances():
    draw, some = random.Random(2), 0
    for _ in range(600):
        words = repetitive(draw)
        names, expected = np.array([hash(str(word)) for word in words]), plain_runs(words)
        assert runs(names) == expected
        assert not expected or repeats_passage(names, np.zeros(len(names), np.int64), 1)[0]
        some += bool(expected)
    assert 100 < some < 600


def test_texts_keep_one_period_of_each_run(spark):
    phrase = [f"w{i}" for i in range(8)]
    texts = {1: "a b\t" + "x y  z\n" * 10 + "end", 2: None, 3: "", 4: " ".join(phrase * 2), 5: "no\u00a0break " * LENGTH, 6: " ".join(phrase * 4000)}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, "x " * 30)], "doc_id long, text string").withColumn("runs", F.lit("clash"))
    told = {r["doc_id"]: r["told"] for r in docs.select("doc_id", runs_and_rest(F.col("text")).alias("told")).collect()}
    assert [tuple(run) for run in told[1]["runs"]] == [(2, 30, 3)] and told[1]["rest"] == "a b x y z end"
    assert told[2]["rest"] == told[3]["rest"] == "" and told[4]["runs"] == []
    assert told[5]["rest"] == "no\u00a0break" and told[6]["rest"] == " ".join(phrase)
    found = periodic_runs(docs).collect()
    assert len(found) == 8 and sum(r["doc_id"] == 1 for r in found) == 2
    rows = {r["doc_id"]: r for r in found}
    assert tuple(rows[1])[1:6] == (1, 2, 30, 3, 10_000) and rows[1]["runs_sha256"] == sha256(b"2,30,3\n").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2]["collapsed_sha256"] == sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_named(spark):
    text = " ".join(["a b c"] * 9 + ["stop"] + ["d e"] * 15 + ["stop"] + ["f g"] * 15)
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 28, 30, 2)


def test_longest_listed_rule_decides(spark):
    expected = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"), "no scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a://b.org/fr/\nz": ("b.org", "/fr/\nz", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(expected)] + [(None, None)], "page_id long, url string").withColumn("host", F.lit("clash"))
    found = judge_urls(pages, queries.LISTED)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    told = {r["page_id"]: tuple(r)[1:] for r in found.collect()}
    assert [told[i] for i in range(len(expected))] == list(expected.values()) and told[None] == ("", "", None, "allow")
    assert judge_urls(pages.limit(0), queries.LISTED).count() == 0


def test_mined_rules_judge_as_trying_every_rule_would(spark):
    draw = random.Random(4)
    urls = [f"http://{draw.choice(['shop', 'blog', 'www'])}.h{draw.randrange(9)}.org/{draw.choice(['sale', 'news', 'win'])}/{draw.randrange(99)}" for _ in range(900)]
    verdict = {url: "block" if "win" in url or ("shop" in url and "sale" in url) else "allow" for url in urls}
    rules = mine_rules(spark.createDataFrame([*verdict.items()], "url string, verdict string"), 0.01, 0.9)
    assert {frozenset({"path=win"}), frozenset({"host=shop", "path=sale"})} <= {rule.tokens for rule in rules}
    for rule in rules:
        fitting = [v for url, v in verdict.items() if rule.tokens <= tokens(url)]
        assert fitting.count(rule.verdict) / len(fitting) == pytest.approx(rule.confidence) and rule.confidence >= 0.9
        assert not any(other.tokens < rule.tokens and other.verdict == rule.verdict and other.confidence >= rule.confidence for other in rules)
    asked = spark.createDataFrame([(url,) for url in [*verdict, "http://new.com/", None]], "url string")
    for url, told in asked.select("url", mined_verdict(F.col("url"), rules)).collect():
        fitting = [rule for rule in rules if rule.tokens <= tokens(url)]
        assert told == (fitting[0].verdict if fitting else "allow")
        assert url not in verdict or told == verdict[url]


def test_repeated_deviations_are_all_found():
    table = np.diag([5.0, 5.0, 5.0, 2.0, 1.0, 0.0])
    values, vectors = right_singular(lambda v: (table.T @ (table @ v), float((table @ v) @ (table @ v))), 6, 4, float((table**2).sum()))
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose(np.abs(vectors[3]), [0, 0, 0, 1])


def test_whitened_rows_match_an_eigendecomposition(spark):
    draw = np.random.default_rng(7)
    vectors = np.floor(draw.normal(size=(400, 6)) @ np.diag([90, 70, 50, 20, 5, 1]) @ draw.normal(size=(6, 6))).astype(int) + 100_000
    rows = [(i, row.tolist()) for i, row in enumerate(vectors)] + [(None, vectors[0].tolist()), (900, None), (901, [1, None, 2, 3, 4, 5])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("n", F.lit("clash")), count=4).toPandas()
    every = np.vstack([vectors, vectors[:1]])
    away = every - every.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(every))
    expected = (away @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert len(found) == 4 * 401 and found["n"].eq(401).all() and found["identity_error"].max() < 1e-9
    for i, part in found[found["vec_id"].notna()].groupby("component"):
        told = part.sort_values("vec_id")["whitened"].to_numpy()
        assert np.allclose(told * np.sign(told @ expected[:400, i - 1]), expected[:400, i - 1])
        assert part["explained"].iloc[0] == pytest.approx(values[-i] / values.sum())
    exact = ((401 * every - every.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 1].set_index("vec_id")["deviation"].loc[range(400)].tolist() == exact[:400].tolist()


def test_whitening_takes_odd_tables(spark):
    def rows(*vectors):
        return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")

    assert whiten(rows([1, 2]).limit(0)).count() == 0
    assert whiten(rows([3, 4], [3, 4])).count() == 0
    assert whiten(rows([], None)).count() == 0
    # The shorter vector is filled with a zero; two points have one component.
    assert sorted(abs(r["whitened"]) for r in whiten(rows([3, 4], [3])).collect()) == pytest.approx([1, 1])
    floats = spark.createDataFrame([([1.0],), ([float("nan")],), ([float("inf")],), ([None],), (None,)], "v array<float>")
    assert floats.where(finite(F.col("v"))).count() == 1


def test_listed_rules_need_no_order(spark):
    url = spark.createDataFrame([("http://a.b/c/d",)], "url string")
    host, path = host_and_path(F.col("url"))
    for verdicts in ({"b/": "block", "a.b/c/": "allow"}, {"a.b/c/": "allow", "b/": "block"}):
        assert url.select(listed(host, path, verdicts)["rule"]).first()[0] == "a.b/c/"
