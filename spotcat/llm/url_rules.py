"""Allow or block web pages by their URL: a curated list of rules, and rules mined from what it decides.

URLs that the list decides are the labelled examples. FP-growth finds which
combinations of URL tokens go with a verdict; combinations that are frequent
and reliable enough, and no less reliable than a part of them, become rules for
all other URLs. To match a URL, an index leads from each of its tokens to the
rules in which that token is the rarest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the examples that a mined rule has to cover, and of those that have to agree with it.
SUPPORT, CONFIDENCE = 0.002, 0.8
#: Examples that rules are mined from, about at most, and tokens of one URL that are combined, its most frequent ones.
SAMPLE, COMBINED = 100_000, 10
MARK = "verdict="


@dataclass(frozen=True)
class Rule:
    """Tokens that a URL must all have, the verdict they stand for, and how reliable and frequent that is."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path; both are empty for a null or a text without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def listed(host: Column, path: Column, verdicts: dict[str, str]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null.

    ``verdicts`` is a short list kept by hand, such as ``{"example.org/fr/": "allow"}``. A rule fits its host
    and all subdomains, if the path starts with the rule's.
    """

    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(f"/{start}"))

    longest = sorted(verdicts, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdicts[rule]).alias("verdict"))) for rule in longest])


def tokens(url: str | None) -> set[str]:
    """What a URL is made of: labels of the host, words of the path and names of parameters; numbers are all alike."""
    found = re.match(r".*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", url or "", re.DOTALL)
    if not found:
        return set()
    host, path, query = found.groups("")
    named = [("host", host.lower().split(".")), ("path", re.split(r"[^\w]+", path.lower())), ("query", [pair.split("=")[0] for pair in query.split("&")])]
    return {f"{kind}={'0' if word.isdigit() else word}" for kind, words in named for word in words if word}


def mine_rules(examples: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[Rule]:
    """Rules that ``examples`` (``url``, ``verdict``) bear out, without those that a shorter rule makes needless.

    A token that fewer than ``support`` of the URLs have is in no rule, and a URL adds at most
    ``2 ** COMBINED`` combinations, so the number of rules has a bound however many examples there are.
    """
    spark = examples.sparkSession
    total = examples.count()
    sample = examples.where(F.pmod(F.xxhash64("url", F.monotonically_increasing_id()), F.lit(total)) < SAMPLE) if total > SAMPLE else examples
    found = F.pandas_udf(lambda urls: pd.Series([sorted(tokens(url)) for url in urls]), "array<string>")
    held = sample.select("verdict", found("url").alias("tokens")).persist()
    often = held.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") >= support * max(held.count(), 1)).collect()
    frequency = spark.sparkContext.broadcast({row["token"]: row["count"] for row in often})

    def combined(rows: pd.Series) -> pd.Series:
        counts = frequency.value
        return pd.Series([sorted((t for t in row if t in counts), key=lambda t: (-counts[t], t))[:COMBINED] for row in rows])

    items = held.select(F.concat(F.pandas_udf(combined, "array<string>")("tokens"), F.array(F.concat(F.lit(MARK), "verdict"))).alias("items"))
    mined = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules if often else None
    rows = [] if mined is None else mined.where(F.startswith(F.col("consequent")[0], F.lit(MARK))).collect()
    held.unpersist()
    every = {frozenset(r["antecedent"]): Rule(frozenset(r["antecedent"]), r["consequent"][0].removeprefix(MARK), r["confidence"], r["support"]) for r in rows}

    def needless(rule: Rule) -> bool:
        parts = (every.get(frozenset(part)) for size in range(1, len(rule.tokens)) for part in combinations(rule.tokens, size))
        return any(part and part.verdict == rule.verdict and part.confidence >= rule.confidence for part in parts)

    return sorted((rule for rule in every.values() if not needless(rule)), key=lambda rule: (-rule.confidence, -rule.support, sorted(rule.tokens)))


def mined_verdict(url: Column, rules: Iterable[Rule], otherwise: str = "allow") -> Column:
    """The verdict of the most reliable rule whose tokens a URL has, the more frequent one first; else ``otherwise``."""
    ordered = list(rules)
    uses: dict[str, int] = {}
    for rule in ordered:
        for token in rule.tokens:
            uses[token] = uses.get(token, 0) + 1
    index: dict[str, list[tuple[int, frozenset[str], str]]] = {}
    for place, rule in enumerate(ordered):
        index.setdefault(min(rule.tokens, key=lambda token: (uses[token], token)), []).append((place, rule.tokens, rule.verdict))

    def judged(urls: pd.Series) -> pd.Series:
        verdicts = []
        for url in urls:
            known = tokens(url)
            fitting = [(place, verdict) for token in known for place, needed, verdict in index.get(token, ()) if needed <= known]
            verdicts.append(min(fitting)[1] if fitting else otherwise)
        return pd.Series(verdicts, dtype=object)

    return F.pandas_udf(judged, "string")(url)


def judge_urls(pages: DataFrame, verdicts: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``: the listed rule's verdict, else the mined rules'.

    ``rule`` is null where no listed rule fits. Each row is judged by itself, so repeated rows and null keys stay;
    a null or malformed URL has an empty host and path and is allowed, as nothing speaks against it.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).select("key", "url", host.alias("host"), path.alias("path"))
    told = parted.withColumn("listed", listed(F.col("host"), F.col("path"), verdicts))
    rules = mine_rules(told.where("listed is not null").select("url", "listed.verdict"))
    verdict = F.coalesce("listed.verdict", mined_verdict(F.col("url"), rules))
    return told.select(F.col("key").alias(key), "host", "path", "listed.rule", verdict.alias("verdict"))
