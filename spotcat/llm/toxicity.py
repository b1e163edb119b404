"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon is learned from labelled texts: words, and stems that open longer
words, which are far more frequent in toxic texts. Its trie is intersected
with Levenshtein automata, which gives one table of states; all words of a
batch walk through that table side by side, and most leave it after a few
letters. Each match is weighed by its context: between quotation marks or
beside a reporting word it speaks about abuse rather than being it. A
logistic model turns a text's evidence into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.llm.labels import fit_logistic, log_odds, probability
from spotcat.llm.text import code_points, in_groups, sums, word_characters

#: Words of at least this many letters are also found with one letter changed, added or left out.
FUZZY_FROM = 5
#: Signs that stand for a letter when they are between letters, as in ``id*ot``.
MASKS = "*@$#!"
#: A match between these marks, or beside one of these words, is quoted.
QUOTES = "\"“”„«»‹›"
REPORTING = re.compile(r"\b(said|says|wrote|quote[sd]?|called|shouted|comment(ed|s)?|the (word|term)|insult(ed|s)?)\b", re.IGNORECASE)
#: Characters looked at on either side of a match, and what a quoted match still counts.
WINDOW, QUOTED = 60, 0.2


@dataclass(frozen=True)
class Lexicon:
    """Terms with the log ratio of their rates in toxic and other texts; stems, also misspelled, match longer words too."""

    terms: list[str]
    stems: list[bool]
    weights: list[float]


def learn_lexicon(sample: DataFrame, size: int = 1000, least: int = 8, ratio: float = 4.0, shortest: int = 4, longest: int = 12) -> Lexicon:
    """Find the ``size`` most telling words and stems of a labelled sample (``text, label``).

    A term has to occur in ``least`` toxic texts, ``ratio`` times as often as elsewhere. No term of the
    lexicon opens another: the more telling one stays.
    """
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    counts = sample.select("label", word).where(F.length("word") >= shortest).groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    size_of = F.explode(F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(longest)))).alias("k")
    opening = counts.select("*", size_of).select(
        F.expr("substring(word, 1, k)").alias("term"), "toxic", "other", F.when(F.col("k") == F.length("word"), F.col("toxic")).otherwise(0.0).alias("whole")
    )
    terms = opening.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum("whole").alias("whole")).where(F.col("toxic") >= least)
    total = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("toxic"), F.coalesce(F.sum("other"), F.lit(0.0)).alias("other")).first()
    rate = F.log(((F.col("toxic") + 0.5) / (total["toxic"] + 1)) / ((F.col("other") + 0.5) / (total["other"] + 1)))
    share = total["toxic"] / max(total["toxic"] + total["other"], 1)
    both = F.col("toxic") + F.col("other")
    gain = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - share)))).otherwise(0.0)
    if not total["toxic"] or not total["other"]:
        return Lexicon([], [], [])
    best = terms.select("term", "whole", "toxic", rate.alias("weight"), gain.alias("gain")).where(F.col("weight") > float(np.log(ratio)))
    rows = best.orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(20 * size).collect()
    chosen: dict[str, tuple[bool, float]] = {}
    openings: set[str] = set()
    for row in rows:
        own = {row["term"][:k] for k in range(shortest, len(row["term"]) + 1)}
        if len(chosen) < size and not own & chosen.keys() and row["term"] not in openings:
            chosen[row["term"]] = (row["whole"] < row["toxic"], row["weight"])
            openings |= own
    return Lexicon(list(chosen), [stem for stem, _ in chosen.values()], [weight for _, weight in chosen.values()])


class Matcher:
    """The lexicon's trie intersected with Levenshtein automata, as a table of states.

    A position is a node of the trie with the number of edits so far; a state is a set of positions.
    State 0 is the dead one. The alphabet has class 0 for what ends a word, 1 for letters that no term
    has, and one class for each other letter.
    """

    def __init__(self, lexicon: Lexicon):
        children: list[dict[str, int]] = [{}]
        final: dict[int, int] = {}
        edits = [0]
        within = [int(len(term) >= FUZZY_FROM) for term in lexicon.terms]
        for i, term in enumerate(lexicon.terms):
            node, allowed = 0, within[i]
            edits[0] = max(edits[0], allowed)
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    edits.append(0)
                node = children[node][letter]
                edits[node] = max(edits[node], allowed)
            final[node] = i
        self.letters = sorted({letter for node in children for letter in node})

        def closed(positions: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the positions reached by leaving out letters of a term, without those that can't end in time."""
            reached = {(n, e) for n, e in positions if e <= edits[n]}
            reached |= {(child, e + 1) for n, e in reached for child in children[n].values() if e < edits[child]}
            return frozenset((n, e) for n, e in reached if not e or (n, 0) not in reached)

        def after(state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
            reached = set()
            for node, e in state:
                if node in final and lexicon.stems[final[node]] and e <= within[final[node]]:
                    reached.add((node, e))
                if letter in children[node]:
                    reached.add((children[node][letter], e))
                if e < edits[node]:
                    reached.add((node, e + 1))
                    reached |= {(child, e + 1) for child in children[node].values()}
            return closed(reached)

        start = closed({(0, 0)})
        states = {frozenset(): 0, start: 1}
        waiting, table = [frozenset(), start], []
        for state in waiting:
            row = [0]
            for letter in ["", *self.letters]:
                following = after(state, letter)
                if following not in states:
                    states[following] = len(states)
                    waiting.append(following)
                row.append(states[following])
            table.append(row)
        self.table = np.array(table, np.int32)
        ends = [min(((e, -len(lexicon.terms[final[n]]), final[n]) for n, e in state if n in final and e <= within[final[n]]), default=(0, 0, -1)) for state in waiting]
        self.term = np.array([term for _, _, term in ends], np.int32)
        self.edited = np.array([e > 0 for e, _, _ in ends])

    def classes(self) -> np.ndarray:
        """The class of each code point."""
        classes = word_characters().astype(np.uint16)
        for i, letter in enumerate(self.letters):
            classes[ord(letter)] = i + 2
        return classes

    def matches(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start of each word in an array of classes; and of the matching words the place, term and whether edited."""
        starts = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] == 0)) + 1
        at, origin, state = starts, starts, np.ones(len(starts), np.int32)
        found = []
        while len(at):
            kind = kinds[at]
            over = (kind == 0) & (self.term[state] >= 0)
            found.append((origin[over], self.term[state[over]], self.edited[state[over]]))
            state = self.table[state, kind]
            alive = state > 0
            at, origin, state = at[alive] + 1, origin[alive], state[alive]
        places, terms, edited = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool))
        return starts, places, terms, edited


def context_weight(text: str, begin: int, term: str) -> float:
    """What a match counts in its context: less when it is quoted or reported."""
    before, after = text[max(0, begin - WINDOW) : begin], text[begin + len(term) : begin + len(term) + WINDOW]
    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    return QUOTED if quoted or REPORTING.search(before) else 1.0


EVIDENCE = "exact double, edited double, words long"


def evidence(lexicon: Lexicon, docs: DataFrame, text: str) -> Column:
    """Of each whole text: summed weights of exact and of misspelled terms, and the number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(Matcher(lexicon))
    weights = np.array([*lexicon.weights, 0.0])

    @F.pandas_udf(EVIDENCE)
    def weighed(texts: pd.Series) -> pd.DataFrame:
        matcher = shared.value
        classes = matcher.classes()
        masks = np.array([ord(c) for c in MASKS], np.uint32)
        out = np.zeros((3, len(texts)))
        for rows, parts in in_groups(texts):
            lowered = [part.lower() for part in parts]
            codes, starts = code_points(lowered)
            kinds = classes[codes]
            masked = np.flatnonzero(np.isin(codes, masks))
            masked = masked[(kinds[masked - 1] > 0) & (kinds[masked + 1] > 0)]
            kinds[masked] = 1
            begins, places, terms, edited = matcher.matches(kinds)
            np.add.at(out[2], rows, sums(np.bincount(begins, minlength=len(kinds)), starts))
            for place, term, wrong, part in zip(places, terms, edited, np.searchsorted(starts, places, "right") - 1, strict=True):
                out[int(wrong), rows[part]] += weights[term] * context_weight(lowered[part], place - starts[part], lexicon.terms[term])
        return pd.DataFrame({"exact": out[0], "edited": out[1], "words": out[2].astype(np.int64)})

    return weighed.asNondeterministic()(F.col(text))


def features(found: Column) -> list[Column]:
    """What the logistic model sees of a text's evidence: amounts, and amounts against the text's length."""
    exact, edited, size = found["exact"], found["edited"], found["words"]
    return [F.log1p(exact), exact / F.sqrt(size + 10), 100 * exact / (size + 20), F.log1p(edited), edited / F.sqrt(size + 10), F.log1p(size.cast("double"))]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: list[float]
    intercept: float


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit lexicon and logistic weights to a labelled sample (``text``, ``label`` 0 or 1).

    Where the sample shows no toxic terms, every text gets the sample's share of toxic ones.
    """
    lexicon = learn_lexicon(sample)
    if not lexicon.terms:
        return ToxicityModel(lexicon, [0.0] * 6, log_odds(sample))
    seen = sample.select("label", evidence(lexicon, sample, "text").alias("found"))
    return ToxicityModel(lexicon, *fit_logistic(seen.select("label", array_to_vector(F.array(features(F.col("found")))).alias("features")), 1e-4))


def toxicity(docs: DataFrame, text: str, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, which replaces any of that name; null counts as an empty text."""
    found = docs.withColumn("__evidence", evidence(model.lexicon, docs, text))
    return found.withColumn(name, probability(model.weights, model.intercept, features(F.col("__evidence")))).drop("__evidence")
