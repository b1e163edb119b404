"""Text quality scores from a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled texts. Every path from a root is
a rule, a conjunction of thresholds on statistics such as the share of
capitals or of repeated words. A lasso fit leaves few of the rules with a
weight, and these are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.llm.labels import fit_logistic, log_odds, probability
from spotcat.llm.text import code_points, in_groups, mixed, sums, words

#: Statistics of a text, all doubles. Shares are of its characters, words or lines.
STATISTICS = ["chars", "words", "word_length", "letters", "capitals", "digits", "signs", "exclamations", "bars", "repeated_words", "distinct_words", "lines", "line_length", "distinct_lines", "sentences"]


def distinct(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """How many different values each row has."""
    _, first = np.unique(mixed(values) + mixed(rows), return_index=True)
    return np.bincount(rows[first], minlength=size)


def statistics(texts: pd.Series) -> pd.DataFrame:
    """The statistics of whole texts; a null text has those of an empty one."""
    n = len(texts)
    counted = ["chars", "letters", "capitals", "digits", "exclamations", "bars", "spaces", "stops", "words", "again", "distinct", "lines", "distinct_lines"]
    total = {name: np.zeros(n) for name in counted}
    for rows, parts in in_groups(texts):
        codes, starts = code_points(parts)
        lowered, _ = code_points([part.lower() if len(part.lower()) == len(part) else part for part in parts])
        capital = codes != lowered
        digit = (codes >= 48) & (codes <= 57)
        space = (codes == 32) | (codes == 10)
        letter = (codes >= 65) & (codes <= 90) | (codes >= 97) & (codes <= 122) | (codes >= 0xC0)
        for name, mask in (("letters", letter), ("capitals", capital), ("digits", digit), ("exclamations", codes == 33), ("bars", codes == 124), ("spaces", space), ("stops", (codes == 46) | (codes == 44))):
            np.add.at(total[name], rows, sums(mask.astype(np.int32), starts) - (name == "spaces"))
        np.add.at(total["chars"], rows, np.fromiter(map(len, parts), np.int64, len(parts)))
        hashes, places = words(parts)
        if len(hashes):
            np.add.at(total["words"], rows, np.bincount(places, minlength=len(parts)))
            same = np.append(False, (hashes[1:] == hashes[:-1]) & (places[1:] == places[:-1]))
            np.add.at(total["again"], rows, np.bincount(places[same], minlength=len(parts)))
            np.add.at(total["distinct"], rows, distinct(hashes, places, len(parts)))
        lines = [part.split("\n") for part in parts]
        np.add.at(total["lines"], rows, np.fromiter(map(len, lines), np.int64, len(parts)))
        np.add.at(total["distinct_lines"], rows, np.fromiter((len(set(x)) for x in lines), np.int64, len(parts)))
    chars, count = np.maximum(total["chars"], 1), np.maximum(total["words"], 1)
    signs = total["chars"] - total["letters"] - total["digits"] - total["spaces"] - total["stops"]
    return pd.DataFrame({
        "chars": total["chars"], "words": total["words"], "word_length": (total["letters"] + total["digits"]) / count, "letters": total["letters"] / chars, "capitals": total["capitals"] / chars,
        "digits": total["digits"] / chars, "signs": signs / chars, "exclamations": total["exclamations"] / chars, "bars": total["bars"] / chars,
        "repeated_words": total["again"] / count, "distinct_words": total["distinct"] / count, "lines": total["lines"], "line_length": total["chars"] / np.maximum(total["lines"], 1),
        "distinct_lines": total["distinct_lines"] / np.maximum(total["lines"], 1), "sentences": total["stops"] / count,
    })


def statistics_of(text: str) -> Column:
    """The statistics of a text column as a struct."""
    kinds = ", ".join(f"{name} double" for name in STATISTICS)
    return F.pandas_udf(statistics, kinds).asNondeterministic()(F.col(text))


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions ``(statistic, above, threshold)`` with its weight in the ensemble."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, found: Column) -> Column:
        """1.0 where all conditions hold, else 0.0."""
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            holds = holds & (found[name] > threshold if above else found[name] <= threshold)
        return holds.cast("double")


CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)")


def tree_rules(description: str) -> set[Rule]:
    """The rules along all paths of a decision tree, from its printed form."""
    rules, path = set(), []
    for indent, feature, sign, threshold in CONDITION.findall(description):
        path = [(depth, condition) for depth, condition in path if depth < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(threshold))))
        rules.add(Rule(tuple(condition for _, condition in path)))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    rules: list[Rule]
    intercept: float


def learn_quality(sample: DataFrame, trees: int = 20, depth: int = 3, lasso: float = 1e-3) -> RuleEnsemble:
    """Learn the rules and their weights from a labelled sample (``text``, ``label`` 0 or 1).

    With examples of one label only there are no rules, and every text gets the sample's share of label 1.
    """
    seen = sample.select("label", statistics_of("text").alias("found")).persist()
    labels = {row["label"] for row in seen.select("label").distinct().collect()}
    rules: list[Rule] = []
    if len(labels) > 1:
        vectors = seen.select("label", array_to_vector(F.array([F.col("found")[name] for name in STATISTICS])).alias("features"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=7).fit(vectors.coalesce(2))
        rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=lambda rule: rule.conditions)
    if not rules:
        seen.unpersist()
        return RuleEnsemble([], log_odds(sample))
    held = seen.select("label", array_to_vector(F.array([rule.column(F.col("found")) for rule in rules])).alias("features"))
    weights, intercept = fit_logistic(held, lasso, 1.0)
    seen.unpersist()
    return RuleEnsemble([Rule(rule.conditions, weight) for rule, weight in zip(rules, weights, strict=True) if weight], intercept)


def quality(docs: DataFrame, text: str, model: RuleEnsemble) -> DataFrame:
    """``docs`` with a column ``quality`` from 0 to 1, which replaces any of that name; null counts as an empty text."""
    found = docs.withColumn("__statistics", statistics_of(text))
    score = probability([rule.weight for rule in model.rules], model.intercept, [rule.column(F.col("__statistics")) for rule in model.rules])
    return found.withColumn("quality", score).drop("__statistics")
