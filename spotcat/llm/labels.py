"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.session import materialize


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of about ``most`` labelled documents at most, chosen by a hash of their key.

    Only the chosen labels are broadcast, so the documents' texts are not shuffled. Rows with a null
    key or label are skipped; a null text counts as empty. The sample is stored in the shared folder.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    share = most / max(known.count(), most)
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(chosen), "key").select("text", "label"), "labelled")


def fit_logistic(examples: DataFrame, regularisation: float, lasso: float = 0.0) -> tuple[list[float], float]:
    """Weights and intercept of a logistic model for a bounded set of ``features, label`` rows.

    The rows are computed once, in parallel, and then read by few tasks: the many short steps of the
    fit would otherwise start a task for each split of the sample.
    """
    examples = examples.persist()
    examples.count()
    fitted = LogisticRegression(maxIter=60, regParam=regularisation, elasticNetParam=lasso).fit(examples.coalesce(2))
    examples.unpersist()
    return [float(x) for x in fitted.coefficients], float(fitted.intercept)


def probability(weights: list[float], intercept: float, features: list[Column]) -> Column:
    """The logistic model as a column expression; features without weight are left out."""
    total = F.lit(intercept)
    for weight, feature in zip(weights, features, strict=True):
        if weight:
            total = total + F.lit(weight) * feature
    return 1 / (1 + F.exp(-total))


def log_odds(sample: DataFrame) -> float:
    """The log odds of label 1 in a sample; of a sample without rows, those of a rare label."""
    share = min(max(sample.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    return math.log(share / (1 - share))
