"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import fold_of, map_rows, stored
from tidemill.sources import read_table

FOLDS = 5
TOXIC_EXAMPLES = 10_000
UNLABELLED_EXAMPLES = 20_000
MODELS = 4
FEATURES = 4_000
LEAST_Z = 6.0
PREFIXES = range(3, 7)
WORDS_REMEMBERED = 500_000
STEPS, RATE, DECAY, SLACK = 400, 0.2, 1e-4, 0.0
_WORDS = re.compile(r"\w+").findall


def word_features(word: str) -> list[int]:
    """A word and its first letters, hashed: inflected and compound forms share their stem."""
    return [zlib.crc32(part.encode()) for part in [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]]


def fit_nnpu(toxic: np.ndarray, seen: np.ndarray, docs: np.ndarray, features: np.ndarray, n_features: int, prior: float) -> np.ndarray:
    """Weights and, last, the bias of a logistic classifier under the non-negative positive-unlabelled risk.

    ``docs`` and ``features`` list the documents' features pairwise. With ``p`` the
    toxic share of all text, the risk is ``p`` times the loss of toxic examples as
    toxic, plus the loss of unlabelled text as clean without the part that its
    toxic share causes. That part is estimated from the toxic examples; where it
    exceeds the whole, the model has begun to fit noise and the step goes back.
    """
    weights, moment, scale = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    of_toxic, of_unlabelled = toxic / max(toxic.sum(), 1), seen / max(seen.sum(), 1)
    for step in range(1, STEPS + 1):
        margin = weights[-1] + np.bincount(docs, weights[features], len(toxic))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = of_unlabelled @ as_clean - prior * (of_toxic @ as_clean)
        clean_slope = (of_unlabelled - prior * of_toxic) * chance
        slope = clean_slope - prior * of_toxic * (1 - chance) if clean_risk >= -SLACK else -clean_slope
        change = np.append(np.bincount(features, slope[docs], n_features), slope.sum())
        change[:-1] += DECAY * weights[:-1]
        moment = 0.9 * moment + 0.1 * change
        scale = 0.99 * scale + 0.01 * change**2
        weights -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, folds: int = FOLDS) -> tuple[dict[int, float], float]:
    """Feature weights and bias, learnt from documents outside fold 0.

    The toxic examples are at most about ``TOXIC_EXAMPLES`` labelled documents and
    the unlabelled text about ``UNLABELLED_EXAMPLES`` documents of any kind, both
    chosen by a hash of the id. ``MODELS`` classifiers each learn from a part, and
    their weights are averaged. The prior is the toxic share of the labelled rows, which should be a fair sample.
    Without a toxic example there is nothing to find: no weight, and a bias that
    scores every text near 0.
    """
    known = labels.where(fold_of(F.col("doc_id"), folds) != 0).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    rated, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return {}, -30.0
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    examples = known.where(F.col("toxic") == 1).where(spread < int(1_000_000 * min(1, TOXIC_EXAMPLES / toxic)))
    examples = examples.select("doc_id", F.lit(True).alias("toxic")).distinct()
    pool = docs.select("doc_id", "text").where("doc_id IS NOT NULL").where(fold_of(F.col("doc_id"), folds) != 0)
    share = int(1_000_000 * min(1, UNLABELLED_EXAMPLES / max(1, pool.select("doc_id").count())))
    chosen = (
        pool.join(F.broadcast(examples), "doc_id", "left")
        .select(
            F.struct("doc_id", F.coalesce("toxic", F.lit(False)).alias("toxic"), (spread < share).alias("seen")).alias("doc"),
            F.when(F.col("toxic") | (spread < share), F.col("text")).alias("text"),
        )
        .where("doc.toxic OR doc.seen")
    )

    def make():
        return lambda text: (sorted({f for word in set(_WORDS((text or "").lower())) for f in word_features(word)}),)

    rows = stored(map_rows(chosen, ["doc", "text"], [("features", T.ArrayType(T.LongType()))], make).select("doc.*", "features"), "toxicity")
    n_toxic, n_seen = rows.agg(F.count_if("toxic"), F.count_if("seen")).first()
    if not n_toxic or not n_seen:
        return {}, -30.0
    rate_toxic, rate_seen = F.col("in_toxic") / n_toxic, F.col("in_seen") / n_seen
    pooled = (F.col("in_toxic") + F.col("in_seen")) / (n_toxic + n_seen)
    z = (rate_toxic - rate_seen) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_seen) + 1e-12)
    telling = (
        rows.select("toxic", "seen", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("in_toxic"), F.count_if("seen").alias("in_seen"))
        .where(z >= LEAST_Z)
        .orderBy(z.desc(), "feature")
        .limit(FEATURES)
    )
    place = {row.feature: i for i, row in enumerate(telling.collect())}
    prior = toxic / rated

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id")
        found = [[place[f] for f in features if f in place] for features in part.features]
        docs_, features = np.repeat(np.arange(len(part)), [len(f) for f in found]), np.array([x for f in found for x in f], np.int64)
        weights = fit_nnpu(part.toxic.to_numpy(float), part.seen.to_numpy(float), docs_, features, len(place), prior)
        return pd.DataFrame({"weights": [weights.tolist()]})

    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(MODELS if n_toxic >= 100 * MODELS else 1)))
    fitted = parts.groupBy("part").applyInPandas(fit, "weights array<double>").collect()
    weights = np.mean([row.weights for row in fitted], axis=0)
    return {feature: float(weights[i]) for feature, i in place.items()}, float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``doc_id``, ``held_out`` (fold 0), ``score`` from 0 to 1 and ``predicted`` of every row of ``docs``.

    Only the text makes the score. A null text scores as an empty one, which has
    the bias alone. Rows that repeat an id each get a row; other columns are ignored.
    """
    weights, bias = train(docs, labels, folds)

    def make():
        plain: set[str] = set()

        def row(text: str | None) -> tuple[float]:
            found: set[int] = set()
            for word in set(_WORDS((text or "").lower())) - plain:
                if own := [f for f in word_features(word) if f in weights]:
                    found.update(own)
                else:
                    plain.add(word)
            if len(plain) > WORDS_REMEMBERED:
                plain.clear()
            margin = bias + sum(weights[f] for f in sorted(found))
            return (float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))),)

        return row

    scored = map_rows(docs, ["doc_id", "text"], [("score", T.DoubleType())], make)
    return scored.select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``docs`` without the documents predicted toxic. Rows that share an id go together; rows without an id stay."""
    toxic = score_toxicity(docs, labels, folds).where("predicted = 1").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(toxic, docs.doc_id == toxic.dropped, "left_anti")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learnt from ``labels`` outside fold 0."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
