"""Toxicity scores from confirmed toxic texts and unlabelled ones.

A text without a toxic label is not known to be clean. The classifier therefore minimises a risk in
which the expected share of toxic texts among the unlabelled ones is taken out again, and which is
kept from turning negative when the classifier begins to memorise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import held_out, load, plain_words, raw_texts
from tablekit.session import checkpoint_root

# About this many toxic and as many unlabelled texts are trained on, drawn from the whole table.
SAMPLE_TEXTS = 10_000
# A feature is whether a text holds a word, or a word that begins with so many bytes. It must be this
# much more frequent in toxic texts (as a log likelihood ratio) than chance explains. All such features
# are kept, as a rare insult may be all that marks a text; the bounded sample bounds their number.
STEM_BYTES = (4, 5, 6)
MIN_EVIDENCE = 12.0
STEPS = 400
LEARNING_RATE = 0.1
THRESHOLD = 0.3


def text_features(text: bytes) -> set[bytes]:
    """Distinct words of a text and their stems; a stem ends in ``*``."""
    words = set(plain_words(text))
    return words | {word[:size] + b"*" for size in STEM_BYTES for word in words if len(word) > size}


def feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(text_features(text)) for text in raw_texts(texts)], pa.list_(pa.binary()))


class WordClassifier:
    """Linear classifier over the words and stems that a text holds."""

    def __init__(self, features: Sequence[bytes]):
        self.places = {feature: place for place, feature in enumerate(features)}
        self.weights = np.zeros(len(features))
        self.bias = 0.0

    def fit(self, toxic: list[list[int]], unlabelled: list[list[int]], prior: float) -> None:
        """Minimise the non-negative risk by gradient descent with Adam steps.

        Texts are lists of feature places; ``prior`` is the share of toxic texts among ``unlabelled``.
        """
        texts = toxic + unlabelled
        rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        columns = np.array([place for text in texts for place in text], np.int64)
        is_toxic = np.arange(len(texts)) < len(toxic)
        size = len(self.weights)
        moment, square = np.zeros(size + 1), np.zeros(size + 1)
        for step in range(1, STEPS + 1):
            score = self.bias + np.bincount(rows, self.weights[columns], len(texts))
            chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            # Logistic loss -log(chance) for toxic, -log(1 - chance) for clean.
            loss_clean = -np.log1p(-np.minimum(chance, 1 - 1e-12))
            clean_risk = loss_clean[~is_toxic].mean() - prior * loss_clean[is_toxic].mean()
            as_toxic = prior * (chance - 1) * is_toxic / len(toxic)
            as_clean = chance * (~is_toxic / len(unlabelled) - prior * is_toxic / len(toxic))
            slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
            gradient = np.append(np.bincount(columns, slope[rows], size), slope.sum())
            moment += 0.1 * (gradient - moment)
            square += 0.001 * (gradient ** 2 - square)
            change = (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            self.weights -= LEARNING_RATE * change[:-1]
            self.bias -= LEARNING_RATE * change[-1]

    def score(self, text: bytes) -> float:
        held = sorted(self.places[feature] for feature in text_features(text) & self.places.keys())
        total = self.bias + self.weights[held].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def known(self, features: pa.Array) -> pa.Array:
        """Places of the known ones among each text's features."""
        return pa.array([[self.places[feature] for feature in text if feature in self.places]
                         for text in features.to_pylist()], pa.list_(pa.int32()))

    def scores(self, text: str) -> Column:
        def over_batch(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(raw) for raw in raw_texts(texts)], pa.float64())

        return F.arrow_udf(over_batch, "double")(text)


def draw(table: DataFrame, rows: int, of: int) -> DataFrame:
    """About ``rows`` rows out of ``of``, all if there are no more."""
    return table if of <= rows else table.sample(rows / of, seed=5)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS
                 ) -> WordClassifier:
    """Train on about ``sample_texts`` confirmed toxic and as many unlabelled documents.

    The share of toxic texts is taken from all rows of ``labels``. Without a toxic or without an
    unlabelled text the classifier knows no words and calls everything clean.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = marked.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("toxic") == 1).alias("toxic")
                        ).first()
    empty = WordClassifier([])
    empty.bias = -5.0
    if not counts["toxic"]:
        return empty
    # The sample is bounded, so it is sent to the documents instead of moving their texts.
    chosen = draw(marked.where("toxic = 1").select("doc_id").distinct(), sample_texts, counts["toxic"])
    features = F.arrow_udf(feature_lists, "array<binary>")("text").alias("features")
    toxic = (documents.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select(F.lit(True).alias("toxic"), features))
    unlabelled = (draw(documents, sample_texts, documents.count())
                  .select(F.lit(False).alias("toxic"), features))
    # Copies of one text would make all its words look typical.
    sample = toxic.unionByName(unlabelled).distinct().checkpoint()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return empty
    by_chance = sizes[True] / sizes[False] * (F.col("in_other") + 1)
    evidence = F.col("in_toxic") * F.log(F.col("in_toxic") / by_chance) - F.col("in_toxic") + by_chance
    telling = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_other"))
               .where((F.col("in_toxic") > by_chance) & (evidence >= MIN_EVIDENCE))
               .select("feature").collect())
    model = WordClassifier(sorted(bytes(row["feature"]) for row in telling))
    texts: dict[bool, list[list[int]]] = {True: [], False: []}
    known = F.arrow_udf(model.known, "array<int>")("features").alias("places")
    for row in sample.select("toxic", known).collect():
        texts[row["toxic"]].append(row["places"])
    model.fit(texts[True], texts[False], counts["toxic"] / counts["all"])
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document; higher scores are likelier toxic.

    A quarter of the documents, chosen by a hash of their id, takes no part in training. A null or
    empty text has no toxic word and gets the lowest usual score.
    """
    checkpoint_root(documents.sparkSession)
    model = fit_toxicity(documents.where(~held_out(F.col("doc_id"))).select("doc_id", "text"),
                         labels.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.scores("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def score_toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))
