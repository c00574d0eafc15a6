"""Quality rules: countable faults of a text, and an isolation forest over their rates.

The forest learns what usual documents look like. A document that a few random splits already
separate from the rest is unusual: many capitals, many symbols, repeated lines. How unusual it
may be is set from labelled rows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import load, raw_texts
from tablekit.session import checkpoint_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_marks")
MIN_WORDS = 50
# Rows that the forest is grown from, drawn from the whole table. Each tree
# takes TREE_ROWS of them: so few that bad documents seldom stand beside others of their kind.
SAMPLE_ROWS = 20_000
TREES = 100
TREE_ROWS = 64
# Share of the rows labelled good that the forest may reject.
MAX_GOOD_LOSS = 0.002

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
MARKS = string.punctuation.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + codes[2:],
                                 return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(repeated)] |= repeated
    return int(inside.sum())


def count_faults(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            len(letters.translate(None, CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_window_words(words),
            len(text) - len(text.translate(None, CAPITALS)),
            len(text) - len(text.translate(None, MARKS)))


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    return np.array([count_faults(text) for text in raw_texts(texts)], np.int64).reshape(-1, len(COUNTS))


def count_batch(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(column) for column in count_texts(texts).T], list(COUNTS))


def fault_counts(text: str) -> Column:
    """Struct of ``COUNTS`` per text; a null or empty text counts zero everywhere."""
    return F.arrow_udf(count_batch, ", ".join(f"{name} BIGINT" for name in COUNTS))(text)


def fault_rates(counts: np.ndarray) -> np.ndarray:
    """Length-independent rates of rows of ``COUNTS``, the input of the forest.

    Repetition is left to the rules: a repeated line or two is rare enough to look unusual, but
    common in good documents, so with it the forest finds far fewer of the bad ones.
    """
    count = dict(zip(COUNTS, counts.T))
    words, letters = np.maximum(count["n_words"], 1), np.maximum(count["word_chars"], 1)
    return np.stack([count["word_chars"] / words, count["n_symbols"] / words,
                     count["n_capitals"] / letters, count["n_marks"] / words], axis=1)


def fails_rules(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray) -> Column | np.ndarray:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)


def average_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which random splits isolate one of ``rows`` values."""
    rows = np.asarray(rows, float)
    many = np.maximum(rows, 2)
    path = 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many
    return np.where(rows > 2, path, np.where(rows == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Random trees as arrays (tree, node); the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray  # expected path length where a row stops, NaN at inner nodes
    usual_path: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits isolate, 0.5 and less for usual rows."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            while (inner := np.isnan(path[node])).any():
                right = rows[index, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual_path)


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
                seed: int = 7) -> Forest:
    """Split random subsets of ``rows`` at random values of random columns."""
    random = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, nodes), np.int64)
    split = np.zeros((trees, nodes))
    path = np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: rows[random.choice(len(rows), tree_rows, replace=False)]}
        for node in range(nodes):
            inside = members.pop(node, None)
            if inside is None:
                continue
            level = int(np.log2(node + 1))
            varied = (np.flatnonzero(inside.min(0) < inside.max(0)) if len(inside) > 1
                      else np.array([], np.int64))
            if level == depth or not len(varied):
                path[tree, node] = level + average_path(len(inside))
                continue
            column = random.choice(varied)
            value = random.uniform(inside[:, column].min(), inside[:, column].max())
            right = inside[:, column] >= value
            feature[tree, node], split[tree, node], path[tree, node] = column, value, np.nan
            members[2 * node + 1], members[2 * node + 2] = inside[~right], inside[right]
    return Forest(feature, split, path, float(max(average_path(tree_rows), 1.0)))


@dataclass
class QualityModel:
    """A forest and the anomaly above which a document is rejected."""

    forest: Forest | None
    threshold: float = 1.0

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Anomaly of each row of ``COUNTS``."""
        return self.forest.anomaly(fault_rates(counts)) if self.forest else np.zeros(len(counts))

    def anomaly(self, counts: Column) -> Column:
        """Anomaly of a ``fault_counts`` struct."""
        return F.arrow_udf(lambda rows: pa.array(self.score(
            np.stack([field.to_numpy() for field in rows.flatten()], axis=1))), "double")(counts)

    def keeps(self, text: str) -> Column:
        """Whether a text passes the rules and is usual enough."""
        def over_batch(texts: pa.Array) -> pa.Array:
            counts = count_texts(texts)
            n_words, n_repeat_words = (counts[:, COUNTS.index(name)] for name in ("n_words", "n_repeat_words"))
            return pa.array(~fails_rules(n_words, n_repeat_words) & (self.score(counts) <= self.threshold))

        return F.arrow_udf(over_batch, "boolean")(text)


def fit_quality_model(counted: DataFrame, labels: DataFrame,
                      sample_rows: int = SAMPLE_ROWS, max_good_loss: float = MAX_GOOD_LOSS
                      ) -> QualityModel:
    """Grow the forest from ``counted`` (doc_id, counts) and set its threshold from ``labels``.

    Only documents that pass the rules take part, since the others are rejected anyway. The
    forest sees at most ``sample_rows`` of them. The threshold is the anomaly that at most
    ``max_good_loss`` of all rows labelled good exceed; without such rows nothing is rejected.
    """
    passing = counted.where(~fails_rules(F.col("counts.n_words"), F.col("counts.n_repeat_words")))
    share = min(1.0, sample_rows / max(1, passing.count()))
    sample = passing.select("counts.*").sample(share, seed=3).collect()
    if not sample:
        return QualityModel(None)
    model = QualityModel(grow_forest(fault_rates(np.array(sample, float))))
    good = labels.where("quality = 1").select("doc_id").distinct()
    threshold = (passing.join(good, "doc_id", "left_semi")
                 .agg(F.percentile_approx(model.anomaly(F.col("counts")), 1 - max_good_loss,
                                          F.lit(10_000)))
                 .first()[0])
    return QualityModel(model.forest, 1.0 if threshold is None else threshold)


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``kept`` is false when a rule fails, else it is the verdict of the forest. A null or empty
    text has no words and fails. Rows with a null or repeated ``doc_id`` are judged one by one.
    The counts are written once under ``spark.checkpoint.dir``, so texts are read only once.
    """
    checkpoint_root(documents.sparkSession)
    counted = documents.select("doc_id", fault_counts("text").alias("counts")).checkpoint()
    model = fit_quality_model(counted, labels)
    return (counted.withColumn("base_failed", fails_rules(F.col("counts.n_words"), F.col("counts.n_repeat_words")))
            .withColumn("anomaly", model.anomaly(F.col("counts")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= model.threshold))
            .select("doc_id", *[f"counts.{name}" for name in COUNTS[:5]], "base_failed", "kept", "anomaly",
                    *[f"counts.{name}" for name in COUNTS[5:]]))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that ``judge_documents`` rejects, all columns unchanged.

    Each row is judged by its own text, also where its ``doc_id`` is null or repeated.
    """
    checkpoint_root(documents.sparkSession)
    counted = documents.select("doc_id", fault_counts("text").alias("counts")).checkpoint()
    return documents.where(fit_quality_model(counted, labels).keeps("text"))


def judge_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule result and verdict of every document."""
    return judge_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
