"""Repeated passages against a direct look-up of every window."""

from __future__ import annotations

import random

import pytest

from tablekit.llm import passages


def plain_removal(docs, window=20):
    first = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words = (text or "").split(" ")
        for start in range(len(words) - window + 1):
            first.setdefault(tuple(words[start:start + window]), (doc_id, start))
    results = {}
    for doc_id, text in docs:
        words = (text or "").split(" ") if text else []
        gone = {i for start in range(len(words) - window + 1)
                if first[tuple(words[start:start + window])] != (doc_id, start) for i in range(start, start + window)}
        results[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return results


def made_up_documents(count):
    """Texts that share passages of many lengths, some of them near copies, and one very common passage."""
    rng = random.Random(4)

    def text(size):
        return [rng.choice("abcdefghijklmnop") + str(rng.randrange(30)) for _ in range(size)]

    common, pool = text(60), [text(rng.randrange(15, 500)) for _ in range(12)]
    docs = []
    for i in range(count):
        words = text(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            part = rng.choice(pool)
            start = rng.randrange(len(part))
            words += part[start:start + rng.randrange(1, 400)]
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "edit"
        if i % 3 == 0:
            words += text(2) + common
        if i % 50 == 0:
            words += ["again"] * rng.randrange(60)
        docs.append((rng.randrange(10 ** 9) if i % 7 else -i, " ".join(words)))
    return docs


@pytest.mark.parametrize("partitions, batch", [(3, 10_000), (16, 20)])
def test_equal_a_direct_look_up(spark, partitions, batch):
    # Small batches make common anchors spread over many of them.
    docs = made_up_documents(400)
    before = {name: spark.conf.get(name) for name in (
        "spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch",
        "spark.sql.adaptive.coalescePartitions.enabled")}
    for name, value in zip(before, (partitions, batch, "false")):
        spark.conf.set(name, value)
    try:
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {row["doc_id"]: tuple(row)[1:] for row in passages.drop_repeated_passages(frame).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = plain_removal(docs)
    assert sum(removed for _, removed, _ in want.values()) > 10_000
    assert got == want


def test_odd_rows(odd_documents, no_documents):
    got = passages.drop_repeated_passages(odd_documents)
    assert got.count() == 11
    rows = {row["doc_id"]: row for row in got.collect()}
    assert (rows[1]["n_words"], rows[1]["kept_text"]) == (108, "the quick brown fox jumps over the lazy dog")
    assert (rows[2]["n_words"], rows[2]["kept_text"]) == (0, "")
    assert rows[7]["n_removed"] == 0
    assert (rows[5]["n_words"], rows[5]["n_removed"]) == (200_000, 200_000 - 5)
    assert passages.drop_repeated_passages(no_documents).count() == 0
