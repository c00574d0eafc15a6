"""Periodic runs against a direct search for every period."""

from __future__ import annotations

import hashlib
import random

from tablekit.llm import periods


def plain_runs(words):
    found, size = [], len(words)
    for period in range(1, size // 4 + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                if not any(a <= start and start + length <= a + n and period % p == 0 for a, n, p in found):
                    found.append((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_direct_search():
    rng = random.Random(11)
    for trial in range(1500):
        letters = rng.choice(("a", "ab", "abc", "abcdefgh"))
        words = []
        while len(words) < rng.randrange(90):
            block = rng.choices(letters, k=rng.randrange(1, 9))
            words += (block * rng.randrange(1, 8))[:rng.randrange(60)]
        raw = [word.encode() for word in words]
        want = plain_runs(raw)
        runs = periods.find_runs(raw)
        assert [tuple(run) for run in runs.tolist()] == want, words
        dropped = {i for a, n, p in want for i in range(a + p, a + n)}
        assert periods.collapse(raw, runs) == [w for i, w in enumerate(raw) if i not in dropped]


def test_every_shared_length_is_that_of_the_suffixes():
    rng = random.Random(2)
    text = [rng.randrange(1, 4) for _ in range(80)] + [0]
    agree = periods.Agreement(text)
    for a in range(80):
        for b in range(80):
            if a != b:
                length = 0
                while text[a + length] == text[b + length]:
                    length += 1
                assert agree(a, b) == length


def test_summary(spark, odd_documents, no_documents):
    rows = [(1, "go " * 7 + "stop"), (2, "x a b a b a b a b c c c c c c"), (3, "a b c")]
    got = {row["doc_id"]: row for row in periods.summarize_runs(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (1, 0, 7, 1, 7000)
    assert tuple(got[2])[1:6] == (2, 9, 6, 1, 6000)
    assert tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[2]["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert got[2]["collapsed_sha256"] == hashlib.sha256(b"x a b c").hexdigest()
    odd = periods.summarize_runs(odd_documents)
    assert odd.count() == 11
    found = {row["doc_id"]: row for row in odd.collect()}
    assert found[2]["n_runs"] == 0 and found[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (found[5]["length"], found[5]["period"]) == (200_000, 5)
    assert periods.summarize_runs(no_documents).count() == 0
