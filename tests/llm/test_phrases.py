"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tablekit.llm import phrases


def plain_collocations(rows, min_count, top):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + size]) for size in range(1, 6)
                          for i in range(len(words) - size + 1))
    found = []
    candidates = {key: a for key, a in counts.items() if len(key) > 2 and a >= min_count}
    inside = Counter()
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = (lang, *words[i:i + size])
                inside[key] = max(inside[key], a)
    for (lang, *words), a in candidates.items():
        n = totals[lang]
        cuts = [(1000 * a * n // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        if inside[lang, *words] < a:
            found.append((lang, " ".join(words), a, l, r, n, score))
    ranked, rank = [], Counter()
    for lang, phrase, a, l, r, n, score in sorted(found, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase, a, l, r, n, score))
    return ranked


def test_equal_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "and", "é", "ÉTÉ", "x-y", " ", "new", "York", "\U0001f600", "a\x00b"]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(60))
        if i % 3 == 0:
            words[5:5] = ["once", "upon", "a", "time", "there", "was"]
        text = "".join(word + rng.choice((" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b")) for word in words)
        rows.append((rng.choice(("en", "en", "fr", "", None)), text))
    rows += [("de", None), ("de", ""), (None, " .\n"), ("es", "word " * 500)]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for min_count, top in ((3, 1000), (20, 7)):
        want = plain_collocations(rows, min_count, top)
        assert len(want) > 20
        assert sorted(map(tuple, phrases.collocations(frame, min_count, top).collect())) == want


def test_odd_rows(odd_documents, no_documents):
    got = phrases.collocations(odd_documents).collect()
    assert {(row["lang"], row["phrase"]) for row in got} >= {("de", "wort und satz über öl")}
    assert phrases.collocations(no_documents).count() == 0


def test_a_task_passes_on_each_window_once():
    names = ["lang", *phrases.WINDOW, "n"]

    def windows(*rows):
        kinds = [pa.string()] * 6 + [pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    pair, three = ("en", "a", "b", None, None, None), ("en", "a", "b", "c", None, None)
    slices = [windows((*pair, 2), (*three, 1)), windows((*pair, 3)), windows((*three, 4))]
    got = [tuple(row.values()) for batch in phrases.summed(iter(slices)) for row in batch.to_pylist()]
    assert sorted(got, key=str) == sorted([(*pair, 5), (*three, 5)], key=str)
    held = list(phrases.summed(iter(slices), most=3))
    assert len(held) == 2 and sum(sum(batch["n"].to_pylist()) for batch in held) == 10
    assert list(phrases.summed(iter([]))) == []


def test_windows_grow_with_the_text(spark, monkeypatch):
    """Four times the text, with four times the phrases and tasks, may not give sixteen times the rows."""
    frames = type(spark.range(1))
    steps, map_in_arrow = [], frames.mapInArrow

    def recorded(frame, *args, **options):
        steps.append(map_in_arrow(frame, *args, **options))
        return steps[-1]

    monkeypatch.setattr(frames, "mapInArrow", recorded)

    def rows_after_pairs(kinds, tasks):
        text = " ".join(f"a{i} b{i}. c{i} d{i} e{i} f{i} g{i}." for i in range(kinds))
        texts = spark.range(0, tasks, 1, tasks).selectExpr("'en' lang", f"repeat('{text} ', {16 // tasks}) text")
        steps.clear()
        # Each phrase occurs 16 times, and every task holds all of them.
        _, found = phrases.frequent_phrases(texts, min_count=16)
        assert found.count() == 11 * kinds
        return sum(step.count() for step in steps[2:])

    assert rows_after_pairs(200, 16) <= 4 * rows_after_pairs(50, 4)
