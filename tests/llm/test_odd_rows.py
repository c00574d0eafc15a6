"""Every operator over odd and empty tables: defined results, one row per document."""

from __future__ import annotations

import os

import pytest

from tablekit.llm import (contamination, fingerprints, languages, licenses, lines, packing, quality,
                          token_counts, toxicity, vocabulary)

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, None, None), (None, 1, 1), (7, 1, 1), (7, 1, 1)], LABELS)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect() if row["doc_id"] is not None}


def test_quality(odd_documents, no_documents, labels):
    got = quality.judge_documents(odd_documents, labels)
    assert got.count() == 11
    rows = by_id(got)
    assert rows[2]["n_words"] == rows[3]["n_words"] == rows[4]["n_words"] == 0
    assert not rows[2]["kept"] and rows[1]["n_words"] == 108 and rows[1]["n_repeat_words"] == 108
    assert quality.judge_documents(no_documents, labels.limit(0)).count() == 0
    kept = quality.keep_good_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns


def test_lines(odd_documents, no_documents):
    got = lines.drop_shared_lines(odd_documents).select("document.doc_id", "lines.*")
    assert got.count() == 11
    assert by_id(got)[2]["kept_text"] == "" and by_id(got)[2]["n_lines"] == 1
    assert by_id(got)[7]["n_dropped"] == 0
    assert lines.drop_shared_lines(no_documents).count() == 0


def test_fingerprints(odd_documents, no_documents):
    got = fingerprints.near_duplicate_groups(odd_documents)
    assert got.count() == 11
    rows = by_id(got)
    assert {rows[i]["component_id"] for i in (2, 3, 4)} == {2} and rows[2]["bits"] == 0
    assert fingerprints.keep_one_per_group(odd_documents).columns == odd_documents.columns
    assert fingerprints.near_duplicate_groups(no_documents).count() == 0


def test_contamination(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame(
        [(1, "the quick brown fox jumps over the lazy dog"), (2, None), (3, ""), (None, "x"), (1, "zz")],
        "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_passages(odd_documents, benchmark).collect()
            } == {(1, 1)}
    assert contamination.find_passages(no_documents, benchmark).count() == 0
    assert contamination.find_passages(odd_documents, benchmark.limit(0)).count() == 0
    kept = contamination.drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and kept.count() == 10


def test_filters_judge_rows_without_an_id_or_with_a_repeated_one(spark):
    # Made-up texts; the second differs from the first only in white space, so it is a near copy.
    text, other = (" ".join(f"{name}{i}" for i in range(80)) for name in ("word", "term"))
    rows = [(None, text), (4, text), (4, text), (4, text + " "), (None, other), (None, other + " "), (None, other),
            (None, "too short"), (9, "too short"), (9, text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")

    def left(kept):
        return sorted(((r.doc_id or 0, r.text.strip()) for r in kept.collect()))

    long_rows = frame.where("length(text) > 20")
    assert left(fingerprints.keep_one_per_group(long_rows)) == [(0, other), (4, text)]
    no_labels = spark.createDataFrame([], LABELS)
    assert left(quality.keep_good_documents(frame, no_labels)) == left(long_rows)
    benchmark = spark.createDataFrame([(1, "too short")], "item_id long, text string")
    assert left(contamination.drop_contaminated(frame, benchmark)) == left(long_rows)


def test_packing(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    pieces = packing.pack_documents(odd_documents, path).collect()
    alone = [p for p in pieces if p.doc_id == 2]
    assert [(p.start, p.length, p.doc_tokens) for p in alone] == [(0, 1, 1)]
    assert packing.pack_documents(no_documents, path).count() == 0


def test_licenses(odd_documents, no_documents):
    got = licenses.scan_licenses(odd_documents)
    assert got.count() == 11
    row = by_id(got)[2]
    assert (row["n_words"], row["n_base"], row["first_word"], row["labels"], row["score"]) == (0, 0, None, "", 0.0)
    assert licenses.scan_licenses(no_documents).count() == 0


def test_toxicity(odd_documents, no_documents, labels):
    got = toxicity.score_toxicity(odd_documents, labels)
    assert got.count() == 11 and all(0 <= row["score"] <= 1 for row in got.collect())
    assert toxicity.score_toxicity(no_documents, labels).count() == 0
    assert toxicity.score_toxicity(odd_documents, labels.limit(0)).where("predicted = 1").count() == 0


def test_languages_and_tokens(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, vocabulary.VOCABULARY_FILE)
    rows = by_id(languages.identify_languages(odd_documents, path))
    assert {rows[i]["lang_pred"] for i in (2, 3, 4, 8)} == {"und"} and rows[1]["lang_pred"] != "und"
    assert languages.identify_languages(no_documents, path).count() == 0
    unlabelled = odd_documents.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert {r.lang_pred for r in languages.identify_languages(unlabelled, path).collect()} == {"und"}
    counts = odd_documents.select("doc_id", token_counts.token_counts("text", path).alias("c"))
    assert by_id(counts)[2]["c"].asDict() == {"n_words": 0, "n_tokens": 0}
