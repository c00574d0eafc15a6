"""License notices in documents: exact phrases, and blocks of text that hold a notice template.

Template matching is a set-similarity join. Tokens are ordered by how many documents hold them,
rarest first. A block can hold enough of a template only if one of the template's rarest tokens is
among the block's rarest ones, so only such pairs are compared. Everything is column expressions and
joins; the template side is a small constant table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.texts import load, row_key

# A notice phrase and the license it names.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Notices as they stand in files and on pages.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the "
     "license at", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license",
     "cc-by-nc"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
)
# Share of a template's distinct tokens that a block must hold.
MIN_CONTAINMENT = 0.9
# A notice may be spread over this many words. A block starts at every word that can matter.
BLOCK_WORDS = 64

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def plain_text(text: str) -> Column:
    """Words of a text, A-Z lower-cased, each between single spaces; null is a text without words."""
    lowered = F.translate(F.coalesce(text, F.lit("")), LETTERS.upper(), LETTERS)
    words = F.trim(F.regexp_replace(lowered, SEPARATORS, " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")


def find_phrases(documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Per document: n_words, places of the phrases (number, first and last word) and their labels."""
    holds = [F.contains("plain", F.lit(f" {phrase} ")) for phrase, _ in phrases]
    starts = "|".join(f"{phrase} " for phrase, _ in phrases)
    any_phrase = F.greatest(*holds) if len(holds) > 1 else holds[0]
    # Cut before every phrase: each part but the first begins with one.
    parts = F.when(any_phrase, F.split("plain", f"(?<= )(?={starts})"))
    found = F.col("parts").isNotNull()
    return (documents.select("doc_id", row_key().alias("row_key"), plain_text("text").alias("plain"))
            .select("doc_id", "row_key", (spaces(F.col("plain")) - 1).alias("n_words"), parts.alias("parts"),
                    joined_labels(F.array(*[F.when(held, label) for held, (_, label)
                                            in zip(holds, phrases)])).alias("base_labels"))
            .select("doc_id", "n_words",
                    F.when(found, F.size("parts") - 1).otherwise(0).cast("long").alias("n_base"),
                    F.when(found, spaces(F.element_at("parts", 1)) - 1).alias("first_word"),
                    F.when(found, F.col("n_words") - spaces(F.element_at("parts", -1)))
                    .alias("last_word"), "base_labels", "row_key"))


def words_of(plain: str) -> Column:
    return F.split(F.trim(plain), " ")


def rank_tokens(documents: DataFrame, tokens: Sequence[str]) -> list[str]:
    """``tokens`` from the rarest to the most common by number of documents that hold them."""
    held = F.array_intersect(F.lit(list(tokens)), words_of("plain"))
    counts = (documents.select(plain_text("text").alias("plain")).select(F.explode(held).alias("token"))
              .groupBy("token").count().collect())
    frequency = {row["token"]: row["count"] for row in counts}
    return sorted(tokens, key=lambda token: (frequency.get(token, 0), token))


def find_templates(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                   min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(row_key, license, containment): the best block per place and template that meets the threshold.

    Only tokens of templates matter to a block, so a block is reduced to those, rarest first. For a
    template of n tokens of which k are needed, the first shared token must leave k shared tokens
    possible in both lists (position), and the block must have k tokens at all (length). So every match
    holds one of the rarest tokens. The words around each of these are filtered as one long block first;
    only where that could match are all blocks compared whose first rare token stands there.
    """
    tokens = rank_tokens(documents, sorted({token for text, _ in templates for token in text.split()}))
    rows = []
    for text, label in templates:
        ranked = sorted(set(text.split()), key=tokens.index)
        needed = math.ceil(round(min_containment * len(ranked), 9))
        # The rarest tokens: without any of these, fewer than ``needed`` are left.
        rows += [(token, at, ranked, needed, label)
                 for at, token in enumerate(ranked[:len(ranked) - needed + 1])]
    prefixes = documents.sparkSession.createDataFrame(
        rows, "token STRING, at INT, template ARRAY<STRING>, needed INT, license STRING")
    fewest, rarest = min(row[3] for row in rows), sorted({row[0] for row in rows})
    is_rare = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                       lambda at: F.array_contains(F.lit(rarest), F.get("words", at)))
    spans = F.transform("places", lambda place, number: F.struct(
        F.greatest(place - BLOCK_WORDS + 1, F.coalesce(F.get("places", number - 1) + 1, F.lit(0))).alias("low"),
        place.alias("place")))
    around = (documents.select(row_key().alias("row_key"), plain_text("text").alias("plain"))
              .select("row_key", words_of("plain").alias("words"))
              # Most documents hold none of the rarest tokens, so no block of theirs can match.
              .where(F.arrays_overlap("words", F.lit(rarest)))
              .select("row_key", "words", is_rare.alias("places"))
              .select("row_key", "words", F.inline(spans))
              .select("row_key", (F.col("place") - F.col("low")).alias("last_start"),
                      F.slice("words", F.col("low") + 1, F.col("place") - F.col("low") + BLOCK_WORDS).alias("words"))
              .withColumn("block", F.array_intersect(F.lit(tokens), "words"))
              .where(F.size("block") >= fewest))
    shared = F.array_intersect("block", "template")
    held = F.array_max(F.transform(F.sequence(F.lit(0), "last_start"), lambda start: F.size(
        F.array_intersect("template", F.slice("words", start + 1, F.lit(BLOCK_WORDS))))))
    return (around.select("*", F.posexplode("block").alias("at_block", "token"))
            .join(F.broadcast(prefixes), "token")
            .where((F.size("block") - F.col("at_block") >= F.col("needed"))
                   & (F.size("template") - F.col("at") >= F.col("needed")))
            # Other shared tokens lead to the same pair.
            .where((F.size(shared) >= F.col("needed")) & (F.get(shared, F.lit(0)) == F.col("token")))
            .select("row_key", "license", "needed", F.size("template").alias("size"), held.alias("held"))
            .where("held >= needed").select("row_key", "license", (F.col("held") / F.col("size")).alias("containment")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its phrases, and ``labels`` and ``score`` of both methods.

    ``score`` is 1 where a phrase stands, else the best containment of a template, else 0. A null
    text has no words. Every row is judged by its own text, also without an id or with a repeated one.
    """
    matched = (find_templates(documents).groupBy("row_key")
               .agg(F.collect_set("license").alias("licenses"), F.max("containment").alias("best")))
    both = F.concat(F.split("base_labels", ","), F.coalesce("licenses", F.array().cast("array<string>")))
    return (find_phrases(documents).join(matched, "row_key", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                    joined_labels(F.filter(both, lambda label: label != "")).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
                    .alias("score")))


def scan_licenses_at(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(load(spark, folder, "documents"))
