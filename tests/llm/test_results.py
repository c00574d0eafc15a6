"""Operators against brute force, exact round trips and texts held out from training."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tablekit.llm import (archives, contamination, fingerprints, languages, licenses, lines, packing,
                          quality, token_counts, toxicity, vocabulary)
from tablekit.llm.texts import code_words, plain_words, row_key


def words(rng, count, letters="abcdefgh", size=4):
    return ["".join(rng.choices(letters, k=size)) for _ in range(count)]


def groups(items, linked):
    """Smallest member reachable from each item."""
    root = {item: item for item in items}

    def find(item):
        while root[item] != item:
            item = root[item]
        return item

    for a, b in combinations(items, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {item: find(item) for item in items}


def test_shared_lines_equal_brute_force(spark):
    # One line stands in every document and spreads over many partitions.
    rng = random.Random(1)
    pool = [" ".join(words(rng, 3)) for _ in range(60)] + ["short", "", "ÉTÉ en mars"]
    docs = [(i, "\n".join([rng.choice(("", "\t")) + rng.choice((str.upper, str))(rng.choice(pool))
                           for _ in range(rng.randrange(12))] + ["a very common line "])) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)

    def key(line):
        return line.strip(" \t").encode().lower()

    first = {}
    for doc_id, text in docs:
        for line in text.split("\n"):
            first.setdefault(key(line), doc_id)
    want = {doc_id: "\n".join(line for line in text.split("\n")
                              if len(key(line).decode()) < 10 or first[key(line)] == doc_id)
            for doc_id, text in docs}
    got = lines.drop_shared_lines(frame).select("document.doc_id", "lines.kept_text").collect()
    assert {row["doc_id"]: row["kept_text"] for row in got} == want


@pytest.mark.parametrize("cell_rows", [20_000, 8])
def test_fingerprint_links_equal_brute_force(spark, cell_rows):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for value in list(bits):
        for _ in range(12):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))})
            bits.add(value)
    bits = sorted(bits)
    rows = [(value - 2 ** 64 if value >> 63 else value, doc) for doc, value in enumerate(bits)]
    distinct = spark.createDataFrame(rows, "bits long, doc long")
    found = [tuple(r) for r in fingerprints.close_pairs(distinct, 4, cell_rows).collect()]
    links = {frozenset(pair) for pair in found}
    want = groups(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert groups(range(len(bits)), lambda a, b: frozenset((a, b)) in links) == want


def test_segment_counts_never_exceed_the_bit_distance():
    values = np.random.default_rng(3).integers(0, 2 ** 63, (2, 5000)).astype(np.uint64)
    bound = np.bitwise_count(fingerprints.segment_counts(values[0]) ^ fingerprints.segment_counts(values[1]))
    assert (bound <= np.bitwise_count(values[0] ^ values[1])).all()


def test_passages_with_replaced_words(spark):
    rng = random.Random(4)
    item = words(rng, 40)
    index = contamination.Benchmark([(9, [word.encode() for word in item]), (8, [b"tiny", b"item"])])
    for first, second in combinations(range(13), 2):
        passage = item[10:23]
        passage[first] = passage[second] = "replaced"
        text = words(rng, 30) + passage + words(rng, 30)
        found = list(index.passages(code_words([word.encode() for word in text], index.codes)))
        assert [hit[0] for hit in found] == [9]
    few = item[10:20]
    clean = words(rng, 30) + few + words(rng, 30)
    docs = spark.createDataFrame([(1, " ".join(clean)), (2, "a Tiny, item!"), (3, " ".join(item))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "tiny item")], "item_id long, text string")
    for pass_words in (500_000, 1):
        got = contamination.find_passages(docs, benchmark, pass_words).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in got) == [(2, 8, 1, 2), (3, 9, 0, 39)]


def test_short_items_with_replaced_words():
    rng = random.Random(13)
    items = {size: words(rng, size, size=6) for size in range(1, 13)}
    index = contamination.Benchmark([(size, [word.encode() for word in item]) for size, item in items.items()])
    for size, item in items.items():
        allowed = size // 5
        for count in range(allowed + 2):
            for places in combinations(range(size), count):
                changed = ["replaced" if place in places else word for place, word in enumerate(item)]
                for around in (0, 5):
                    text = words(rng, around) + changed + words(rng, around)
                    found = list(index.passages(code_words([word.encode() for word in text], index.codes)))
                    want = [(size, around, around + size - 1, (size - count) / size)] if count <= allowed else []
                    assert found == want


def test_packed_sequences_are_full_and_hold_every_token_once():
    rng = random.Random(5)
    lengths = [(rng.choice((1, 5, 60, 300, 700, 5000)) + rng.randrange(50), doc, 0) for doc in range(400)]
    sequences, rest = packing.pack(lengths)
    sequences += packing.split_rest(rest)
    covered = {}
    for size, pieces in sequences:
        assert sum(piece[0] for piece in pieces) == size and size & (size - 1) == 0 and size <= 2048
        for length, doc, start in pieces:
            covered.setdefault(doc, []).append((start, start + length))
    for length, doc, _ in lengths:
        spans = sorted(covered[doc])
        assert spans[0][0] == 0 and spans[-1][1] == length
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    steps = packing.step_groups(sequences)
    assert all(len({size for (size, _), step in zip(sequences, steps) if step == s}) == 1 for s in set(steps))


def test_ids_of_words_equal_ids_of_the_text(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    whole, by_word = Tokenizer.from_file(path), packing.WordIds(path)
    # Made-up texts of letters, marks, signs and white space in any order. The first three differ in
    # whether a letter and its mark are one character.
    texts = ["T\u0308 t\u0308", "H\u0331 J\u030c W\u030a", "A\u030a I\u0307", "DON'T don't 'S", "ΟΔΟΣ Σ", "  ",
             "T\u0344", "Mehr T\u0344 a", "a <|endoftext|> b", "a<|endoftext|>B", "<|EndOfText|>", "<|startoftext|>"]
    rng = random.Random(11)
    signs = "aBİßΣñ漢한0９'sST.,-<|>\u0301\u0308\u0331\u00a0\u2028\u200b\x1c\x85\x00😀 \n\t\r\x0b\x0c  "
    texts += ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        assert by_word.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_token_counts_equal_greedy_matching():
    rng = random.Random(6)
    tokens = [bytes([b]) for b in range(256)] + list({
        bytes(rng.choices(b"abc", k=rng.randrange(2, 7))) for _ in range(60)})
    counter = token_counts.TokenCounter(vocabulary.Trie(tokens))
    texts = [bytes(rng.choices(b"abcd", k=rng.randrange(1, 30))) for _ in range(500)]

    def greedy(word):
        count = 0
        while word:
            word = word[max(len(t) for t in tokens if word.startswith(t)):]
            count += 1
        return count

    assert counter.count(texts).tolist() == [greedy(word) for word in texts]


def test_word_probability_sums_all_segmentations(tokenizer_dir):
    path = os.path.join(tokenizer_dir, vocabulary.VOCABULARY_FILE)
    tokens = vocabulary.read_vocabulary(path)
    numbers = {token: number for number, token in enumerate(tokens)}
    counts = np.random.default_rng(7).integers(0, 50, (len(tokens), 2))
    model = languages.LanguageModel(["a", "b"], counts, path)

    def total(word):
        if not word:
            return np.ones(2)
        return sum(model.chances[numbers[word[:n]]] * total(word[n:])
                   for n in range(1, len(word) + 1) if word[:n] in numbers)

    sample = [b" words", b" o", b" \xc3\xbcber", b"q"]
    assert np.allclose(model.word_scores(sample), np.log([total(word) for word in sample]))

    def long_total(word, lang):
        so_far = [Decimal(1)]
        for end in range(1, len(word) + 1):
            so_far.append(sum((so_far[start] * Decimal(float(model.chances[numbers[word[start:end]], lang]))
                               for start in range(max(0, end - 40), end) if word[start:end] in numbers), Decimal(0)))
        return float(so_far[-1].ln())

    # Words far too long for the product of their probabilities to fit a double, beside short ones.
    sample = [b" o", " 東京都は日本の首都である".encode() * 40, b"x" * 700, b" words" * 9, b" words"]
    assert np.allclose(model.word_scores(sample), [[long_total(word, lang) for lang in (0, 1)] for word in sample])


def test_held_out_languages_and_toxic_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = corpus_pipeline.load(spark, folder, "documents")
    known = {r.doc_id: r.lang for r in documents.collect()}
    tests = languages.identify_languages_at(spark, folder).where("held_out").collect()
    assert np.mean([known[r.doc_id] == r.lang_pred for r in tests]) > 0.98
    # Made-up insults, each in few texts, among made-up words.
    rng = random.Random(8)
    insults = ["scoundrel", "nitwit", "buffoon"]
    rows = [(i, " ".join(words(rng, 60) + [rng.choice(insults)] * (i % 5 == 0))) for i in range(1500)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 1500)], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    tests = scored.where("held_out").collect()
    assert len(tests) > 200 and np.mean([r.predicted == (r.doc_id % 5 == 0) for r in tests]) > 0.98


def test_toxic_texts_with_many_different_insults(spark):
    # Made-up insults, one in each toxic text, among made-up words.
    rng = random.Random(12)
    insults = words(rng, 80, "ijklmnopqr", 9)
    rows = [(i, " ".join(words(rng, 20) + [rng.choice(insults)] * (i % 5 == 0))) for i in range(20_000)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(20_000)], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    tests = scored.where("held_out").collect()
    assert np.mean([r.predicted for r in tests if r.doc_id % 5 == 0]) > 0.98
    assert np.mean([r.predicted for r in tests if r.doc_id % 5]) < 0.02


def test_repeated_windows():
    cases = {b"a b c a b c": 6, b"a b c d a b c": 6, b"a a a a": 4, b"a b c": 0, b"x a b c y a b c z": 6}
    assert {text: quality.repeated_window_words(text.split()) for text in cases} == cases


def test_forest_finds_rows_far_from_the_others():
    rows = np.random.default_rng(9).normal(size=(2000, 3))
    forest = quality.grow_forest(rows)
    far = forest.anomaly(np.array([[9.0, 9, 9], [-8, 0, 8]]))
    assert far.min() > np.quantile(forest.anomaly(rows), 0.99)


def test_templates_equal_brute_force(spark):
    rng = random.Random(10)
    common = [word for text, _ in licenses.TEMPLATES for word in text.split()]
    texts = []
    for _ in range(120):
        notice = rng.choice(licenses.TEMPLATES)[0].split()
        for _ in range(rng.randrange(3)):
            notice[rng.randrange(len(notice))] = "changed"
        # Other words, such as line numbers, may stand between those of a notice.
        notice = [part for word in notice for part in [word, *words(rng, rng.randrange(rng.choice([1, 3, 12])))]]
        texts.append(rng.choices(common, k=rng.randrange(80)) + notice + words(rng, rng.randrange(90)))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    want = {(doc, label) for doc, text in enumerate(texts) for start in range(len(text))
            for template, label in licenses.TEMPLATES
            if len(set(template.split()) & set(text[start:start + licenses.BLOCK_WORDS]))
            >= licenses.MIN_CONTAINMENT * len(set(template.split())) - 1e-9}
    found = licenses.find_templates(frame).join(frame.select("doc_id", row_key().alias("row_key")), "row_key")
    assert {(r.doc_id, r.license) for r in found.collect()} == want and len(want) > 50


def test_rows_without_an_id_keep_their_own_license_labels(spark):
    notice = "Licensed under the GNU General Public License, version 3"
    rows = licenses.scan_licenses(spark.createDataFrame(
        [(None, notice), (None, "plain words"), (4, notice), (4, "other words")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels) for r in rows) == [(0, ""), (0, "gpl-3"), (4, ""), (4, "gpl-3")]


def test_phrase_places(spark):
    text = "Under the MIT-License; cc by nc CC BY-NC under the mit licenses"
    row = licenses.find_phrases(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[:-1] == (1, 14, 3, 0, 7, "cc-by-nc,mit")
    assert len(plain_words(text.encode())) == 14


def test_archive_round_trip_and_pushed_filters(spark, scratch):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame(
        [(1, "http://a/\r\nWARC-Type: x", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"),
         (5, "http://e", None), (6, "http://f", big)], "page_id long, url string, html string")
    archives.archive_pages(pages, f"{scratch}/new")
    got = {r.page_id: tuple(r)[1:] for r in archives.archived_pages(spark, f"{scratch}/new").collect()}
    full, small = big.encode(), b"small"
    sha = lambda data: hashlib.sha1(data).hexdigest()
    assert got == {1: (len(full), sha(full), "revisit", 6), 2: (len(full), sha(full), "revisit", 6),
                   3: (5, sha(small), "response", None), 4: (5, sha(small), "response", None),
                   5: (0, sha(b""), "response", None), 6: (len(full), sha(full), "response", None)}
    read = spark.read.format("warc").load(f"{scratch}/new")
    assert bytes(read.where("record_id = '<urn:page:6>'").first()["payload"]) == full
    assert read.where("record_type IN ('revisit', 'request')").count() == 2
    with pytest.raises(Exception, match="new folder"):
        archives.archive_pages(pages, f"{scratch}/new")


def test_archive_of_odd_pages_keeps_the_content_of_each_row(spark, scratch):
    big, other = "x" * 2000, "y" * 2000
    rows = [(-5, big), (1, big), (1, other), (2, other), (None, other), (None, None), (-7, "z" * 2000), (3, big), (3, big)]
    pages = spark.createDataFrame([(page_id, "http://a", html, "clash") for page_id, html in rows],
                                  "page_id long, url string, html string, digest string")
    archives.archive_pages(pages, f"{scratch}/odd")
    got = [(r.page_id, r.payload_digest, r.refers_to) for r in archives.archived_pages(spark, f"{scratch}/odd").collect()]
    sha = lambda text: hashlib.sha1(text.encode()).hexdigest()
    want = [(-5, sha(big), 3), (1, sha(big), 3), (1, sha(other), 2), (2, sha(other), None), (None, sha(other), 2),
            (None, sha(""), None), (-7, sha("z" * 2000), None), (3, sha(big), None), (3, sha(big), None)]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_packed_pieces_hold_every_id_once(spark, tokenizer_dir, monkeypatch):
    # Small pools, so that pieces are carried over from one to the next.
    monkeypatch.setattr(packing, "POOL_TOKENS", 3000)
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    rng = random.Random(8)
    docs = {i: " ".join(words(rng, rng.choice((0, 3, 80, 900)))) for i in range(60)}
    ids = {i: [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID]
           for i, text in docs.items()}
    batch = pa.RecordBatch.from_arrays([pa.array(docs.keys()), pa.array(docs.values())], ["doc_id", "text"])
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 2})())
    pieces = [row for out in packing.pack_partition(iter([batch]), path) for row in out.to_pylist()]
    placed, sequences = {i: [] for i in docs}, {}
    for piece in pieces:
        own = ids[piece["doc_id"]]
        part = own[piece["start"]:piece["start"] + piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes()) and piece["doc_tokens"] == len(own)
        placed[piece["doc_id"]] += range(piece["start"], piece["start"] + piece["length"])
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert {i: sorted(places) for i, places in placed.items()} == {i: list(range(len(own))) for i, own in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
    assert len(sequences) > 10


def test_plain_archive_from_elsewhere(spark, scratch):
    # A made-up uncompressed archive with a record type that is not a page.
    records = [("warcinfo", b"software: test"), ("resource", b"hello")]
    with open(os.path.join(scratch, "x.warc"), "wb") as out:
        for kind, block in records:
            out.write(b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
                      % (kind.encode(), len(block), block))
    archives.register(spark)
    found = spark.read.format("warc").load(scratch).where("record_type = 'resource'").collect()
    assert [(bytes(r.payload), r.payload_length) for r in found] == [(b"hello", 5)]


def test_pipeline_keeps_document_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.load(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema.simpleString() == before.schema.simpleString()
    assert corpus_pipeline.run(spark, folder).select("sequence_id").distinct().count() > 0
