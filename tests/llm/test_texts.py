"""Tokens, classifiers, benchmark matches and the corpus pipeline."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ebbtide.llm import bytepair, decontaminate, quality, toxicity
from ebbtide.sources.tables import read_table


def test_tokens_equal_a_reference_encoder(documents, ranks):
    pick = random.Random(3)
    parts = ["a", "the", "ing", " ", "   ", "\n", "é", "漢字", "🎉", "12", "==", "!", "'s", "don't", "​", "ZZ", "-" * 9]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300)] + [None, "", "a" * 30_000]
    encoded = bytepair.decode(bytepair.encode(documents(*texts), ranks), ranks).collect()
    with open(ranks, "rb") as file:
        reference = tiktoken.Encoding("reference", pat_str=bytepair.SPLIT_PATTERN, mergeable_ranks=bytepair.read_ranks(file.read()), special_tokens={})
    for row in encoded:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_new_words_are_encoded_side_by_side(ranks):
    # Invented words: most need a token taken back, and the memory for pieces fills up many times.
    pick = random.Random(5)
    syllables = ["on", "the", "ha", "en", "eaux", "ß", "é", "漢", "qu", "zz", "ing", "x", "🎉"]
    texts = [" ".join("".join(pick.choices(syllables, k=pick.randint(1, 12))) for _ in range(50)) for _ in range(400)]
    with open(ranks, "rb") as file:
        lines = file.read()
    encoder, alone = bytepair.Encoder(lines), bytepair.Transducer(bytepair.read_ranks(lines))
    encoder.MAX_PIECES, encoder.GROUP, walked = 500, 3000, []
    encoder.transducer.encode = lambda data: walked.append(data) or alone.encode(data)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [i for piece in bytepair.pieces(text) for i in alone.encode(piece.encode())]
    assert all(len(data) > 63 for data in walked)
    assert len(encoder.known) < 2000


def test_decoding_holds_back_split_characters():
    tokens = {0: b"\xe6\xbc", 1: b"\xa2", 2: b"a"}
    assert list(bytepair.decoded([0, 1, 2], tokens, step=1)) == ["", "漢", "a", ""]
    assert "".join(bytepair.decoded([2, 0], tokens)) == "a�"


def _held_out(spark, folder, module, label, threshold):
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = module.fit(docs, labels.filter(~held))
    scored = module.score(docs, model).join(labels.filter(held), "doc_id").select("score", label).collect()
    return np.mean([(r[0] >= threshold) == bool(r[1]) for r in scored])


def test_quality_of_held_out_documents(spark, sf_dir):
    assert _held_out(spark, sf_dir, quality, "quality", 0.7) > 0.95


def test_quality_by_words_alone():
    # Invented words: good and bad texts differ in nothing but the words they use.
    pick = random.Random(1)
    common, good, bad = (["".join(pick.choices(("ka", "lo", "mi", "ren", "tu", "sa", "vo", "del"), k=3)) for _ in range(n)] for n in (60, 150, 150))
    texts = [" ".join(pick.choice((good, bad)[i % 2] if pick.random() < 0.4 else common) for _ in range(80)) for i in range(400)]
    described, labels = np.stack([quality.describe(t) for t in texts]), np.arange(400) % 2 == 0
    scores = quality.Voters(described[:300], labels[:300]).score(described[300:])
    assert np.mean((scores >= 0.5) == labels[300:]) > 0.9


def test_toxicity_of_held_out_documents(spark):
    # The smaller folders label too few toxic documents to learn their words.
    assert _held_out(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), toxicity, "toxic", 0.5) > 0.95


def test_classifiers_without_labels_and_with_odd_texts(spark, documents):
    docs = documents(None, "", " ", "word " * 50_000, "||| ###")
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        for rows in (labels, labels.limit(0)):
            scores = [r.score for r in module.score(docs, module.fit(docs, rows, label)).collect()]
            assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_benchmark_items_are_found_with_few_edits(spark, documents):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion of violet ink."
    edited = item.replace("quick", "quik").replace("seven", "Seven ").replace("violet", "violett")
    far = item.replace("brown fox jumps over", "red hen sat under").replace("seven wizards mix", "two cooks boil")
    filler = "Nothing of this kind is written here, and the day was long. " * 30
    docs = documents(filler + item + filler, edited, far, filler, None, "", item[:40])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, filler[:59])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(docs, benchmark.filter("item_id < 4")).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    exact = found[0, 1]
    folded = " ".join((filler + item + filler).lower().split())
    assert exact.edits == 0 and folded[exact.begin:exact.end] == item.lower()
    assert found[1, 1].edits == 3 or found[1, 1].edits == 2
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark, documents):
    items = ["What is the capital of Australia?", "Who wrote it?", "art", "Art", "c++", "", "a b"]
    docs = documents("He asked: what is  the capital of Australia? Nobody knew.", "What is teh capital of Australia", "So who wrote it? Or who wrte it?",
                     "Start the party", "Art, and art", "Use c++.", "a b a b", "", None, "What is the capital of Austria, and who is it?")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [tuple(r) for r in decontaminate.benchmark_matches(docs, benchmark).collect()]
    assert {(doc, item) for doc, item, *_ in found} == {(0, 0), (1, 0), (2, 1), (4, 2), (4, 3), (5, 4), (6, 6), (9, 0)}
    assert {(begin, end, edits) for doc, item, begin, end, edits in found if (doc, item) == (0, 0)} >= {(10, 43, 0)}
    assert sorted(row[2:] for row in found if row[:2] == (4, 2)) == [(0, 3, 0), (9, 12, 0)]
    assert sorted(row[2:] for row in found if row[:2] == (6, 6)) == [(0, 3, 0), (4, 7, 0)]


def test_pipeline_keeps_the_columns_and_ends_in_tokens(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir)
        assert kept.columns == docs.columns
    result = corpus_pipeline.run(spark, sf_dir)
    assert 0 < result.count() < docs.count()
    assert result.filter(~F.col("round_trip")).count() == 0


def test_fitting_holds_the_described_texts_twice_at_most():
    described = np.random.default_rng(4).random((1500, quality.FIGURES + quality.WORDS), np.float32)
    tracemalloc.start()
    try:
        voters = quality.Voters(described, np.arange(1500) % 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * described.nbytes
    assert np.allclose(voters.vectors, voters.place(described), atol=1e-6)


def test_both_matchers_cut_the_same_pieces():
    characters = [*map(chr, range(256)), *" 'stre\n\t19é" * 12]
    pick = random.Random(2)
    for extra in ("", "漢"):
        for _ in range(2000):
            text = "".join(pick.choices(characters, k=30)) + extra
            assert bytepair.pieces(text) == regex.findall(bytepair.SPLIT_PATTERN, text)


def test_ids_outside_the_vocabulary_are_an_error():
    with pytest.raises(KeyError):
        list(bytepair.decoded([0, 1], {0: b"a", 2: b"b"}))
