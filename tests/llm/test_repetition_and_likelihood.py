"""Benchmark search on repetitive texts and in several blocks; probabilities of the document model. All texts are made up."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortkit.llm import benchmark_overlap, language_model


def test_repetitive_text_gives_one_passage_in_little_memory():
    tracemalloc.start()
    items = benchmark_overlap.TestItems.of(["zeros", "mixed"], ["0 " * 1000, "0 " * 12 + "one two"], 10)
    n_words, passages = benchmark_overlap.search(pa.array(["0 " * 50_000, "x " + "0 " * 10 + "one x"]), items)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_words.to_pylist() == [50_000, 13] and peak < 100 << 20
    found = [sorted((p["item_id"], p["first_word"], p["n_words"]) for p in own) for own in passages.to_pylist()]
    assert found == [[("mixed", 0, 50_000), ("zeros", 0, 50_000)], [("mixed", 1, 11), ("zeros", 1, 10)]]


def test_benchmark_in_many_blocks_finds_the_same(spark, monkeypatch):
    texts = [" ".join(f"w{i * k % 97}" for k in range(60)) for i in range(1, 13)]
    docs = spark.createDataFrame([(i, t + " end " + texts[i - 3]) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{i}", t[30:150]) for i, t in enumerate(texts)], "item_id string, text string")
    overlap = lambda: sorted((r.kept.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in
                             benchmark_overlap.document_overlap(docs, items, ["doc_id"]).collect())
    whole = overlap()
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 400)
    monkeypatch.setattr(benchmark_overlap, "BLOCKS", 2)
    assert overlap() == whole and sum(bool(r[3]) for r in whole) == 12


def test_class_probabilities_add_up_to_one():
    model, classes = language_model.Network(), language_model.HEAD + language_model.TAIL
    before = np.random.default_rng(1).integers(0, classes, 40)
    lesson = np.tile(before, 50)
    for _ in model.windows(lesson, np.arange(0, len(lesson) + 1, 40), learn=True):
        pass
    texts = np.concatenate([[*before, c] for c in range(classes)])
    logs = np.zeros(len(texts))
    for tokens, log in model.windows(texts, np.arange(0, len(texts) + 1, 41)):
        logs[tokens] = log
    assert abs(np.exp(logs[40::41]).sum() - 1) < 1e-4


def test_base_score_equals_a_direct_sum(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * k % 41}" for k in range(i * 3))) for i in range(40)] + [(40, None), (41, "never seen"), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(w for i, t in rows if i < 30 for w in [*(t or "").split(), None])
    total, bottom = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted((i, len((t or "").split()) + 1, sum(w in counts for w in [*(t or "").split(), None]),
                   round(sum(math.log10((counts[w] + 0.5) / bottom) for w in [*(t or "").split(), None]), 6)) for i, t in rows)
    for frequent in (language_model.FREQUENT, 5):  # with 5, most words are joined instead of sent to the tasks
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        found = language_model.score_documents(docs, F.col("doc_id") < 30, ["doc_id"]).collect()
        assert sorted((r.kept.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
        assert {r.train_tokens for r in found} == {total}
