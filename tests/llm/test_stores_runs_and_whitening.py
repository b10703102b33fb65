"""Token stores, periodic runs and whitened embeddings against brute force. All rows are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("cohortkit.llm")

from cohortkit.llm import periodic_runs, token_store, whitening
from cohortkit.sources.results import new_run_folder
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, ids string, start int"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("ids", [[], [0], [255] * 5, [256], list(range(0, 3 << 16, 7)) + [1 << 31, 3]])
def test_planes_round_trip(ids):
    blocks = token_store.to_planes(np.array(ids, np.uint32))
    assert token_store.from_planes(blocks).tolist() == ids
    assert len(blocks) == -(-len(ids) // token_store.BLOCK)


def test_token_store_equals_the_tokenizer(spark, model, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK", 500)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["It's", "été", "ＡＢ", "x́y", "can't've", "12.5", "日本語", "a\xa0b", "<|endoftext|>", "ΟΔΟΣ", "́"])
                      for _ in range(rng.randint(0, 90))) for _ in range(60)]
    rows = [(i * 7 % 61, t, "x", 1) for i, t in enumerate(texts)]
    rows += [(None, "no id", "x", 1), (3, None, None, None), (3, "", "x", 1), (99, " \t\r\n\x0b\x0c", "x", 1), (98, "long " * 5000, "x", 1)]
    folder = new_run_folder(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame(rows, DOCS), folder, model, end=2)
    found = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(model)
    want = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((-1 if r.doc_id is None else r.doc_id, i) for r, i in zip(found, ids)) == want
    assert [r.doc_id for r in found] == sorted((i for i, *_ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    part = token_store.read_tokens(spark, folder, 700, 900).collect()
    assert sorted(r.start for r in part) == [r.start for r, i in zip(found, ids) if r.start <= 900 and r.start + len(i) > 700]


def test_frequent_words_stay_known(model, monkeypatch):
    """Words of every text are encoded once, however many other words come and go."""
    monkeypatch.setattr(token_store, "MOST_WORDS", 40)
    encoder, tokenizer, learnt = token_store.WordEncoder(model), Tokenizer.from_str(model), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learnt.extend(words), learn(words)))
    for k in range(30):
        texts = [" it's  été\n" + " ".join(f"rare{k}x{i}" for i in range(10)), "", "it's été it's"]
        ids, lengths = encoder.encode(pa.array(texts).cast(pa.binary()), 2)
        want = [tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))
        assert len(encoder.numbers) <= 40 + 13
    assert learnt.count("it's") == learnt.count("été") == 1


def test_empty_token_store(spark, model):
    folder = new_run_folder(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame([], DOCS), folder, model, end=2)
    assert token_store.read_tokens(spark, folder).collect() == []


def brute_runs(words, least_length, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least_length, least_repeats * period):
                found.setdefault((start, i + period), period)
            i += i == start or i + period < len(words)
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least_length, least_repeats", [(6, 4), (4, 2), (9, 3)])
def test_periodic_runs(spark, least_length, least_repeats):
    rng = random.Random(least_length)
    rows = [(1, None, None, None), (2, "", "x", 1), (3, "a " * 5000, "x", 1), (3, "a " * 5000, "x", 1), (None, "A a " * 9, "x", 1),
            (4, "é\xa0é " * 7 + "\n" + "b\tc\r\n" * 6, "x", 1)]
    for k in range(150):
        letters, words = "abcdefgh"[:rng.choice([1, 2, 3, 8])], []
        for _ in range(rng.randint(1, 5)):
            words += [rng.choice(letters) for _ in range(rng.randint(0, 12))]
            words += ([rng.choice(letters) for _ in range(rng.randint(1, 9))] * 9)[:rng.randint(1, 60)]
        rows.append((k + 10, " ".join(words), "x", 1))
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, DOCS), ["doc_id", "text"], "text", least_length, least_repeats).collect()
    assert len(found) == len(rows)
    for r in found:
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in r.kept.text or "").split(" ") if w]
        want = brute_runs(words, least_length, least_repeats)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_ordered_positions_split_into_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PART", 4)
    numbers = random.Random(1).sample(range(1000), 300)
    positions, held = periodic_runs.Positions(numbers[0]), [numbers[0]]
    for x in numbers[1:]:
        assert positions.add(x) == (max((y for y in held if y < x), default=None), min((y for y in held if y > x), default=None))
        held.append(x)
    assert list(positions) == sorted(numbers)


EMBEDDINGS = "vec_id long, embedding array<float>, kept string, x int"


def whitened(spark, rows, count=3):
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, EMBEDDINGS), ["vec_id"], "embedding")
    fit = whitening.fit_whitening(vectors, count)
    return fit, [] if fit is None else whitening.whiten(vectors, fit).collect()


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 5)) * [9, 4, 2, 1, 0.5] + 3
    rows = [(k, [float(c) for c in p], "x", 1) for k, p in enumerate(points)]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0], []]
    fit, found = whitened(spark, rows + [(900 + k, v, None, None) for k, v in enumerate(odd)])
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    want = away @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = sorted(found, key=lambda r: r.kept.vec_id)
    assert [r.kept.vec_id for r in found] == list(range(200))
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(want), atol=1e-9)
    assert np.allclose(fit.variances, values[:-4:-1], rtol=1e-12) and fit.identity_error < 1e-9
    assert [r.deviation for r in found] == [sum((200 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]


def test_whitening_without_variance(spark):
    assert whitened(spark, [])[0] is None
    assert whitened(spark, [(1, [1.0, 2.0], "x", 1)] * 3)[0] is None
    fit, found = whitened(spark, [(k, [float(k), 2.0, float(k)], "x", 1) for k in range(4)])
    assert len(fit.variances) == 1 and all(len(r.whitened) == 1 for r in found)


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 1, 1, 1], [7, 3, 3, 2, 0, 0, 0, 0], [4, 0, 0, 0, 0, 0, 0, 0], [1] * 8, [9, 1, .1, .01, 1e-3, 1e-4, 1e-5, 1e-6]])
def test_bidiagonalisation_finds_repeated_and_missing_directions(values):
    rng = np.random.default_rng(4)
    left, right = (np.linalg.qr(rng.normal(size=(n, 8)))[0] for n in (50, 8))
    x = left * values @ right.T
    vectors, found = whitening.bidiagonalise(lambda q: (x.T @ (x @ q), float((x @ q) @ (x @ q))), 8, 3)
    real = found > 1e-9 * found[0]
    assert np.allclose(np.append(found[real], [0] * (3 - real.sum())), values[:3])
    assert np.allclose(np.linalg.norm(x @ vectors[:, real], axis=0), found[real])
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]))
