"""Toxicity of texts by a support vector machine on a subsequence string kernel.

The kernel of two words sums over the sequences of four letters that both have in this order, each damped by the stretch it
covers (``DECAY`` for each character). So an insult is recognised with other characters put between its letters, with
letters missing and with other endings. Look-alike digits are read as letters, and a row of single characters
("i d i o t") as one word. An edge sign before and after each word counts as a letter, so short words have sequences too.

The machine is fitted on the words of at most ``SAMPLE`` labelled documents of each class: the ``WORDS`` words that mark
most toxic documents, against the ``WORDS`` most frequent words of clean ones and those that clean ones have most like insults. Nyström landmarks, a spread-out choice of those words, stand for the kernel's
feature space. As the kernel is a scalar product over sequences, landmarks and weights fold into one table with a weight for
each sequence, and a word is scored by adding up the weights of its sequences, whatever the number of landmarks. A text is as
toxic as its most toxic word; a logistic curve fitted on the sample turns that margin into a score from 0 to 1. There each
class weighs as much as it has labelled documents, so that the scores don't depend on how much of it the sample holds.

Null, empty and wordless texts get the score of the smallest margin. Without labels of both classes all scores are 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text import LOWER, NOT_SPACE, annotate, buffer_of, span_hashes, words_of

SAMPLE = 4000
WORDS = 1000
LANDMARKS = 384
DECAY = 0.5
STEM = 5
REFITS = 3
REACH = 8
LETTERS = 32
LOWEST = -4.0

#: Letters a to z are 0 to 25, bytes of other alphabets share 26 to 30, 31 is a word's edge; other characters are passed over (-1).
EDGE = 31
_LETTER = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 5 if b >= 128 else {48: 14, 49: 8, 51: 4, 52: 0, 53: 18, 64: 0, 36: 18}.get(b, -1)
                    for b in LOWER.tolist()], np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buffer, and start, end and text of each word; neighbouring words of one character are one word."""
    data, bounds = buffer_of(texts)
    words = words_of(data, bounds, NOT_SPACE)
    single = words.end - words.start == 1
    joined = np.zeros(len(single), bool)
    joined[1:] = single[1:] & single[:-1] & (words.row[1:] == words.row[:-1])
    first = np.flatnonzero(~joined)
    return data, words.start[first], words.end[np.append(first[1:], len(joined)) - 1] if len(first) else first, words.row[first]


def _edged(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each word between two edge signs, one word after the other, and the words' offsets."""
    size = end - start + 2
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = _LETTER[data[np.repeat(start - 1 - offsets[:-1], size) + np.arange(offsets[-1])]]
    letters[offsets[:-1]] = letters[offsets[1:] - 1] = EDGE
    return letters, offsets


def _distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of each different word, one word after the other, the words' offsets, and which word each span is."""
    _, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    return *_edged(data, start[first], end[first]), which


def _sequences(letters: np.ndarray, offsets: np.ndarray):
    """Word, code and damping of all sequences of four letters in ``REACH`` characters, by the letters' distances."""
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[letters >= 0]
    letters = letters[letters >= 0]
    for distances in combinations(range(1, REACH), 3):
        n = len(letters) - distances[-1]
        if n > 0:
            code = letters[:n]
            for d in distances:
                code = code * LETTERS + letters[d:d + n]
            at = np.flatnonzero(word[:n] == word[distances[-1]:])
            yield word[at], code[at], DECAY ** (distances[-1] - 3)


def _merged(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, code and summed damping of the different sequences of each word, and the words' lengths in the kernel's space."""
    found = list(_sequences(letters, offsets))
    key = np.concatenate([np.zeros(0, np.int64), *[word * LETTERS ** 4 + code for word, code, _ in found]])
    key, where = np.unique(key, return_inverse=True)
    value = np.bincount(where, np.concatenate([np.zeros(0), *[np.full(len(word), damping) for word, _, damping in found]]))
    word, code = np.divmod(key, LETTERS ** 4)
    return word, code, value, np.sqrt(np.bincount(word, value ** 2, len(offsets) - 1))


def _lengths(letters: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The lengths of some of the words."""
    size = np.diff(offsets)[words]
    own = np.concatenate([[0], np.cumsum(size)])
    return _merged(letters[np.repeat(offsets[words] - own[:-1], size) + np.arange(own[-1])], own)[3]


def _entries(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, code and damping of all sequences, scaled so that each word has length 1: products over codes are the kernel."""
    data, bounds = buffer_of(pa.array(words, pa.large_string()))
    word, code, value, length = _merged(*_edged(data, bounds[:-1], bounds[1:] - 1))
    return word, code, value / length[word]


@dataclass
class ToxicWords:
    """``table``: the weight of each sequence. ``slope`` and ``middle``: the logistic curve over margins."""

    table: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The greatest margin of a word in each text."""
        return self.worst_words(texts)[0]

    def worst_words(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """The greatest margin of a word in each text, and that word."""
        data, start, end, row = _words(texts)
        best, names = np.full(len(texts), LOWEST), [""] * len(texts)
        if len(row):
            letters, offsets, which = _distinct(data, start, end)
            total, square = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for word, code, damping in _sequences(letters, offsets):
                total += np.bincount(word, self.table[code], len(total)) * damping
                square += np.bincount(word, minlength=len(total)) * damping ** 2
            margin = np.where(square > 0, total / np.sqrt(np.maximum(square, 1e-6)) + self.bias, LOWEST)
            exact = total <= 0
            while True:
                own = np.maximum(margin[which], LOWEST)
                last = np.lexsort((own, row))
                last = last[np.append(row[last[1:]] != row[last[:-1]], True)]
                open_words = np.unique(which[last][~exact[which[last]]])
                if not len(open_words):
                    break
                # A word's length is greater if sequences repeat in it; this only lowers its margin, so the worst words suffice.
                margin[open_words] = total[open_words] / _lengths(letters, offsets, open_words) + self.bias
                exact[open_words] = True
            best[row[last]] = own[last]
            for i in last:
                names[row[i]] = LOWER[data[start[i]:end[i]]].tobytes().decode()
        return best, names

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (margins - self.middle)))


def fit_machine(toxic: dict[str, int], clean: list[str], landmarks: int = LANDMARKS, steps: int = 30, penalty: float = 1e-2) -> ToxicWords:
    """Squared-hinge support vector machine in the Nyström space of landmarks taken from both lists.

    Toxic words weigh as much as the number of documents they come with.
    """
    word, code, value = _entries([*toxic, *clean])
    own = np.searchsorted(word, np.arange(len(toxic) + len(clean) + 1))
    label = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weight = np.append(np.array([*toxic.values()]) / sum(toxic.values()), np.full(len(clean), 1 / max(len(clean), 1)))
    chosen, kernel, near, one = [], [], np.zeros(len(label)), np.zeros(LETTERS ** 4)
    for k in range(min(landmarks, len(label))):  # the word that is least like the landmarks so far, of each list in turn
        side = np.flatnonzero(label > 0) if k % 2 == 0 or not clean else np.flatnonzero(label < 0)
        at = side[np.argmin(near[side])]
        mine = slice(own[at], own[at + 1])
        one[code[mine]] = value[mine]
        kernel.append(np.bincount(word, value * one[code], len(label)))
        one[code[mine]] = 0
        chosen.append(at)
        near = np.maximum(near, kernel[-1])
        near[at] = np.inf
    kernel = np.column_stack(kernel)
    values, vectors = np.linalg.eigh(kernel[chosen])
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    space = np.column_stack([kernel @ root, np.ones(len(label))])
    solution = np.zeros(space.shape[1])
    for _ in range(steps):  # Newton steps over the words that violate the margin
        active = label * (space @ solution) < 1
        part = space[active] * weight[active, None]
        ridge = np.diag(np.append(np.full(len(chosen), penalty), 1e-9))
        better = np.linalg.solve(space[active].T @ part + ridge, part.T @ label[active])
        if np.allclose(better, solution, atol=1e-6):
            break
        solution += 0.7 * (better - solution)
    share = np.zeros(len(label))
    np.add.at(share, chosen, root @ solution[:-1])  # a short list gives the same landmark more than once
    table = np.bincount(code, value * share[word], LETTERS ** 4)
    return ToxicWords(table, float(solution[-1]))


def _logistic(margins: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    slope, shift = 1.0, 0.0
    design = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ [slope, shift], -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        move = np.linalg.solve(curve, design.T @ (weight * (toxic - p)) - 1e-2 * np.array([slope, shift]))
        slope, shift = np.array([slope, shift]) + np.clip(move, -2, 2)
    return (float(slope), float(-shift / slope)) if slope > 0.1 else (1.0, 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = SAMPLE,
                 doc_id: str = "doc_id", text: str = "text") -> ToxicWords | None:
    """Fit on the labelled documents for which ``learn``, a condition on ``doc_id``, holds; None without both classes."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(F.lit(True) if learn is None else learn)
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    total = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    label = {r.doc_id: r.toxic for toxic in (True, False)
             for r in known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()}
    if len(set(label.values())) < 2:
        return None
    rows = docs.where(F.col(doc_id).isin(list(label))).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.join(F.broadcast(docs.sparkSession.createDataFrame(list(label.items()), "doc_id bigint, toxic boolean")), "doc_id").cache()

    def listed(texts: pa.Array) -> list[pa.Array]:
        data, start, end, row = _words(texts)
        raw, out = LOWER[data].tobytes(), [set() for _ in range(len(texts))]
        for a, b, r in zip(start.tolist(), end.tolist(), row.tolist()):
            out[r].add(raw[a:b].decode().strip(".,;:!?\"'()"))
        return [pa.array([list(x) for x in out], pa.list_(pa.string()))]

    words = (annotate(rows, "text", ["toxic"], lambda: listed, "words array<string>").select("kept.toxic", F.explode("words").alias("word"))
             .where(F.length("word").between(3, 40)).groupBy("word")
             .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))).cache()
    expected = sum(label.values()) / len(label)

    def surprise(bad: Column, good: Column) -> Column:
        """Log-likelihood gained by giving a word its own share of toxic documents, if that is above the expected share."""
        share = bad / (bad + good)
        gain = bad * F.log(share / expected) + F.when(good > 0, good * F.log((1 - share) / (1 - expected))).otherwise(0.0)
        return F.when(share > expected, gain).otherwise(0.0)

    least = float(np.log(1 + words.count()))
    stem = F.substring("word", 1, STEM)
    stems = words.groupBy(stem.alias("stem")).agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")).where(
        surprise(F.col("all_bad"), F.col("all_good")) > least).where("all_bad > 4 * all_good")
    marks = words.join(stems, stem == F.col("stem"), "left").where("bad > 2 * good").where(
        F.col("stem").isNotNull() | (surprise(F.col("bad"), F.col("good")) > least))
    toxic = {r.word: r.bad for r in marks.orderBy(F.desc("bad"), "word").limit(WORDS).collect()}
    clean = [r.word for r in words.where("good > 0 AND bad <= good").orderBy(F.desc("good"), F.xxhash64("word"), "word").limit(WORDS).collect()]
    words.unpersist()
    if not toxic or not clean:
        rows.unpersist()
        return None
    machine = fit_machine(toxic, clean)
    for _ in range(REFITS):  # clean documents name the words that are still mistaken for insults
        worst = annotate(rows.where("NOT toxic"), "text", [], lambda machine=machine: lambda texts: [
            pa.array(x) for x in machine.worst_words(texts)], "margin double, word string")
        wrong = {r.word for r in worst.groupBy("word").agg(F.max("margin").alias("margin")).orderBy(
            F.desc("margin"), "word").limit(WORDS).collect()} - set(toxic) - {""}
        clean = sorted(wrong.union(clean))
        machine = fit_machine(toxic, clean)
    found = annotate(rows, "text", ["toxic"], lambda: lambda texts: [pa.array(machine.margins(texts))], "margin double").select("kept.toxic", "margin").collect()
    rows.unpersist()
    bad = np.array([r.toxic for r in found], bool)
    drawn = sum(label.values())
    weight = np.where(bad, total[True] / drawn, total[False] / (len(label) - drawn)) * len(label) / sum(total.values())
    machine.slope, machine.middle = _logistic(np.array([r.margin for r in found]), bad.astype(float), weight)
    return machine


def score_toxicity(docs: DataFrame, machine: ToxicWords | None, keep: list[str], text: str = "text") -> DataFrame:
    """``kept`` (the columns ``keep``) and ``score`` of each whole text."""
    def score(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(machine.scores(machine.margins(texts)) if machine else np.zeros(len(texts)))]

    return annotate(docs, text, keep, lambda: score, "score double")
