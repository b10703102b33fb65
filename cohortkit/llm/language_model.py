"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored in steps: a group of ``GROUP`` word classes, a class in the group, a word in the class. The
``HEAD`` most frequent words are a class each, all other words fall into ``TAIL`` classes by their last two bytes. The
network gives the next word's class from all words before it; within its class a word has its discounted share of the
class's tokens in the training documents, and what is discounted is the probability of a word that they don't have. So
the vocabulary is not limited, and probabilities add up to 1.

The network (one gated layer, numpy) is trained by truncated backpropagation: windows of ``WINDOW`` words, between which
the state is carried on but no gradient. Every training document is learnt from once, in one of ``ROUNDS`` rounds. The
documents of a round are dealt to tasks of about ``SHARE`` tokens, whose parameters are averaged. Scoring carries the
state over the windows of a document from its first word to its end, which is a token as well.

Counts of the ``FREQUENT`` most frequent words are sent to every task; those of all others are joined.
Null, empty and blank texts are an end token alone. Rows that share an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import NOT_SPACE, annotate, buffer_of, mix, slices, words_of

HEAD, TAIL, GROUP = 192, 64, 16
STATE, WINDOW = 32, 32
ROUNDS, SHARE = 4, 1 << 20
#: Tokens after which training starts a new state, and bytes of text that are learnt from side by side.
PIECE, LESSON = 512, 1 << 20
FREQUENT = 1 << 17
INDEX_BITS = 18
DISCOUNT = 0.5
#: The end of a document among the word hashes.
END = np.uint64(0)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and tail class of all tokens, each text followed by its end token, and the texts' first tokens."""
    data, bounds = buffer_of(texts)
    words = words_of(data, bounds, NOT_SPACE)
    first = words.first + np.arange(len(bounds))
    at = np.arange(len(words.hash)) + words.row
    hashes, tail = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    hashes[at] = words.hash
    ending = data[words.end - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(words.end - 2, words.start)]
    tail[at] = (mix(ending) % np.uint64(TAIL)).astype(np.int64)
    return hashes, tail, first


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word``, its ``tail`` class and its number ``n`` in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros((0, 3), np.int64)
        for batch in batches:
            parts = [words]
            for part in slices(batch, "text"):
                hashes, tail, _ = tokens_of(part.column("text"))
                word, at, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append(np.column_stack([word.view(np.int64), tail[at], n]))
            words = np.concatenate(parts)
            words = words[np.argsort(words[:, 0], kind="stable")]
            first = np.flatnonzero(np.diff(words[:, 0], prepend=~words[:1, 0]))
            words = np.column_stack([words[first, :2], np.add.reduceat(words[:, 2], first)]) if len(first) else words
        for at in range(0, len(words), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in words[at:at + (1 << 16)].T.copy()], ["word", "tail", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word bigint, tail bigint, n bigint")
    return counted.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in hash order with their counts and places by frequency; totals of tail classes and of all tokens."""

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    tail_tokens: np.ndarray
    tail_words: np.ndarray
    tokens: int
    distinct: int

    @cached_property
    def begin(self) -> np.ndarray:
        """The first word for each value of a hash's first bits; from there it is a few steps to the word itself."""
        return np.searchsorted(self.words, np.arange(1 << INDEX_BITS, dtype=np.uint64) << np.uint64(64 - INDEX_BITS))

    def look_up(self, hashes: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the frequent words) and class of each token."""
        if not len(self.words):
            return np.full(len(hashes), -1), HEAD + tail
        at = np.minimum(self.begin[hashes >> np.uint64(64 - INDEX_BITS)], len(self.words) - 1)
        known = self.words[at] == hashes
        behind = np.flatnonzero(self.words[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] < len(self.words)]
            word = self.words[at[behind]]
            known[behind[word == hashes[behind]]] = True
            behind = behind[word < hashes[behind]]
        at[at == len(self.words)] -= 1
        return np.where(known, self.counts[at], -1), np.where(known & (self.places[at] < HEAD), self.places[at], HEAD + tail)


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "tail", "n").toArrow()
    word, tail, n = (np.asarray(top.column(c)) for c in ("word", "tail", "n"))
    tokens, words = np.zeros(TAIL), np.zeros(TAIL)
    total, distinct = 0, 0
    for r in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r.tail], words[r.tail], total, distinct = r.n, r.words, total + r.n, distinct + r.words
    rank = np.lexsort((word, -n))
    place = np.empty(len(word), np.int64)
    place[rank] = np.arange(len(word))
    np.subtract.at(tokens, tail[place < HEAD], n[place < HEAD])
    np.subtract.at(words, tail[place < HEAD], 1)
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], n[order], place[order], tokens, words, total, distinct)


class Network:
    """``state += gate * (new - state)``, where the last class and the state decide gate and new; then the next class."""

    def __init__(self, parameters: list[np.ndarray] | None = None):
        random, n = np.random.default_rng(7), HEAD + TAIL
        self.parameters = parameters or [random.normal(0, 0.1, shape).astype(np.float32) for shape in
                                         ((n + 1, 2 * STATE), (STATE, 2 * STATE), (STATE + 1, n // GROUP),
                                          (n // GROUP, STATE + 1, GROUP))]
        self.moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parameters]
        self.steps = 0

    def windows(self, classes: np.ndarray, first: np.ndarray, learn: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens and the log-probability of their classes, window by window; all texts advance together."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[order], size[order]
        state, shorter = np.zeros((len(order), STATE), np.float32), -size
        half = np.repeat(np.float32([0.5, 1]), STATE)  # the logistic function is a tanh of half the input
        for low in range(0, int(size.max(initial=0)), WINDOW):
            embed, recur = (p * half for p in self.parameters[:2])
            trace = []
            for k in range(low, min(low + WINDOW, int(size[0]))):
                n = int(np.searchsorted(shorter, -k))
                last = classes[begin[:n] + k - 1] if k else np.full(n, HEAD + TAIL)
                old = state[:n]
                both = old @ recur
                both += embed.take(last, axis=0)
                np.tanh(both, out=both)
                gate, new = both[:, :STATE], both[:, STATE:]
                gate += 1
                gate *= 0.5
                state = new - old
                state *= gate
                state += old
                trace.append((begin[:n] + k, last, old, gate, new, state) if learn else (begin[:n] + k, state))
            tokens, states = np.concatenate([t[0] for t in trace]), np.concatenate([t[-1] for t in trace])
            states = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
            logs, slopes, to_state = self._next_classes(states, classes[tokens], learn)
            yield tokens, logs
            if learn:
                self._learn(trace, slopes, to_state)

    def _next_classes(self, states: np.ndarray, chosen: np.ndarray, learn: bool):
        """Log-probability of the chosen class after each state; to learn, also the slopes of its negative mean."""
        groups, members = self.parameters[2:]
        slopes, to_state = [np.zeros_like(groups), np.zeros_like(members)], np.zeros_like(states) if learn else None

        def choose(states: np.ndarray, weights: np.ndarray, choice: np.ndarray):
            scores = states @ weights
            if np.abs(weights).sum(axis=0).max() > 80:  # states lie between -1 and 1: smaller weights can't overflow
                scores -= scores.max(axis=1, keepdims=True)
            at = np.arange(len(scores)) * scores.shape[1] + choice
            own = scores.ravel()[at]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], np.float32)
            if not learn:
                return own - np.log(total), None, None
            scores /= total[:, None]
            scores.ravel()[at] -= 1
            scores /= len(chosen)
            return own - np.log(total), states.T @ scores, scores @ weights.T

        group, member = np.divmod(chosen, GROUP)
        logs, slope, back = choose(states, groups, group)
        if learn:
            slopes[0], to_state = slope, back
        order = np.argsort(group.astype(np.int8), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(members) + 1))
        for g, weights in enumerate(members):
            at = order[cuts[g]:cuts[g + 1]]
            if len(at):
                log, slope, back = choose(states[at], weights, member[at])
                logs[at] += log
                if learn:
                    slopes[1][g] = slope
                    to_state[at] += back
        return logs, slopes, to_state

    def _learn(self, trace: list, slopes: list[np.ndarray], to_state: np.ndarray) -> None:
        """Backpropagation through the steps of one window, and an Adam step."""
        embed, recur = self.parameters[:2]
        grads = [np.zeros_like(embed), np.zeros_like(recur), *slopes]
        stop, later, inputs = len(to_state), np.zeros((0, STATE), np.float32), []
        for _, last, old, gate, new, _ in reversed(trace):
            own = to_state[stop - len(last):stop, :STATE].copy()
            own[: len(later)] += later
            stop -= len(last)
            both, let, kept = np.empty((len(last), 2 * STATE), np.float32), own * gate, 1 - gate
            np.multiply(new - old, let, out=both[:, :STATE])
            both[:, :STATE] *= kept
            np.multiply(1 - new * new, let, out=both[:, STATE:])
            inputs.append((last, both))
            grads[1] += old.T @ both
            later = both @ recur.T
            kept *= own
            later += kept
        last, both = map(np.concatenate, zip(*inputs))
        order = np.argsort(last.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.diff(last[order], prepend=-1))
        grads[0][last[order[starts]]] = np.add.reduceat(both[order], starts, axis=0)
        self.steps += 1
        rate = 0.01 / (1 + self.steps / 500)
        for p, g, (mean, square) in zip(self.parameters, grads, self.moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)


def pieces(first: np.ndarray) -> np.ndarray:
    """The first tokens of all texts and, within long ones, of every ``PIECE`` tokens."""
    return np.union1d(np.concatenate([np.arange(a, b, PIECE) for a, b in zip(first[:-1], first[1:])] or [first]), first)


def train(docs: DataFrame, vocabulary, keep: list[str], text: str) -> Network:
    """Average, round by round, the parameters that tasks reach on their documents.

    The columns ``keep`` help to deal out the documents, so that copies of a text are spread over rounds and tasks.
    """
    network = Network()
    trainers = max(1, round(vocabulary.value.tokens / ROUNDS / SHARE))
    dealt = docs.select(F.col(text).alias("text"), F.xxhash64(*[F.col(f"`{c}`") for c in keep], F.col(text)).alias("deal"))
    for number in range(ROUNDS):
        begin = network.parameters

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Network([p.copy() for p in begin]), 0
            for batch in batches:
                for part in slices(batch, "text", LESSON):
                    hashes, tail, first = tokens_of(part.column("text"))
                    for tokens, _ in own.windows(vocabulary.value.look_up(hashes, tail)[1], pieces(first), learn=True):
                        seen += len(tokens)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([np.concatenate([p.ravel() for p in own.parameters])])],
                                                 ["n", "parameters"])

        chosen = dealt.where(F.pmod("deal", F.lit(ROUNDS)) == number).repartition(trainers, "deal")
        reached = chosen.select("text").mapInArrow(run, "n bigint, parameters array<float>").select("n", F.posexplode("parameters"))
        mean = reached.groupBy("pos").agg((F.sum(F.col("n") * F.col("col").cast("double")) / F.sum("n")).alias("mean")).toArrow()
        if len(mean):
            flat = np.empty(len(mean), np.float32)
            flat[np.asarray(mean.column("pos"))] = np.asarray(mean.column("mean"))
            cuts = np.cumsum([p.size for p in begin])[:-1]
            network = Network([part.reshape(p.shape) for part, p in zip(np.split(flat, cuts), begin)])
    return network


def score_documents(docs: DataFrame, learn: Column, keep: list[str], text: str = "text") -> DataFrame:
    """``kept`` (the columns ``keep``) and, of each text, ``n_tokens``, ``n_known`` (tokens that the training documents
    have), ``train_tokens``, ``base_score`` (words by smoothed frequency) and ``score`` (the model), both log10.
    ``learn`` is the condition for training documents."""
    training = docs.where(learn)
    counts = saved(word_counts(training, text), "word-counts")
    words = vocabulary_of(counts)
    vocabulary = docs.sparkSession.sparkContext.broadcast(words)
    network = docs.sparkSession.sparkContext.broadcast(train(training, vocabulary, keep, text).parameters)
    base = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    class_total = np.log10(np.maximum(words.tail_tokens, 1) + 1)
    unseen = np.log10(DISCOUNT * words.tail_words + 1)

    def measure():
        model = Network(network.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            hashes, tail, first = tokens_of(texts)
            n, classes = vocabulary.value.look_up(hashes, tail)
            logs = np.zeros(len(hashes))
            for tokens, log in model.windows(classes, first):
                logs[tokens] = log
            row, known = np.repeat(np.arange(len(texts)), np.diff(first)), n > 0
            within = np.where(classes < HEAD, 0, np.where(known, np.log10(np.maximum(n, 1) - DISCOUNT), 0) - class_total[tail])
            score = np.bincount(row, logs / np.log(10) + within, len(texts))
            flat = np.bincount(row, np.where(known, np.log10(np.maximum(n, 0) + 0.5), 0) - base, len(texts))
            at = np.flatnonzero(~known)
            rare = pa.StructArray.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(tail[at].astype(np.int8))], ["word", "tail"])
            return [pa.array(np.diff(first)), pa.array(np.bincount(row[known], minlength=len(texts))), pa.array(flat), pa.array(score),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(row[at], np.arange(len(texts) + 1)), pa.int32()), rare)]

        return run

    found = annotate(docs, text, keep, measure, "n_tokens bigint, n_known bigint, base_score double, score double, "
                     "rare array<struct<word: bigint, tail: tinyint>>", max_bytes=8 << 20)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = found.select("row", F.inline("rare")).withColumnRenamed("tail", "own").join(counts.select("word", "n"), "word", "left")
    new = F.element_at(F.lit([float(x) for x in unseen]), F.col("own").cast("int") + 1)
    rest = rare.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base_more"),
        F.sum(F.when(F.col("n").isNull(), new).otherwise(F.log10(F.col("n") - DISCOUNT))).alias("score_more"))
    add = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return found.drop("rare").join(rest, "row", "left").select(
        "kept", "n_tokens", add("n_known", "more"), F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        add("base_score", "base_more"), add("score", "score_more"))
