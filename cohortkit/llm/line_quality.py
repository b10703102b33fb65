"""Quality rules for documents: counting rules, and a line labeller that tells content from boilerplate.

The lines of a document are labelled together by a linear-chain conditional random field: each line has a score for
being content from its own features, neighbouring lines have a score for their pair of labels, and Viterbi decoding
finds the best labelling of the whole document. A document is kept when the counting rules pass and content lines hold
at least ``MIN_CONTENT`` of its words.

The field is fitted on the lines of at most ``SAMPLE`` documents with a quality label (those with the smallest hash of
their id), where each line takes the label of its document. Documents are joined in pairs for the fit, so the field also
sees where content ends and boilerplate begins. Everything else reads every whole text.
Null and empty texts have no words and fail the counting rules. Documents without a label, ids that several rows share
and labels without a document do no harm; if no label can be used, the counting rules decide alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text import NOT_SPACE, annotate, buffer_of, lines_of, seen_before, span_hashes, windows, within, words_of

SAMPLE = 4000
MIN_CONTENT = 0.5
MIN_WORDS = 10
MAX_REPEATED = 0.2
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "content_words bigint")

_SYMBOL, _UPPER, _DIGIT, _MARK, _LEAD = (np.array([f(b) for b in range(256)], np.int32) for f in (
    lambda b: b in b"#*$%&|<>", lambda b: 65 <= b <= 90, lambda b: 48 <= b <= 57,
    lambda b: b < 128 and 32 < b and not chr(b).isalnum(), lambda b: b & 0xC0 != 0x80))


def _counts(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(table[data], out=total[1:])
    return total


class Text:
    """Words, lines and line features of a slice of texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = buffer_of(texts)
        self.words = words_of(self.data, self.bounds, NOT_SPACE, lower=False)
        self.lines = lines_of(self.data, self.bounds)
        self.first_word = np.searchsorted(self.words.start, np.append(self.lines.start, len(self.data)))
        self.line_words = np.diff(self.first_word)
        self.symbols, self.leads = _counts(_SYMBOL, self.data), _counts(_LEAD, self.data)

    def features(self) -> np.ndarray:
        """One row for each line: shares of symbols, capitals, digits, marks and repeated words, length, and a constant."""
        start, end, n = self.lines.start, self.lines.end, np.maximum(self.line_words, 1)
        chars = np.maximum(self.leads[end] - self.leads[start], 1)
        share = lambda total: (total[end] - total[start]) / chars
        again = np.zeros(len(self.words.hash) + 1, np.int64)
        again[2:] = np.cumsum(self.words.hash[1:] == self.words.hash[:-1]) if len(self.words.hash) else 0
        repeated = np.maximum(again[self.first_word[1:]] - again[np.minimum(self.first_word[:-1] + 1, self.first_word[1:])], 0)
        return np.column_stack([
            np.minimum(5 * share(self.symbols), 1), share(_counts(_UPPER, self.data)), share(_counts(_DIGIT, self.data)),
            np.minimum(5 * share(_counts(_MARK, self.data)), 1), repeated / n, np.minimum(np.log1p(self.line_words) / 5, 1),
            self.line_words < 3, np.ones(len(start))]).astype(np.float64)


def _columns(first: np.ndarray):
    """For k = 0, 1, ...: the texts with more than k lines, and their k-th lines; long texts come first."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    for k in range(int(size.max(initial=0))):
        order = order[: np.searchsorted(-size[order], -k)]
        yield order, first[order] + k


@dataclass
class LineField:
    """``weights`` turns line features into a score for content (against boilerplate); ``pair`` scores label pairs."""

    weights: np.ndarray
    pair: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi: whether each line is content in the best labelling of its text; ties go to content."""
        own = np.column_stack([np.zeros(len(features)), features @ self.weights])
        best, back, steps = np.zeros((len(first) - 1, 2)), np.zeros((len(features), 2), np.int8), list(_columns(first))
        for k, (texts, at) in enumerate(steps):
            if k:
                paths = best[texts, :, None] + self.pair
                back[at] = paths[:, 1] >= paths[:, 0]
                best[texts] = paths.max(axis=1)
            best[texts] += own[at]
        label = (best[:, 1] >= best[:, 0]).astype(np.int8)
        content = np.zeros(len(features), bool)
        for k in range(len(steps) - 1, -1, -1):
            texts, at = steps[k]
            content[at] = label[texts]
            label[texts] = back[at, label[texts]] if k else 0
        return content

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 300, rate: float = 0.1,
            penalty: float = 1e-4) -> LineField:
        """Maximum likelihood by gradient ascent (Adam); the expected counts come from the forward-backward recursion.

        With two labels each message is one number, the odds of content. Lines are ordered by their place in the text,
        long texts first, so the lines before those of a column are the first rows of the column before it.
        """
        field, n = cls(np.zeros(features.shape[1]), np.zeros((2, 2))), len(features)
        columns = [at for _, at in _columns(first)]
        order = np.concatenate([np.zeros(0, np.int64), *columns])
        features, label = features[order], label[order]
        size = np.array([len(at) for at in columns], np.int64)
        start = np.cumsum(size) - size
        steps_on = [(slice(a, a + m), slice(b, b + m)) for a, b, m in zip(start[:-1], start[1:], size[1:])]
        after = np.arange(size[:1].sum(), n)
        before = after - np.repeat(size[:-1], size[1:])
        observed = np.bincount(2 * label[before] + label[after], minlength=4)
        mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
        for step in range(1, steps + 1):
            own, ((t00, t01), (t10, t11)) = np.exp(features @ field.weights), np.exp(field.pair).tolist()
            ahead, behind = own.copy(), np.ones(n)
            for last, this in steps_on:
                odds = ahead[last]
                ahead[this] *= (t01 + t11 * odds) / (t00 + t10 * odds)
            for last, this in reversed(steps_on):
                odds = own[this] * behind[this]
                behind[last] = (t10 + t11 * odds) / (t00 + t01 * odds)
            odds = ahead * behind
            come, go = ahead[before], own[after] * behind[after]
            pairs = np.array([np.full(len(after), t00), t01 * go, t10 * come, t11 * come * go])
            slope = np.append(features.T @ (label - odds / (1 + odds)), observed - (pairs / pairs.sum(axis=0)).sum(axis=1)) / n
            slope -= penalty * np.append(field.weights, field.pair.ravel())
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            move = rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
            field.weights += move[:-4]
            field.pair += move[-4:].reshape(2, 2)
        return field


def fit_line_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                   text: str = "text") -> LineField | None:
    """Fit on at most ``sample`` labelled documents; None if there is none."""
    chosen = (labels.where(f"quality IS NOT NULL AND {id_column} IS NOT NULL").groupBy(F.col(id_column).alias("id"))
              .agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(sample))
    quality = {r.id: r.quality for r in chosen.collect()}
    if not quality:
        return None
    rows = docs.where(F.col(id_column).isin(list(quality)))
    width = len(Text(pa.array([""])).features()[0])

    def features(texts: pa.Array) -> list[pa.Array]:
        text = Text(texts)
        return [pa.ListArray.from_arrays(pa.array(text.lines.first * width, pa.int32()), pa.array(text.features().ravel()))]

    found = annotate(rows, text, [id_column], lambda: features, "features array<double>")
    found = sorted(found.select(F.col(f"kept.{id_column}").alias("id"), "features").collect(), key=lambda r: (crc32(str(r.id).encode()), r.features))
    if not found:
        return None
    sizes = np.array([len(r.features) // width for r in found])
    label = np.repeat([int(quality[r.id] > 0) for r in found], sizes)
    return LineField.fit(np.concatenate([r.features for r in found]).reshape(-1, width),
                         np.concatenate([[0], np.cumsum(sizes)[1::2], [len(label)] * (len(sizes) % 2)]).astype(np.int64), label)


def measure(texts: pa.Array, field: LineField | None) -> list[pa.Array]:
    """The columns named in ``STATISTICS`` for each text."""
    text = Text(texts)
    words, lines, n = text.words, text.lines, len(texts)
    by_text = lambda at, weights=None: np.bincount(at, weights, n).astype(np.int64)
    word_chars = by_text(words.row, text.leads[words.end] - text.leads[words.start])
    filled = np.flatnonzero(text.line_words)
    keys = within(lines.row[filled], span_hashes(text.data, lines.start[filled], lines.end[filled], lower=False))
    same = by_text(lines.row[filled[seen_before(keys)]])
    at, hashes = windows(words, 5)
    _, which, times = np.unique(within(words.row[at], hashes), return_inverse=True, return_counts=True)
    twice = at[times[which] > 1]
    change = np.bincount(twice, minlength=len(words.hash) + 5) - np.bincount(twice + 5, minlength=len(words.hash) + 5)[: len(words.hash) + 5]
    repeated = by_text(words.row, np.cumsum(change)[: len(words.hash)] > 0)
    content = field.decode(text.features(), lines.first) if field else np.ones(len(lines.start), bool)
    return [pa.array(x) for x in (words.counts().astype(np.int64), word_chars,
                                  text.symbols[text.bounds[1:]] - text.symbols[text.bounds[:-1]], same, repeated,
                                  by_text(lines.row, text.line_words * content))]


def judge(docs: DataFrame, field: LineField | None, keep: list[str], text: str = "text",
          min_content: float = MIN_CONTENT) -> DataFrame:
    """``kept`` (the columns ``keep``), the columns of ``STATISTICS``, ``base_failed`` and ``is_kept``."""
    found = annotate(docs, text, keep, lambda: lambda texts: measure(texts, field), STATISTICS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "is_kept", ~F.col("base_failed") & (F.col("content_words") >= min_content * F.col("n_words")))


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return judge(docs, fit_line_field(docs, labels), docs.columns, **options).where("is_kept").select("kept.*")
