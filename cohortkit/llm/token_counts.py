"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

Text is read as a unigram tokenizer reads it: every word that white space separates starts with ``▁``, and the pieces
that cover it are those with the greatest sum of scores. An Aho-Corasick automaton lists the pieces that end at each
character; dynamic programming keeps only the best score and its number of pieces for each end. Of equal sums the one
whose last piece is longer wins. A character that no piece covers alone may be an unknown piece, scored
``UNKNOWN_PENALTY`` below the worst piece; neighbouring unknown characters count as one. If the vocabulary has a piece for
each byte, an unknown character counts as its UTF-8 bytes instead.

Pieces never reach over white space, so a word is counted once in each task and looked up when it comes again.
Null, empty and blank texts have no tokens.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.llm.text import NOT_SPACE, annotate, buffer_of, words_of

UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
BYTES = {f"<0x{b:02X}>" for b in range(256)}


def vocabulary_of(path: str) -> dict[str, float]:
    """Ordinary and byte pieces of a SentencePiece file.

    Merge ranks, which aren't scores, become log-probabilities by Zipf's law. Byte pieces have the score 0, which isn't used.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): 0.0 for i in range(model.get_piece_size()) if model.is_byte(i)}
    return pieces | {model.id_to_piece(i): -math.log(2 + rank) for rank, i in enumerate(ordinary)}


class Counter:
    def __init__(self, pieces: dict[str, float]):
        self.has_bytes = BYTES <= pieces.keys()
        if self.has_bytes:
            pieces = {piece: score for piece, score in pieces.items() if piece not in BYTES}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.remembered: dict[int, int] = {}

    def pieces(self, word: str) -> int:
        """Number of pieces of ``▁`` and ``word``."""
        text = "▁" + word
        score, count, open_end = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1), [False] * (len(text) + 1)
        done = 0

        def unknowns(to: int) -> None:
            for end in range(done + 1, to + 1):
                if text[end - 1] not in self.single and score[end - 1] + self.unknown > score[end]:
                    score[end] = score[end - 1] + self.unknown
                    count[end] = count[end - 1] + (len(text[end - 1].encode()) if self.has_bytes else not open_end[end - 1])
                    open_end[end] = True

        for last, (size, own) in self.automaton.iter(text):
            end = last + 1
            if end > done + 1:
                unknowns(end - 1)
                done = end - 1
            total = score[end - size] + own
            if total > score[end]:
                score[end], count[end] = total, count[end - size] + 1
        unknowns(len(text))
        return count[-1]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, bounds = buffer_of(texts)
        words = words_of(data, bounds, NOT_SPACE, lower=False)
        keys, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        raw, known, counts = data.tobytes(), self.remembered, np.zeros(len(keys), np.int64)
        for i, key in enumerate(keys.tolist()):
            n = known.get(key)
            if n is None:
                at = first[i]
                n = known[key] = self.pieces(raw[words.start[at]:words.end[at]].decode())
            counts[i] = n
        return [pa.array(words.counts()), pa.array(np.bincount(words.row, counts[which], len(texts)).astype(np.int64))]


def count_tokens(docs: DataFrame, pieces: dict[str, float], keep: list[str], text: str = "text") -> DataFrame:
    """``kept`` (the columns ``keep``), ``n_words`` and ``n_tokens`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return annotate(docs, text, keep, lambda: Counter(shared.value), "n_words bigint, n_tokens bigint")
