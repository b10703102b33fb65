"""Kernel margins and line labels against direct computations; all texts and insults are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

pytest.importorskip("cohortkit.llm")

from cohortkit.llm import line_quality, toxicity


def kernel_vector(word):
    """Damped counts of the four-letter sequences within reach, edges included, scaled to length 1."""
    letters, found = [31, *[ord(c) - 97 for c in word], 31], Counter()
    for first in range(len(letters)):
        for rest in combinations(range(first + 1, min(first + toxicity.REACH, len(letters))), 3):
            found[tuple(letters[k] for k in (first, *rest))] += toxicity.DECAY ** (rest[-1] - first - 3)
    length = sum(v * v for v in found.values()) ** 0.5
    return {k: v / length for k, v in found.items()}


def test_margins_of_repetitive_words_equal_the_kernel():
    machine = toxicity.fit_machine({"blarghead": 5, "snoodle": 4, "haha": 1}, ["table", "window", "gentle", "header", "noodles"])
    code = lambda sequence: sum(letter * toxicity.LETTERS ** (3 - k) for k, letter in enumerate(sequence))
    rng = random.Random(2)
    for word in ["blarghead", "haha", "haha" * 100, "hahaha", "snoodlesnoodle", "aaaaaaaa", *("".join(rng.choice("ablrghed") for _ in range(9)) for _ in range(60))]:
        exact = sum(v * machine.table[code(k)] for k, v in kernel_vector(word).items()) + machine.bias
        margin = machine.margins(pa.array([word]))[0]
        assert margin == pytest.approx(exact) if exact > machine.bias else margin <= machine.bias + 1e-9


def test_a_repeated_harmless_word_is_no_insult():
    machine = toxicity.fit_machine({"blarghead": 5, "snoodle": 4, "hahagrunk": 3}, ["table", "window", "gentle", "haha", "noodles"])
    found = machine.margins(pa.array(["haha" * 50, "blarghead", "bl-arg-head"]))
    assert found[0] < 0 < found[1] and found[2] > found[0]


def line_field(spark, good, bad):
    docs = spark.createDataFrame([(i, (good if i % 2 else bad)(i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    return line_quality.fit_line_field(docs, labels)


def test_boilerplate_after_a_good_text_is_labelled_apart(spark):
    rng = random.Random(4)
    line = lambda: " ".join(rng.choice(["calm", "rivers", "carry", "small", "boats", "under", "old", "bridges"]) for _ in range(12))
    good = lambda i: "\n".join(line() for _ in range(4 + i % 5))
    bad = lambda i: "\n".join(f"BUY{i % 7} ### NOW$$$ | >>> {k}" for k in range(3 + i % 6))
    field = line_field(spark, good, bad)
    text = line_quality.Text(pa.array([good(1) + "\n" + bad(2), bad(3) + "\n" + good(6)]))
    found = field.decode(text.features(), text.lines.first).tolist()
    assert found == [True] * 5 + [False] * 5 + [False] * 6 + [True] * 5


def test_counts_equal_plain_loops():
    rng, texts = random.Random(5), [None, "", " \n\t", "one", "a b c d e " * 3]
    for _ in range(60):
        texts.append("".join(rng.choice(["ab ", "é# ", "x\n", "\n", "| ", "q r s t u ", "　", "y\r\n"]) for _ in range(rng.randint(0, 40))))
    columns = [c.to_pylist() for c in line_quality.measure(pa.array(texts, pa.string()), None)]
    for k, text in enumerate(texts):
        text, pattern = text or "", r"[^\x20\x09-\x0D]+"
        words, lines = re.findall(pattern, text), [x for x in text.split("\n") if re.search(pattern, x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        assert [c[k] for c in columns[:5]] == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
