"""Corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

pytest.importorskip("cohortkit.llm")

from cohortkit.llm import (benchmark_overlap, language_model, line_dedup, line_quality, page_text, similarity_join, source_mix,
                           token_counts, toxicity, warc)
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, kept string"
SPACED, LETTERED = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text, pattern=SPACED):
    return pattern.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [" ".join(name() for _ in range(60)) for _ in range(6)]
    out = [(i, base[i % 6] + f"\nline {i % 4} of all texts\n" + " ".join(name() for _ in range(i % 9)), f"s{i % 3}", "x") for i in range(40)]
    return out + [(50, None, None, None), (51, "", "s1", "x"), (52, " \n\t", "s1", "x"), (53, "One", "s2", "x"), (53, "One", "s2", "x"),
                  (54, base[0] * 40, "s0", "x"), (None, base[1], "s0", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def order(found):
    return sorted(found, key=repr)


def test_benchmark_passages(spark, docs, rows):
    items = [("a", " ".join(words(rows[0][1])[5:30])), ("b", "one"), ("c", None), (None, "nothing like it")]
    found = benchmark_overlap.document_overlap(docs, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"])
    want = []
    for i, text, *_ in rows:
        w, hit, names = words(text, LETTERED), set(), set()
        for name, item in items:
            v = words(item, LETTERED)
            n = min(10, len(v))
            runs = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            at = [k for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in runs]
            hit.update(k + j for k in at for j in range(n))
            names |= {name} if at else set()
        want.append((i, len(w), len(hit), sorted(names)))
    assert order((r.kept.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == order(want)


def test_repeated_lines(docs, rows):
    key = lambda line: "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    last, held = 1 << 60, {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(last if i is None else i)
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(held[key(x)]) == (last if i is None else i)]
        want.append((i, None if text is None else "\n".join(stay), len(lines) - len(stay)))
    found = line_dedup.drop_repeated_lines(docs, ["doc_id"]).collect()
    assert order((r.kept.doc_id, r.text, r.n_dropped) for r in found) == order(want)


def test_similar_documents(docs, rows):
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := words(t)) else set() for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = similarity_join.similar_documents(docs, words=4, percent=85).collect()
    assert order(map(tuple, found)) == order((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


def test_similar_documents_go_by_row_not_by_id(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(None, text("a"), "1", "x"), (None, text("b"), "2", "x"), (7, text("c"), "3", "x"), (7, text("d"), "4", "x"),
            (3, text("d"), "5", "x"), (None, text("c"), "6", "x"), (9, text("e"), "7", "x"), (9, text("e"), "8", "x"),
            (None, None, "9", "x"), (None, "", "10", "x")]
    found = similarity_join.one_of_each_class(spark.createDataFrame(rows, DOCS))
    assert found.columns == ["doc_id", "text", "source", "kept"]
    stay = {r.source for r in found.collect()}
    assert stay - {"7", "8"} == {"1", "2", "3", "5", "9", "10"} and len(stay & {"7", "8"}) == 1


def test_mix_meets_targets(docs):
    sized = docs.select(F.col("doc_id").alias("key"), "source", source_mix.word_count(F.col("text")).alias("size"))
    found = source_mix.mix(sized).toPandas()
    assert (found.copies <= 3).all() and (found.target <= 3 * found.source_size + 1e-6).all()
    one = found.drop_duplicates("source")
    assert one.target.sum() == pytest.approx(one.source_size.sum())


def test_quality_counts_and_labels(spark, docs):
    good, bad = "calm words in a plain row here\n" * 3, "BUY!! ### NOW!! $$$\n" * 3
    texts = [(i, (good if i % 2 else bad) + str(i), "s", "x") for i in range(60)]
    field = line_quality.fit_line_field(spark.createDataFrame(texts, DOCS), spark.createDataFrame(
        [(i, i % 2) for i in range(60)], "doc_id long, quality int"))
    found = line_quality.judge(spark.createDataFrame(texts, DOCS), field, ["doc_id"]).collect()
    assert all((r.content_words > r.n_words / 2) == bool(r.kept.doc_id % 2) for r in found)
    assert line_quality.judge(docs, None, ["doc_id"]).where("kept.doc_id IN (50, 51, 52) AND n_words = 0 AND base_failed").count() == 3


def test_likelihood_base_and_model(docs, rows):
    found = language_model.score_documents(docs, F.lit(True), ["doc_id"]).collect()
    counts = Counter(w for _, t, *_ in rows for w in [*words(t), None])
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    assert sorted(r.n_tokens for r in found) == sorted(len(words(t)) + 1 for _, t, *_ in rows)


def test_every_training_document_is_learnt_from_once(spark, scratch):
    texts = [(i, f"word{i} " * (i + 1), "s", "x") for i in range(30)] + [(i, "copy", "s", "x") for i in range(30, 60)]
    docs, log = spark.createDataFrame(texts, DOCS), f"{scratch}/tokens-learnt-from"
    vocabulary = language_model.vocabulary_of(language_model.word_counts(docs, "text"))

    class Logged:
        tokens = vocabulary.tokens

        def look_up(self, hashes, tail):
            with open(log, "a") as file:
                file.write(f"{len(hashes)}\n")
            return vocabulary.look_up(hashes, tail)

    class Shared:
        value = Logged()

    language_model.train(docs, Shared(), ["doc_id"], "text")
    with open(log) as file:
        assert sum(map(int, file)) == sum(len(words(t)) + 1 for _, t, *_ in texts)


def test_toxic_words_with_gaps():
    rng = random.Random(2)
    clean = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(4, 9))) for _ in range(300)]
    import pyarrow as pa
    machine = toxicity.fit_machine({"blorgon": 9, "wretchid": 9}, clean)  # invented insults
    margins = machine.margins(pa.array(["blorgon", "you b.l.o.r.g.o.n", "b l o r g o n", "wret*chid!", clean[3], "", None]))
    assert margins[0] == pytest.approx(margins[1]) == pytest.approx(margins[2])
    assert margins[:4].min() > machine.margins(pa.array(clean)).max() and margins[:4].min() > margins[4:].max()


def test_short_insults_have_sequences():
    import pyarrow as pa
    rng = random.Random(3)
    clean = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    machine = toxicity.fit_machine({"zug": 9, "wipk": 9}, clean)  # invented insults
    margins = machine.margins(pa.array(["you zug", "z.u.g", "wpk", *clean]))
    assert margins[:3].min() > margins[3:].max()


def test_toxicity_does_not_depend_on_the_share_of_the_sample(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(4, 8)))
    toxic = [i % 10 == 0 for i in range(3000)]
    # invented insult; some clean documents quote it, so that its margin alone doesn't decide
    texts = [(i, " ".join(name() for _ in range(8)) + " blorgwix" * (bad or i % 40 == 1), "s", "x") for i, bad in enumerate(toxic)]
    docs, labels = spark.createDataFrame(texts, DOCS), spark.createDataFrame([(i, int(b)) for i, b in enumerate(toxic)], "doc_id long, toxic int")
    import pyarrow as pa
    whole, part = (toxicity.fit_toxicity(docs, labels, sample=n) for n in (3000, 300))
    score = [m.scores(m.margins(pa.array(["a blorgwix"])))[0] for m in (whole, part)]
    assert score[0] == pytest.approx(0.8, abs=0.05) and score[1] == pytest.approx(score[0], abs=0.1)


def test_archive_round_trip_with_markers_in_payloads(spark, scratch):
    inner = warc.record_of("inner <p>", 99, "http://x", None)
    pages = [(i, f"http://h/{i}", ["", None, "é☃" * i, f"x {warc.MARKER} y" * (i % 7), inner + warc.END + inner][i % 5]) for i in range(60)]
    folder = f"{scratch}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(r.id): r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        first = min(k for k, _, other in pages if (other or "") == (html or ""))
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].digest) == (len(payload), warc.digest_of(payload))
        assert found[i].type == ("response" if first == i else "revisit") and found[i].refers_to == ("" if first == i else str(first))


def test_page_text_without_template(spark):
    page = "<body><div><i>Site</i> map</div><article><h1>T &amp; U</h1><p>Text {} <b>goes</b>\n on<br>x</article><div class=comments>no</div>"
    pages = [(i, "http://h/x", page.format(i)) for i in range(12)] + [(20, None, None), (21, "http://h/y", "plain < text")]
    found = {r.kept.i: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "i int, url string, html string"), ["i"]).collect()}
    assert found[3] == "T & U\nText 3 goes on x" and found[20] == "" and found[21] == "plain < text"


def test_template_is_a_share_of_the_pages_of_a_host(spark):
    page = "<body><div>Our menu</div><p>Text {} is <b>not</b> long</p>{}</body>"
    pages = [(i, "http://large/x", page.format(i, "<p>Said twelve times</p>" * (i < 12))) for i in range(100)]
    pages += [(i, "http://small/x", page.format(i, "")) for i in range(100, 104)]
    found = {r.kept.i: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "i int, url string, html string"), ["i"]).collect()}
    assert found[3] == "Text 3 is not long\nSaid twelve times" and found[50] == "Text 50 is not long" and found[101] == "Text 101 is not long"


def test_layout_classes_around_an_article():
    page = '<div class="content-sidebar-wrap"><article><p>Story</p><p class="ad">Buy</p></article><div class="sidebar">Links</div></div>'
    assert page_text.main_text(page, set()) == "Story"


def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models
    pieces = {"▁": -1.0, "a": -1.0, "aa": -2.0, "aaa": -3.0, "b": -2.0, "ab": -3.0, "ba": -3.0, "▁a": -2.0}
    model, counter, rng = Tokenizer(models.Unigram([("<unk>", -3.0), *pieces.items()], 0, False)), token_counts.Counter(pieces), random.Random(1)
    for _ in range(500):
        word = "".join(rng.choice("aabz") for _ in range(rng.randint(1, 10)))
        assert counter.pieces(word) == len(model.encode("▁" + word).ids)


def test_uncovered_characters_count_as_bytes():
    from tokenizers import Tokenizer, models
    pieces = {f"<0x{b:02X}>": -9.0 for b in range(256)} | {"▁": -1.0, "a": -1.0, "ab": -3.0, "▁a": -2.0}
    model, rng = Tokenizer(models.Unigram([("<unk>", -3.0), *pieces.items()], 0, True)), random.Random(1)
    counter = token_counts.Counter(pieces)
    assert counter.pieces("语") == 4
    for _ in range(300):
        word = "".join(rng.choice("aabzé语😀") for _ in range(rng.randint(1, 10)))
        assert counter.pieces(word) == len(model.encode("▁" + word).ids)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert similarity_join.similar_documents(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, ["doc_id"]).count() == 0
    assert source_mix.mixed_documents(none).count() == 0
    assert language_model.score_documents(none, F.lit(True), ["doc_id"]).count() == 0
