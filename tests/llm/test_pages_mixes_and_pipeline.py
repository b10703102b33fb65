"""Page text, source mixes and the whole pipeline on small rows; all texts are made up for the tests."""

import random
import time

import pytest

pytest.importorskip("cohortkit.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")

from cohortkit.llm import page_text, source_mix


@pytest.mark.parametrize("page, text", [
    ('<article><section id="social-policy"><p>Kept</p></section><h2 id="related-work">Also</h2><p class="ad-hoc">Too</p><p class="x ad">No</p></article>', "Kept\nAlso\nToo"),
    ("<p title=Bob's>One</p><p>it's</p>", "One\nit's"),
    ("<p a = 'x>y' b=\"z>\">In</p>", "In"),
    ("a<!-- never closed <p>x</p> end", "a"),
    ("<div><article><p>A story that is longer than what stands beside it</p></article><div>Other stories</div></div>", "A story that is longer than what stands beside it"),
    ("<article>Teaser</article><div>The text of this page is not in an article element</div>", "Teaser\nThe text of this page is not in an article element"),
    ("<b>never <i>closed", "never closed"), ("", "")])
def test_main_text(page, text):
    assert page_text.main_text(page, set()) == text


@pytest.mark.parametrize("page", ["<a " * 200_000, "<a " * 200_000 + ">", "<a>" * 50_000 + "</b>" * 50_000, "<a title='x " * 100_000, "<!-- " * 100_000 + ">"])
def test_broken_pages_are_read_in_proportion_to_their_length(page):
    began = time.process_time()
    page_text.main_text(page, set())
    assert time.process_time() - began < 2


def mixed(spark, sizes):
    rows = [(k, source, size) for k, (source, size) in enumerate((s, n) for s, all_sizes in sizes.items() for n in all_sizes)]
    return source_mix.mix(spark.createDataFrame(rows, "key long, source string, size long")).toPandas()


@pytest.mark.parametrize("sizes", [{"a": [100] * 10, "b": [100] * 36}, {"a": [100]}, {"a": [7], "b": [5000]}, {"a": [0, 0], "b": [0]}, {"a": [0], "b": [10] * 40, None: [3]},
                                   {"a": [100] * 24, "b": [100] * 40, "c": [100] * 8}, {"a": list(range(1, 400)), "b": [50] * 300, "c": [900] * 40, "d": [10] * 900}])
def test_words_taken_come_near_their_targets(spark, sizes):
    found = mixed(spark, sizes)
    assert len(found) == sum(map(len, sizes.values())) and found.copies.between(0, 3).all()
    total, weights, targets = sum(map(sum, sizes.values())), {}, {}
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s))):
        weights[source] = (5, 2, 1)[k % 3]
    left, open_sources = float(total), dict(weights)
    while open_sources:  # full sources leave, and the others share what is left
        level = left / sum(open_sources.values())
        full = {s for s, w in open_sources.items() if w * level >= 3 * sum(sizes[s])} or set()
        for s in full or set(open_sources):
            targets[s] = 3.0 * sum(sizes[s]) if full else level * open_sources[s]
        left -= sum(targets[s] for s in full)
        open_sources = {s: w for s, w in open_sources.items() if full and s not in full}
    for source, goal in targets.items():
        own = found[found.source.isna()] if source is None else found[found.source == source]
        assert own.target.iloc[0] == pytest.approx(goal)
        assert abs((own["size"] * own.copies).sum() - goal) <= max(sizes[source]) + 0.01 * goal


def test_a_column_named_copy_stays(spark):
    docs = spark.createDataFrame([(k, "one two three", "s", "mine") for k in range(6)], "doc_id long, text string, source string, Copy string")
    found = source_mix.mixed_documents(docs)
    assert found.columns == ["doc_id", "text", "source", "Copy", "copy_"] and found.count() == 6


def test_pipeline_keeps_one_of_near_copies_and_drops_test_passages(spark, tmp_path):
    rng = random.Random(6)
    names = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 3))) for _ in range(900)]
    sentence = lambda n: " ".join(rng.choice(names) for _ in range(n)) + "."
    text = lambda: "\n".join(sentence(20) for _ in range(10))
    near, item, docs = text().split("\n"), sentence(30), []
    for k in range(6):
        lines = list(near)
        if k:
            lines[k] = lines[k].replace(lines[k].split()[9], f"changed{k}", 1)
        docs.append((k, "\n".join(lines), "web"))
    docs += [(10, text() + "\n" + item, "web"), (11, "BUY ### NOW", "web"), (12, None, "web"), (13, "", None)]
    docs += [(100 + k, text(), f"s{k % 3}") for k in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(100 + k, 1, 0) for k in range(40)] + [(11, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "source"]
    assert len(kept[-1] & set(range(6))) == 1
    assert not kept[-1] & {10, 11, 12, 13} and len(kept[-1] & set(range(100, 160))) >= 57
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} <= kept[-1]
