"""The operators applied to a folder of corpus tables with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import benchmark_overlap, language_model, line_dedup, line_quality, page_text, periodic_runs, similarity_join, source_mix, storage, token_counts, token_store, toxicity, warc, whitening
from cohortkit.sources.results import new_run_folder


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of ten words or more shared with benchmark items."""
    found = benchmark_overlap.document_overlap(spark.read.parquet(f"{folder}/documents.parquet"),
                                               spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    return found.select("kept.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules and the share of content lines decide which documents stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = line_quality.fit_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = line_quality.judge(docs, field, ["doc_id"])
    return found.select("kept.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        F.col("is_kept").alias("kept"), "content_words")


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, those dropped because an earlier document holds them, and a digest of what stays."""
    found = line_dedup.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    return found.select("kept.doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = storage.saved(docs.select(F.col("doc_id").alias("key"), "source", source_mix.word_count(F.col("text")).alias("size")),
                          "document-sizes")
    return source_mix.mix(sizes).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                                        (F.col("size") * F.col("copies")).alias("taken"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similarity_join.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page, without its site's template."""
    found = page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"])
    return found.select("kept.page_id", "kept.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram vocabulary, by default that of the tokenizer folder in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts.count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), token_counts.vocabulary_of(path), ["doc_id"])
    return found.select("kept.doc_id", "n_words", "n_tokens")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the documents is held out of the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    machine = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), _fold(4) != 2)
    return toxicity.score_toxicity(docs, machine, ["doc_id"]).select("kept.doc_id", "score").select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document; the model learns from four fifths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language_model.score_documents(docs, F.coalesce(_fold(5) != 1, F.lit(True)), ["doc_id"])
    return found.select("kept.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    archive = new_run_folder(spark, "page-archive")
    warc.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    found = warc.read_archive(spark, archive)
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("bigint")
    return found.select(number("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Write the token ids of all documents and list the documents read back; by default with a tokenizer of TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    store = new_run_folder(spark, "token-store")
    token_store.write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), store, model, end)
    return token_store.read_tokens(spark, store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place along the eight leading components, in units of the spread there."""
    vectors = whitening.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), ["vec_id"], "embedding")
    fit = whitening.fit_whitening(vectors, 8)
    if fit is None:
        return vectors.where("false").selectExpr("kept.vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                                 "0D AS explained", "0D AS identity_error")
    shares = F.array(*[F.lit(float(v)) for v in fit.variances / fit.total_variance])
    return whitening.whiten(vectors, fit).select("kept.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def repetition_digest(docs: DataFrame) -> DataFrame:
    """Periodic runs of each text: their number, the longest one, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.periodic_runs(docs, ["doc_id"])
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                        .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.select("kept.doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
                        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
