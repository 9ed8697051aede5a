"""The corpus queries: each applies one operator to a table of a data folder and returns a
digest of its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjord.llm import (compression_quality, decontamination, filter_audit, html_text, language, packing, quality_rules,
                       repeats, secrets, shingle_join, sphere_clustering, token_files, toxicity)
from fjord.llm.frames import new_folder
from fjord.sources.tables import load


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place and checksum."""
    path = new_folder(spark, "token_files")
    token_files.write_token_files(load(spark, data_dir, "documents"), path, word_tokenizer(), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    packed = packing.pack_documents(load(spark, data_dir, "documents"), word_tokenizer(), 2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def _of_kind(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a hash of their spans, and
    the spans of all rules."""
    found = secrets.scan_secrets(load(spark, data_dir, "documents"))
    spans = F.col("secret_spans")
    base = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(_of_kind(spans, [k])).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id", *counts,
        F.sha2(_listed(_of_kind(spans, base)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(True))
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and the verdict of the quality rules for every document. Documents
    labelled as good are the trusted ones."""
    trusted = load(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.score_quality(load(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    found = decontamination.find_benchmark_text(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("shared", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(True))
    model = compression_quality.fit_quality(docs, labels.where(~held_out))
    return compression_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.coalesce(_fold(F.col("doc_id"), 4) == 2, F.lit(True))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_documents(load(spark, data_dir, "documents"),
                                          shingle_join.Similarity(words=4, part=85))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, and what it costs in good and toxic
    documents, in all 120 orders."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    losses = {f"{name}_lost": labels.where(f"{label} = 1").select(F.col("doc_id").alias("id"))
              for name, label in (("good", "quality"), ("toxic", "toxic"))}
    return filter_audit.audit_filters(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part")),
                                      filter_audit.failing_documents(docs), losses)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of 13 words that an earlier one has too."""
    return repeats.remove_repeats(load(spark, data_dir, "documents"), length=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of 64 components in 16 clusters after three rounds, with each cluster's inertia."""
    vectors = sphere_clustering.grid_vectors(load(spark, data_dir, "embeddings"), width=64, scale=64)
    members, centroids = sphere_clustering.cluster_vectors(
        vectors, sphere_clustering.first_centroids(vectors, 16), rounds=3)
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    centroid = [",".join(map(str, c)) for c in centroids.tolist()] or [""]
    by_cluster = F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(c).alias("centroid"))
                           for i, c in enumerate(centroid)])
    own = F.get(by_cluster, F.col("cluster"))
    return members.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                          F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                          F.sha2(own["centroid"], 256).alias("centroid_sha256"))
