"""Corpus jobs over a folder of Parquet tables: one function of ``(spark, source_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (centroids, language_id, merkle, mixing, near_duplicates, packing, piece_codec, quality_cascade,
                         secret_scan, toxicity, url_rules, vector_search, warc)
from paylens.session import new_run_dir

URL_RULES = [url_rules.UrlRule(*rule) for rule in (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"))]
TOXIC_SCORE = 0.7


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups by two-word shingles, a similarity of 0.8 linking two documents."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"), words=2, percent=80)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_cascade.quality_report(table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the generic kinds' spans."""
    found = secret_scan.scan_documents(table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    generic = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(generic), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def toxicity_model(spark: SparkSession, source_dir: str, held_out: int | None = 1) -> toxicity.ToxicityModel:
    """A model of the labelled documents, without those of one fold in three."""
    labels = table(spark, source_dir, "labels").select("doc_id", "toxic")
    if held_out is not None:
        labels = labels.filter(fold(F.col("doc_id"), 3) != held_out)
    return toxicity.fit_toxicity(toxicity.labelled_texts(labels, table(spark, source_dir, "documents")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that leaves a third of the labels for measuring it."""
    model = toxicity_model(spark, source_dir)
    scores = table(spark, source_dir, "documents").select(
        "doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scores.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, source_dir, "documents"), tokenizer, end_id=2)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written for it."""
    folder = new_run_dir(spark, "archives")
    manifest = warc.write_archives(table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder, manifest).drop("url", "payload")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by filters that leave a quarter of the documents for measuring them."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    filters = language_id.fit_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), filters).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_rules.judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, source_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_codec.encode_and_decode(table(spark, source_dir, "documents"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster of 40, after five rounds of k-means in whole numbers."""
    return centroids.cluster_vectors(table(spark, source_dir, "embeddings"))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's digest and proof in a Merkle tree per language, and whether a copy of it still verifies.

    The copies of a third of the documents are altered: their text is lower-cased.
    """
    docs = table(spark, source_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(fold(F.col("doc_id"), 3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    head = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*head, F.col("text")).alias("leaf"),
                         merkle.row_digest(*head, text).alias("copy"))
    found = merkle.merkle_proofs(leaves, "lang", "doc_id", "leaf") \
        .withColumn("folded", merkle.folded(F.col("row.copy"), F.col("proof")))
    digests = {"leaf": F.col("row.leaf"), "subroot": F.col("subroot"), "root": F.col("root"),
               "proof_sha256": merkle.proof_digest(F.col("proof")), "folded_root": F.col("folded")}
    return found.select("row.doc_id", *[merkle.hex_text(value).alias(name) for name, value in digests.items()],
                        (F.col("folded") == F.col("root")).alias("verified"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    found = mixing.mix_sources(table(spark, source_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
