"""The operators applied to the tables of an input folder.

Every function takes a session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, works on the whole table
and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import embeddings, language, mixing, packing, pii, quality, sentencepieces, simhash, suffix_dedup, url_filter
from cohortlab.sources.store import settle

URL_RULES = [
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
]
GOOD_FROM = 0.3


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out(key: str = "doc_id") -> F.Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0, F.lit(False))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    return url_filter.judge_urls(read(spark, sf_dir, "pages"), URL_RULES)


def shared_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once passages of 50 bytes that an earlier document has are cut out."""
    kept = suffix_dedup.remove_repeats(read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(read(spark, sf_dir, "documents"), tokenizer)
    pieces = settle(pieces.select(F.monotonically_increasing_id().alias("row"), "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pieces.join(packing.place_pieces(pieces), "row").drop("row")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"), words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read(spark, sf_dir, "documents")
    model = quality.fit_classifier(docs, read(spark, sf_dir, "labels").where(~held_out()), "quality")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.class_probability(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = read(spark, sf_dir, "documents")
    sizes = settle(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mix = mixing.mix_sources(sizes, F.col("size"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.size("finish") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out."""
    docs = read(spark, sf_dir, "documents")
    filters = language.learn_filters(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify_language(docs, filters).alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and representative of every embedding vector."""
    return embeddings.near_vectors(read(spark, sf_dir, "embeddings"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans found."""
    docs = read(spark, sf_dir, "documents")
    found = pii.find_personal_data(docs.select("doc_id", "text"), pii.fit_span_model(docs))
    counts = [pii.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("row.doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read(spark, sf_dir, "documents").select("doc_id", sentencepieces.encode(spark, F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", sentencepieces.decode(spark, F.col("ids"), model).alias("decoded"))
    digests = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256), F.sha2("decoded", 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digests[0].alias("ids_sha256"), digests[1].alias("decoded_sha256"))
