"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before kept, and
the input folder.  ``run`` applies them in order; each result is written as
Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm import mixing, packing, pii, quality, simhash
from cohortlab.llm.queries import GOOD_FROM, held_out, read
from cohortlab.sources.store import settle


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    Null and empty texts are scored like any other; repeated rows stay or go
    together.  Without documents or labels of both sorts nothing is rejected.
    """
    model = quality.fit_classifier(docs, read(spark, sf_dir, "labels").where(~held_out()), "quality")
    return docs.where(quality.class_probability(docs, model) >= GOOD_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest id. Of repeated rows one stays."""
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    groups = simhash.near_duplicates(rows, key="key", words=3, radius=2)
    kept = groups.where(F.col("component_id") == F.col("key")).select(F.col("key.doc_id").alias("kept_id"), F.col("key.text_hash").alias("kept_hash"))
    rows = rows.select("row", "key.*")
    matched = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    first = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("text_hash"))
    return matched.withColumn("turn", first).where("turn = 1").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = pii.find_personal_data(docs, pii.fit_span_model(docs)).withColumn("clean", pii.redact(F.col("row.text"), F.col("spans")))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix of sources in training order; documents of small sources may come twice."""
    return mixing.mixed_documents(docs, mixing.word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces with their training sequence and place in it.

    Null texts are empty and give one piece, the end id; repeated rows are
    packed each on its own; no documents give no rows.
    """
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = settle(pieces.select(F.monotonically_increasing_id().alias("row"), "*"))
    return pieces.join(packing.place_pieces(pieces.select("row", "length")), "row").drop("row")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
