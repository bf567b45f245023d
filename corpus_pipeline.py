"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next
one; the last returns their token ids. ``sf_dir`` holds the side tables: labels
for the toxicity model and benchmark for the decontamination.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from meteolake.llm.byte_bpe import encode_documents
from meteolake.llm.decontaminate import find_contamination
from meteolake.llm.ngram_join import near_duplicates
from meteolake.llm.secrets import find_secrets, redact
from meteolake.llm.tables import broadcast_if_small, stored, table
from meteolake.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not call toxic."""
    model = fit_severity(docs, table(spark, sf_dir, "labels"))
    return score_severity(docs, model).where("not toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id."""
    text_key = F.xxhash64("text")
    rows = near_duplicates(docs.select("doc_id", text_key.alias("text_key"), "text"))
    alone = F.when(F.col("n_shingles") == 0, F.col("text_key"))  # texts without words are no duplicates of each other
    chosen = stored(rows.groupBy("component_id", alone).agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.count(F.lit(1)).alias("n"))
                    .select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"), "n"), "kept-documents")
    kept = docs.join(broadcast_if_small(chosen.drop("n")), F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key == F.col("_key")), "left_semi")
    repeated = rows.groupBy("doc_id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    text_key = F.xxhash64("text")  # ids may be missing or repeated
    found = find_contamination(docs.select("doc_id", text_key.alias("text_key"), "text"), table(spark, sf_dir, "benchmark"), keys=("doc_id", "text_key"))
    found = broadcast_if_small(stored(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "contaminated"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key == F.col("_key")), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and n_chars as the text then has them."""
    text = redact(F.col("text"), F.col("spans"))
    masked = find_secrets(docs).withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the bytes they decode to."""
    return encode_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
