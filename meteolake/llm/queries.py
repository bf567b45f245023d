"""Each text operator applied to its whole table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteolake.llm.byte_bpe import encode_documents
from meteolake.llm.collocations import collocations
from meteolake.llm.decontaminate import find_contamination
from meteolake.llm.html_text import extract_text
from meteolake.llm.ngram_join import near_duplicates
from meteolake.llm.quality import quality_rules
from meteolake.llm.repeated_text import remove_repeats
from meteolake.llm.secrets import BASE_KINDS, RULES, find_secrets, span_text
from meteolake.llm.shards import shard_by_bytes
from meteolake.llm.tables import table
from meteolake.llm.token_alignment import align_tokens
from meteolake.llm.token_store import read_tokens, write_tokens
from meteolake.llm.toxicity import fit_severity, score_severity
from meteolake.llm.url_rules import judge_urls


#: Host, start of the path and verdict of the rules that web pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and its number of 5-word shingles."""
    return near_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("set_key")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base statistics and verdict of the quality rules for every document."""
    return quality_rules(table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many of each base kind."""
    found = find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_KINDS))

    def count(place: int) -> Column:
        # Only the span is a parameter: Spark would fill a second one with the span's index.
        return F.size(F.filter("spans", lambda s: s["place"] == place)).cast("long").alias(f"n_{RULES[place].kind}")

    counts = [count(place) for place in range(len(BASE_KINDS))]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share found."""
    return find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digests of the byte-level BPE ids of every document, and of the bytes they decode to."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, _tokenizer("byte_bpe_50k.tiktoken"), with_ids=False)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """A shard and slot for every document; shards hold near-equal bytes."""
    placed = shard_by_bytes(table(spark, sf_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(table(spark, sf_dir, "documents"), with_text=False)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offset, length and checksum of every document's ids, read back from a written token store."""
    return read_tokens(write_tokens(table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json")), with_ids=False)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity, grade and verdict for every document, from a model fitted on the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_severity(docs, fit_severity(docs, table(spark, sf_dir, "labels"))).drop("text")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common the linked pairs are."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(table(spark, sf_dir, "documents").select("lang", "text"))
