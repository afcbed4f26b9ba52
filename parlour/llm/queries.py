"""The text operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.llm import language_id, quality_classifier
from parlour.llm.exact_copies import exact_copies
from parlour.llm.fingerprints import fingerprint_edits
from parlour.llm.license_scan import scan_licenses
from parlour.llm.mixing import mix_sources
from parlour.llm.ngram_join import ngram_components
from parlour.llm.packing import pack_documents
from parlour.llm.quality_rules import quality_rules
from parlour.llm.subwords import tokenizer_path
from parlour.llm.token_counts import count_tokens
from parlour.llm.whitening import whitened_components
from parlour.session import work_root

VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def remainder(column: str, divisor: int) -> Column:
    """crc32 of an id's text, modulo ``divisor``; null ids count as 0."""
    checksum = F.crc32(F.col(column).cast("string").cast("binary"))
    return F.coalesce(checksum, F.lit(0)) % divisor


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(documents(spark, tables)).drop("notices_found")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(documents(spark, tables)).select(
        "doc.doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return fingerprint_edits(documents(spark, tables))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality rule counts and verdict of every document."""
    return quality_rules(documents(spark, tables)).drop("clean_text")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, through one cache that all runs share."""
    return count_tokens(documents(spark, tables), tokenizer_path(VOCABULARY),
                        f"{work_root(spark)}/token-cache")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return pack_documents(documents(spark, tables), tokenizer_path(VOCABULARY))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, tables)
    held_out = remainder("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.predicted_language(docs, model, ["doc_id", held_out.alias("held_out")])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    model = quality_classifier.train(docs, labels.filter(remainder("doc_id", 5) != 0))
    held_out = (remainder("doc_id", 5) == 0).alias("held_out")
    return quality_classifier.score_quality(docs, model, ["doc_id", held_out]) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by 90% common three-word runs."""
    return ngram_components(documents(spark, tables), n=3, percent=90).drop("row")


def copied_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_copies(documents(spark, tables))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{tables}/embeddings.parquet"))
