"""Prepare a training corpus from the documents table.

``STAGES`` are applied in order. Each takes (spark, docs, tables) and returns
the documents it keeps, except the last, which returns their place in training
sequences. Every stage works on all that the one before it kept. Columns beside
``doc_id``, ``text`` and ``source`` may have any name and are passed on; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.llm import language_id, quality_classifier
from parlour.llm.columns import stored
from parlour.llm.mixing import copied, mix_sources
from parlour.llm.ngram_join import ngram_components
from parlour.llm.packing import pack_documents
from parlour.llm.queries import VOCABULARY
from parlour.llm.subwords import tokenizer_path


def whole_row(docs: DataFrame) -> Column:
    """The row as one struct, whose columns can't clash with those of a result."""
    return F.struct(*docs.columns).alias("doc")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without letters, null and empty ones among them, and texts in
    none of the learned languages (less than 0.35 of their positions speak for
    the best one). Repeated rows share one fate."""
    model = language_id.train(docs)
    judged = language_id.predicted_language(docs, model, [whole_row(docs)])
    return judged.filter((F.col("lang_pred") != language_id.UNDETERMINED)
                         & (F.col("score") >= 0.35)).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are probably of bad quality. Null texts are judged as
    empty ones; repeated rows share one fate."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    judged = quality_classifier.score_quality(docs, model, [whole_row(docs)])
    return judged.filter("score >= 0.3").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by 80% common five-word runs, keep the one with the
    smallest id (of rows with the same id, one). Texts without words, null ones
    too, are like no other and stay; of rows equal in id and text one stays.

    Decisions are made on row hashes; only texts of repeated rows are shuffled.
    """
    groups = stored(ngram_components(docs, n=5, percent=80), "similar-groups")
    first = groups.filter("n_shingles > 0").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("r")) \
        .select("r").union(groups.filter("n_shingles = 0").select(F.col("row").alias("r")))
    rows = groups.groupBy("row").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    odd = stored(rows.join(first.distinct().withColumn("first", F.lit(True)),
                           F.col("row") == F.col("r"), "left")
                 .filter("repeated OR first IS NULL").select("row", "first"), "similar-rows")
    named = docs.select(whole_row(docs), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("own"))
    once = named.join(odd, F.col("own") == F.col("row"), "left_anti")
    repeated = named.join(odd.filter("first"), F.col("own") == F.col("row"), "left_semi") \
        .dropDuplicates(["own"])
    return once.union(repeated).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.
    Texts without words, null ones too, are left out; rows without a source form
    one source, and repeated rows are decided together."""
    return copied(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens. Null and empty
    texts are a single end token; repeated rows are placed one by one."""
    return pack_documents(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("similar", keep_one_of_each_group),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
