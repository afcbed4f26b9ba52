"""Token counts through a digest cache.

The cache is a Parquet folder of (tokenizer digest, content digest, tokens).
A run joins the digests of its texts to it, encodes each text that is missing
once, however many documents have it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlour.llm import subwords

CACHE = "tokenizer string, digest binary, n_tokens bigint"
SPACE = " \t\n\r\x0b\x0c"


def _cached(spark, cache: str, version: str) -> DataFrame:
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    # Two runs may have added the same text; their counts are equal.
    return found.filter(F.col("tokenizer") == version).groupBy("digest") \
        .agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text",
                 doc_id: str = "doc_id", limit: int = 2048) -> DataFrame:
    """Count the tokens of every document; one row per input row.

    ``tokenizer`` is a vocabulary file of the tokenizers library, ``cache`` a
    folder on shared storage that outlives the run. Returns the document id,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null texts count as empty: no bytes, no tokens. Repeated texts are encoded
    once, whole, however long. An empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = subwords.share(spark, tokenizer)
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    body = F.coalesce(F.col(text), F.lit(""))
    # White space at the ends has no tokens if the tokenizer drops it.
    content = F.btrim(body, F.lit(SPACE)) if subwords.load(vocabulary.value).by_word else body
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches):
        encoder = subwords.load(vocabulary.value)
        for batch in batches:
            counts = [len(encoder.ids(t)) // 4 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "tokenizer": pa.array([version] * len(counts), pa.string()),
                "digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())})

    texts = docs.select(digest.alias("digest"), content.alias("text"))
    missing = texts.join(_cached(spark, cache, version), "digest", "left_anti") \
        .dropDuplicates(["digest"])
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    counts = _cached(spark, cache, version)
    own = docs.select(F.col(doc_id).alias("doc_id"),
                      F.octet_length(body).cast("long").alias("n_bytes"), digest.alias("digest"))
    return own.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
