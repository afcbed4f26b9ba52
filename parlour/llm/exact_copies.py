"""Exact copies of texts, found by composable polynomial fingerprints.

A text is cut into chunks of bytes. A chunk's hash is the value of a polynomial
with the bytes as coefficients; shifted by the length of what comes before it,
it is the chunk's share in the hash of the text. Shares are plain sums, so
chunks can be hashed anywhere and in any order, and no Python worker ever holds
a whole huge text. Texts with equal fingerprints are then compared chunk by
chunk, as an aggregate, so that a group of copies never meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlour.llm.columns import WHITE_SPACE, stored
from parlour.llm.subwords import ship_package

# A chunk's bytes times powers below the modulus add up to less than 2**53, so
# floating-point products are exact.
CHUNK = 8192
MODULUS = 2**31 - 1
BASES = (1_103_515_245, 1_664_525_011, 742_938_285, 950_706_376)
SALTS = 16
FINGERPRINT = ["n_bytes", "low", "high"]


class Powers:
    """Powers of the bases, and what a chunk adds to a text's hashes."""

    def __init__(self, modulus: int):
        self.modulus = modulus
        self.table = np.ones((len(BASES), CHUNK))
        for row, base in zip(self.table, BASES):
            power = 1
            for i in range(CHUNK):
                row[i] = power
                power = power * base % modulus
        self.step = [pow(b, CHUNK, modulus) for b in BASES]

    def share(self, chunk: np.ndarray, number: int) -> list[int]:
        own = self.table[:, :len(chunk)] @ chunk.astype("f8")
        if not number:
            return [int(h) % self.modulus for h in own]
        return [int(h) * pow(s, number, self.modulus) % self.modulus
                for h, s in zip(own, self.step)]


def normalised(text: Column) -> Column:
    """UTF-8 of a text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary")


def _chunks(body: Column) -> Column:
    """(``no``, ``chunk``) of all chunks; an empty text has one empty chunk."""
    last = F.floor(F.greatest(F.length(body) - 1, F.lit(0)) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        k.alias("no"), F.substring(body, k * CHUNK + 1, F.lit(CHUNK)).alias("chunk")))


def fingerprints(docs: DataFrame, text: str, doc_id: str, modulus: int = MODULUS) -> DataFrame:
    """One row per document: ``number`` (its own), ``doc_id``, ``text_sha256``,
    ``row`` (hash of id and text) and the fingerprint of its normalised text."""
    ship_package(docs.sparkSession)
    own = ["number", "doc_id", "row", "text_sha256", "n_bytes"]
    id_type = docs.schema[doc_id].dataType.simpleString()
    sums = [f"h{i}" for i in range(len(BASES))]

    def hashed(batches):
        powers = Powers(modulus)
        for batch in batches:
            shares = [powers.share(np.frombuffer(c, "u1"), k) for k, c in
                      zip(batch["no"].to_pylist(), batch["chunk"].to_pylist())]
            columns = np.array(shares, "i8").reshape(-1, len(BASES)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, columns)],
                                             names=own + sums)

    body = docs.select(F.monotonically_increasing_id().alias("number"),
                       F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    chunks = body.select(
        "number", "doc_id", F.xxhash64("doc_id", "body").alias("row"),
        F.sha2("body", 256).alias("text_sha256"), F.length("body").cast("long").alias("n_bytes"),
        F.explode(_chunks(F.col("body"))).alias("c")).select(*own, "c.no", "c.chunk")
    types = f"number bigint, doc_id {id_type}, row bigint, text_sha256 string, n_bytes bigint, "
    total = [F.sum(h) % modulus for h in sums]
    return chunks.mapInArrow(hashed, types + ", ".join(f"{h} bigint" for h in sums)) \
        .groupBy(*own).agg((F.shiftleft(total[0], 31) + total[1]).alias("low"),
                           (F.shiftleft(total[2], 31) + total[3]).alias("high"))


def grouped(prints: DataFrame, key: list[str]) -> DataFrame:
    """``prints`` with the size of each row's group by ``key`` (``n``), its
    smallest id (``keep_id``) and the number of the row that has it
    (``keeper``); nulls where a row is alone. Groups are joined under several
    salts, so a large one is spread over tasks."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    groups = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), first.alias("first")) \
        .filter("n > 1").select(*key, "n", F.col("first.doc_id").alias("keep_id"),
                                F.col("first.number").alias("keeper"),
                                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return prints.withColumn("salt", (F.col("number") % SALTS).cast("int")) \
        .join(groups, [*key, "salt"], "left").drop("salt")


def differing(docs: DataFrame, members: DataFrame, text: str, doc_id: str) -> DataFrame:
    """The fingerprints of ``members`` whose texts are not all equal."""
    rows = members.select("row", *FINGERPRINT).distinct()
    bodies = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body")) \
        .select(F.xxhash64("doc_id", "body").alias("row"), "body")
    chunks = bodies.join(rows, "row").select(*FINGERPRINT, F.explode(_chunks(F.col("body"))).alias("c"))
    return chunks.groupBy(*FINGERPRINT, "c.no") \
        .agg(F.min("c.chunk").alias("least"), F.max("c.chunk").alias("most")) \
        .filter("least <> most").select(*FINGERPRINT).distinct()


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 modulus: int = MODULUS) -> DataFrame:
    """Group documents whose texts are equal but for the length of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of its
    group), ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256`` of the normalised text.

    Null texts count as empty, and empty texts are copies of each other. Null
    ids come after all others; of rows that repeat an id and a text one is
    kept. Texts of any length are read whole. An empty table gives an empty
    result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, text, doc_id, modulus), "text-fingerprints")
    found = stored(grouped(prints, FINGERPRINT), "text-groups")
    apart = stored(differing(docs, found.filter("n > 1"), text, doc_id), "differing-texts")
    if not apart.isEmpty():  # different texts with one fingerprint: their digests decide
        digest = F.when(F.col("differs"), F.col("text_sha256")).otherwise("")
        found = grouped(
            prints.join(apart.withColumn("differs", F.lit(True)), FINGERPRINT, "left")
            .withColumn("digest", digest), [*FINGERPRINT, "digest"])
    alone = F.col("n").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keeper") == F.col("number"))).alias("kept"), "text_sha256")
