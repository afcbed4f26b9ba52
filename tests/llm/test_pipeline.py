"""The corpus pipeline, stage by stage, over the small document table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == columns
        left = [r["doc_id"] for r in after.select("doc_id").collect()]
        assert left and set(left) <= ids, name
        if name != "mix":
            assert len(left) == len(set(left)) >= 0.6 * len(ids), name
        docs, ids = after, set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {r["doc_id"] for r in packed} == ids
    assert corpus_pipeline.run(spark, small_dir).count() == len(packed)


def test_an_empty_table_stays_empty(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_odd_rows_and_clashing_names(spark, small_dir):
    """Null, empty and repeated rows (made up) among real ones, with columns
    named like those that the operators add."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    first = docs.orderBy("doc_id").first()
    odd = [first, first] + [type(first)(**{**first.asDict(), "doc_id": i, "text": t, "source": None})
                            for i, t in [(-1, None), (-1, None), (-2, ""), (None, first["text"])]]
    names = ["score", "lang_pred", "row", "target", "source_size", "size", "mix", "doc", "copies",
             "first", "own", "key", "tokens", "start", "length"]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumns(
        {n: F.concat(F.lit(n), F.coalesce("doc_id", F.lit(0))) for n in names}).cache()
    after = {name: stage(spark, docs, small_dir).cache()
             for name, stage in corpus_pipeline.STAGES}
    for name in ("language", "quality", "similar", "mix"):
        assert after[name].columns == docs.columns and after[name].count() > 0
        assert after[name].filter("row <> concat('row', coalesce(doc_id, 0))").count() == 0

    def times(name, doc_id):
        return after[name].filter(F.col("doc_id").eqNullSafe(F.lit(doc_id))).count()

    assert times("language", -1) == times("language", -2) == 0
    assert times("quality", first["doc_id"]) in (0, 3)
    assert times("similar", first["doc_id"]) == times("similar", -1) == times("similar", -2) == 1
    assert times("similar", None) == 0
    assert times("mix", -1) == times("mix", -2) == 0
    assert times("pack", -1) == 2 and times("pack", -2) == 1
