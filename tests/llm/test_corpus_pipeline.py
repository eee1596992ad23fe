"""All stages of the pipeline on small tables made up for the test."""

from __future__ import annotations

import shutil

import corpus_pipeline


def test_every_stage_keeps_its_promises(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = corpus_pipeline.good_texts(spark, docs, sf001)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    different = corpus_pipeline.different_texts(spark, good, sf001)
    assert different.columns == docs.columns and different.select("text").distinct().count() == different.count()
    index = corpus_pipeline.run(spark, sf001)
    assert index.count() > 0

    for name in ("documents", "benchmark"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    labels.where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.good_texts(spark, docs, str(tmp_path)).count() == docs.count()
