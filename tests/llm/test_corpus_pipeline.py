"""The whole pipeline on small tables made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n=60: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    item = text(30)
    clean = [(i, text()) for i in range(40)]
    toxic = [(100 + i, f"{text()} awful insult {text(5)}") for i in range(60)]
    base = text(300)
    rest = [(200, clean[3][1]), (201, clean[3][1].replace(" ", "  ")), (202, base), (203, base + " more"), (204, f"{text()} {item} {text()}")]
    rest += [(205, None), (206, ""), (207, text(9000)), (208, text(10)), (208, text(10)), (None, text(12))]
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic] + [(None, None, None), (999, 1, 1)]
    folder = _tables(spark, tmp_path, [*clean, *toxic, *rest], labels, [("a", item), ("b", None)])
    packed = corpus_pipeline.run(spark, folder)
    kept = [r[0] for r in packed.where("piece = 0").select("doc_id").collect()]
    assert sorted(kept, key=str) == sorted([*range(40), 202, 205, 207, 208, 208, None], key=str)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n > 4096 or n <> end").isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).isEmpty()
