"""The operators applied to whole tables of a crawl.

Each function takes a SparkSession and the folder that holds the tables
``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    divergence,
    exact_dedup,
    main_text,
    near_dedup,
    packing,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from marquee.session import scratch_path

TOKENIZER = "word_bpe_49k.json"

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""
"""Which parts of the web the crawl may use; everything else is allowed."""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the tokenizer in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    index = warc.write_archives(table(spark, root, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(index).drop("payload")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds passages of."""
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("items")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what stays."""
    return substring_dedup.remove_repeats(table(spark, root, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_definition())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = table(spark, root, "documents")
    model = toxicity.train(docs, table(spark, root, "labels"))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address may be used."""
    return url_filter.judge_urls(table(spark, root, "pages"), spark.sql(URL_RULES))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in shards that all match the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
    )
    return sharding.interleave(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are from one another, and by which terms."""
    return divergence.source_divergence(table(spark, root, "documents"))
