"""Exact duplicates of texts, found with two passes over a Bloom filter.

The first pass counts text hashes per filter cell and puts the cells hit more
than once into a filter of bounded size. The second tests every row: a text
whose cell was hit once is unique and passes straight through, only possibly
repeated rows shuffle by their full SHA-256. A filter that is too small for
the input lets more rows shuffle and changes no result.

Defined results: null text counts as empty; texts that differ only in how
much ASCII white space stands between words are equal; a null id comes after
all others; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import bitfilter
from marquee.session import checkpoint_root, written

FILTER_BLOCKS = 1 << 18
"""Length of the filter in 64-bit blocks (2 MB)."""

CELLS_PER_BLOCK = 64


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space.

    The pattern leaves single spaces alone, which most runs are.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " ")


def _repeated_cells(digests: DataFrame, blocks: int) -> Column:
    """Filter of the cells that more than one row falls into."""
    cells = digests.select(_cell(F.col("text_sha256"), blocks).alias("cell")).groupBy("cell").count()
    return bitfilter.build(cells.where("count > 1"), "cell", blocks)


def _cell(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks * CELLS_PER_BLOCK))


def duplicate_groups(docs: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which equal text stays.

    Returns doc_id, keep_id (smallest id of the equal texts), group_size,
    kept and text_sha256 (of the normalised text). Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")).checkpoint()
    repeated = _repeated_cells(digests, blocks)
    tested = digests.withColumn("maybe", bitfilter.may_contain(repeated, _cell(F.col("text_sha256"), blocks), blocks))
    suspects = tested.where("maybe").drop("maybe")
    groups = suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.checkpoint()  # the join can then split the rows of a very large group over tasks
    unique = tested.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return (
        suspects.join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", "text_sha256")
        .unionByName(unique)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the smallest doc_id.

    Repeated rows count as copies too. Texts that are surely unique are not
    shuffled; the rest are reduced inside each task before they move. Rows are
    first written beside their digest: Spark would otherwise put the digest's
    computation into every place of the filter test that reads it.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    digested = written(docs.select(F.sha2(normalised(docs["text"]), 256).alias("text_sha256"), row.alias("row")), "digests")
    repeated = _repeated_cells(digested, blocks)
    maybe = bitfilter.may_contain(repeated, _cell(F.col("text_sha256"), blocks), blocks)
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    firsts = digested.where(maybe).groupBy("text_sha256").agg(F.min_by("row", order).alias("row"))
    return digested.where(~maybe).select("row.*").unionByName(firsts.select("row.*"))
