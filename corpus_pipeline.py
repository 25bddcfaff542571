"""From raw documents to encoded training data, in five stages.

Each stage takes the documents that the stage before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.llm.boilerplate import remove_boilerplate
from wirewatch.llm.common import documents, stored
from wirewatch.llm.curriculum import mix_sources, training_order
from wirewatch.llm.pieces import default_model, encoded
from wirewatch.llm.quality import fit_quality, quality_score
from wirewatch.llm.simhash import fingerprint, one_of_each_group
from wirewatch.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= 0.3)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more sources share out of the texts."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, null ids last."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              fingerprint("text").alias("print"), F.struct("*").alias("document")), "rows")
    return rows.join(one_of_each_group(rows), "row", "left_semi").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents by training position, as often as the mix of sources takes them."""
    return training_order(mix_sources(docs, docs.columns))


def with_position(docs: DataFrame) -> DataFrame:
    """Each row as `document`, with its `position` in the order in which a sorted table was written, from 0.

    `docs` is read straight from the table's files. Spark reads large files first, so the order
    comes from the numbers in their names: that of the task, then that of the task's file.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("at"))
    # This window sees one row per file, not per document.
    earlier = Window.orderBy(*[F.regexp_extract("file", number, 1).cast("int") for number in (
        r"^part-(\d+)", r"-c(\d+)\.")]).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg(F.count("*").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "file").select("document", (F.col("start") + F.col("at")).alias("position"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into pieces, with its second-best segmentation and training position."""
    return with_position(docs).select(
        "position", "document.doc_id", "document.source",
        encoded(spark, default_model(), text="document.text").alias("e")).select("position", "doc_id", "source", "e.*")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", strip_boilerplate),
    ("simhash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix_to_weights),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one written out before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
