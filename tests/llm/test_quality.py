"""Quality classifier: held-out accuracy on texts made for the test, and odd rows."""

from __future__ import annotations

from llm_rows import prose
from pyspark.sql import functions as F

from wirewatch.llm.quality import fit_quality, held_out, quality_score


def made_corpus(docs, spark, n=400):
    """Good prose, and prose of which a later part is junk."""
    rows, labels = [], []
    for i in range(n):
        text = prose(i, 150 + i % 300)
        if i % 4 == 0:
            text += "\n" + " | ".join(prose(i + n, 120).upper().split()) + "!!"
        rows.append((i, text))
        labels.append((i, int(i % 4 != 0), 0))
    return docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark, docs):
    corpus, labels = made_corpus(docs, spark)
    model = fit_quality(corpus, labels)
    scored = (corpus.where(held_out()).join(labels, "doc_id")
              .select("quality", quality_score(model).alias("score")).collect())
    assert len(scored) > 50
    right = sum((r.score >= 0.5) == bool(r.quality) for r in scored)
    assert right >= 0.95 * len(scored)


def test_labels_of_held_out_documents_are_not_used(spark, docs):
    corpus, labels = made_corpus(docs, spark, 120)
    lied = labels.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = fit_quality(corpus, labels), fit_quality(corpus, lied)
    assert all((one.p[k] == two.p[k]).all() for k in one.p)


def test_odd_rows_score_between_0_and_1(spark, docs, odd_docs):
    corpus, labels = made_corpus(docs, spark, 80)
    repeated = labels.unionByName(labels).unionByName(
        spark.createDataFrame([(None, 1, 0), (3, None, 0)], labels.schema))
    score = quality_score(fit_quality(corpus, repeated))
    rows = odd_docs.withColumn("score", F.lit("taken")).select("doc_id", score.alias("s")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.s <= 1 for r in rows)
    assert len({r.s for r in rows if r.doc_id in (0, 1)}) == 1


def test_without_labels_or_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = fit_quality(docs([]), none)
    assert docs([]).select(quality_score(model)).collect() == []
    assert docs([(1, "some text")]).select(quality_score(model).alias("s")).first().s > 0.5
