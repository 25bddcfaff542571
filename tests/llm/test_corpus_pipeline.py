"""The stages one after another over a small made corpus."""

from __future__ import annotations

from llm_rows import prose
from pyspark.sql import functions as F

import corpus_pipeline
from wirewatch.session import work_root


def test_one_row_of_each_group_stays(spark, docs):
    """Also without an id, with an id that another text has, and where a whole row repeats."""
    rows = [(None, prose(1, 90)), (None, prose(2, 90)), (7, prose(3, 90)), (7, prose(4, 90)),
            (8, prose(5, 90)), (8, prose(5, 90)), (None, prose(5, 90)), (9, prose(2, 90))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs(rows), "")
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(
        (str(i), t) for i, t in [rows[0], rows[2], rows[3], rows[4], rows[7]])


def test_training_order_survives_many_files(spark, docs):
    """Later files are larger, and so are read first."""
    path = work_root(spark, "ordered") + "/documents"
    table = docs([(i, prose(i, 1 + i * i)) for i in range(40)]).coalesce(1).sortWithinPartitions("doc_id")
    table.write.option("maxRecordsPerFile", 3).parquet(path)
    found = corpus_pipeline.encode_documents(spark, spark.read.parquet(path), "").collect()
    assert sorted((r.position, r.doc_id) for r in found) == [(i, i) for i in range(40)]


def test_every_stage_takes_effect(spark, docs):
    notice = "All rights reserved by the owner of this page."
    rows = [(i, prose(i, 120) + "\n" + notice, f"s{i % 12}") for i in range(120)]
    rows += [(200 + i, prose(i, 120) + "\n" + notice, f"s{i % 12}") for i in range(30)]  # copies
    rows += [(300 + i, " | ".join(prose(i + 900, 90).upper().split()) + "!!", f"s{i % 12}") for i in range(40)]
    rows += [(400, None), (401, "")]
    root = work_root(spark, "corpus")
    docs(rows).write.parquet(f"{root}/documents.parquet")
    labels = [(r[0], int(not 300 <= r[0] < 400), 0) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    kept = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root).cache()
        assert kept.columns == columns
        seen[name] = {r.doc_id for r in kept.collect()}
    assert not any(300 <= i < 400 for i in seen["quality classifier"])
    assert seen["line dedup"] == seen["quality classifier"] >= set(range(120))
    assert kept.where(F.contains("text", F.lit(notice))).isEmpty()
    assert set(range(120)) <= seen["simhash near-dedup"] < set(range(120)) | {400, 401}
    result = corpus_pipeline.run(spark, root)
    assert result.count() == kept.count() and {r.doc_id for r in result.collect()} == seen["mixing sources"]
