"""Secret scans over every historical version of every path, with a ledger of scanned blobs.

Versions are addressed by the SHA-256 of their text. The ledger holds what each rule set
found in each blob, so a run scans only pairs of blob and rule set that no earlier run has
seen, however many paths or versions share a blob, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.llm.common import documents, stored
from wirewatch.session import work_root


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when capture `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Rule("hex", r"([0-9a-f]{16,})", 1, 16),
)

LEDGER = "blob string, rules string, findings array<struct<start:long,rank:int,kind:string,end:long>>"


def rule_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every blob (`blob`, `text`): position, kind and end, in code points.

    Matches of a rule are the leftmost ones that don't overlap; too short ones are dropped
    after matching. Repeated rows of a blob count once.
    """
    tries = [F.when(F.regexp_like("text", F.lit(r.pattern)), F.struct(
        F.lit(rank).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
        F.arrays_zip(F.split("text", r.pattern, -1).alias("gap"),
                     F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)).alias("value"))
        .alias("found"))) for rank, r in enumerate(rules)]
    matches = (blobs.select("blob", F.explode(F.array_compact(F.array(*tries))).alias("rule"))
               .select("blob", "rule.rank", "rule.kind", "rule.least", F.posexplode("rule.found"))
               .select("blob", "rank", "kind", "least", "pos",
                       F.length("col.gap").cast("long").alias("gap"),
                       F.length("col.whole").cast("long").alias("whole"),
                       F.length("col.value").alias("value"))
               .where("whole is not null").distinct())
    text_so_far = F.sum(F.col("gap") + F.col("whole")).over(
        Window.partitionBy("blob", "rank").orderBy("pos"))
    found = (matches.withColumn("end", text_so_far).where("value >= least")
             .select("blob", F.struct((F.col("end") - F.col("whole")).alias("start"), "rank", "kind",
                                      "end").alias("finding"))
             .groupBy("blob").agg(F.array_sort(F.collect_list("finding")).alias("findings")))
    return (blobs.select("blob").distinct().join(found, "blob", "left")
            .select("blob", F.lit(rule_version(rules)).alias("rules"),
                    F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))
                    .alias("findings")))


def scan_history(history: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of `history` (`path`, `text`), scanning only what is new.

    `ledger` is a folder that this function creates and extends. A null text counts as an
    empty one; null paths and repeated rows return like any other row.
    """
    spark = history.sparkSession
    version = rule_version(rules)
    text = F.coalesce("text", F.lit(""))
    manifest = stored(history.select("path", F.sha2(text, 256).alias("blob")), "manifest")
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)

    # One path stands for each new blob; its text is the only copy that gets scanned.
    unseen = (manifest.groupBy("blob").agg(F.min("path").alias("at"))
              .join(seen.select("blob"), "blob", "left_anti"))
    versions = history.select("path", text.alias("text"))
    blobs = (versions.join(unseen, F.col("path").eqNullSafe(F.col("at")))
             .where(F.sha2("text", 256) == F.col("blob")).select("blob", "text"))
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)

    # Stored, so that Spark can split the paths of a blob with very many copies.
    known = stored(spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
                   .dropDuplicates(["blob"]).select("blob", "findings"), "findings")
    return manifest.join(known, "blob").select("path", "findings")


def count_of(kind: str) -> F.Column:
    return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")


def span_list(findings: str) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def document_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, and the spans with their checksum."""
    history = documents(spark, root).select(F.col("doc_id").alias("path"), "text")
    found = scan_history(history, ledger or work_root(spark, "secret-ledger"))
    return found.select(F.col("path").alias("doc_id"),
                        *[count_of(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(span_list("findings"), 256).alias("base_sha256"),
                        span_list("findings").alias("spans"))
