"""What an account had received before each suspicious transfer to it.

Sums up to a moment are taken within an hour of an account's transfers first. What came in
earlier hours is added from a table with one row per account and hour, so an account that
receives a large part of all transfers is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions.money import to_money

POSITION = ["src_partition", "src_offset"]
MOMENT = ["creditor_account", "ingest_ts"]
COUNTS = ["earlier_transfers", "earlier_suspicious", "earlier_amount_usd", "earlier_debtors"]


def _named(account: str) -> Column:
    return F.coalesce(F.col(account), F.lit("")) != ""


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])


def _sums_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Replace each count by its sum over the rows before, within `keys`."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in COUNTS})


def account_history(screened: DataFrame) -> DataFrame:
    """Each suspicious transfer with the count, value and debtors of all earlier ones to its account.

    Transfers of the same moment are not earlier ones. Copies of a transfer (same source
    partition and offset) count once; a missing or empty account has no history. Amounts that
    are no money value are left out of the sum.
    """
    transfers = screened.select(*POSITION, "id", *MOMENT, "debtor_account", "amount_usd",
                                "is_suspicious").dropDuplicates(POSITION)
    received = transfers.where(_named("creditor_account"))
    debtors = (received.where(_named("debtor_account")).groupBy("creditor_account", "debtor_account")
               .agg(F.min("ingest_ts").alias("since")))
    counted = received.select(
        *MOMENT, F.lit(1).alias("earlier_transfers"), F.col("is_suspicious").cast("int").alias("earlier_suspicious"),
        to_money(F.col("amount_usd")).alias("earlier_amount_usd"), F.lit(0).alias("earlier_debtors"))
    new_debtors = debtors.select("creditor_account", F.col("since").alias("ingest_ts"), F.lit(1).alias("earlier_debtors"))
    moments = _sums(counted.unionByName(new_debtors, allowMissingColumns=True), *MOMENT).withColumn(
        "hour", F.date_trunc("hour", "ingest_ts"))
    hours = _sums_before(_sums(moments, "creditor_account", "hour"), ["creditor_account"], "hour")
    sums = _sums_before(moments, ["creditor_account", "hour"], "ingest_ts").alias("m").join(
        hours.alias("h"), ["creditor_account", "hour"]).select(
        *MOMENT, *[(F.col(f"m.{c}") + F.col(f"h.{c}")).alias(c) for c in COUNTS])
    found = (transfers.where("is_suspicious").join(sums, MOMENT, "left")
             .join(debtors, ["creditor_account", "debtor_account"], "left"))
    types = {"earlier_amount_usd": "decimal(28,2)"}
    return found.select(
        *POSITION, "id", *MOMENT,
        *[F.coalesce(F.col(c), F.lit(0)).cast(types.get(c, "bigint")).alias(c) for c in COUNTS],
        F.coalesce(F.col("since") < F.col("ingest_ts"), F.lit(False)).alias("debtor_known"))
