"""Looking beyond single alerts: networks of accounts, split transfers, and blind spots.

Rows equal in source position are copies of one transfer and count once throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirewatch.functions.ids import usable_id
from wirewatch.functions.money import to_money
from wirewatch.operators.components import connected_components
from wirewatch.operators.screening import DEFAULT_THRESHOLD

POSITION = ["src_partition", "src_offset"]
DAY_S = 24 * 3600


def account_networks(screened: DataFrame) -> DataFrame:
    """Every account with the network that transfers tie it into, and the network's suspicious transfers.

    A transfer naming two accounts links them. A network is named after its smallest account. Null
    and empty accounts are none.
    """
    creditor, debtor = F.col("creditor_account"), F.col("debtor_account")
    links = screened.where(usable_id(creditor) & usable_id(debtor)).select(creditor.alias("a"), debtor.alias("b"))
    accounts = (screened.select(F.explode(F.array(creditor, debtor)).alias("account"))
                .where(usable_id(F.col("account"))).distinct())
    roots = connected_components(links).select(F.col("node").alias("account"), "root")
    members = accounts.join(roots, "account", "left").select(
        "account", F.coalesce("root", "account").alias("network_id"))
    # Both accounts of a transfer lie in one network, so either finds it.
    alarms = (screened.where("is_suspicious").dropDuplicates(POSITION)
              .select(F.when(usable_id(creditor), creditor).otherwise(debtor).alias("account"), "amount_usd")
              .groupBy("account").agg(F.count("*").alias("transfers"), F.sum("amount_usd").alias("amount")))
    networks = members.join(alarms, "account", "left").groupBy("network_id").agg(
        F.count("*").alias("network_accounts"),
        F.coalesce(F.sum("transfers"), F.lit(0)).alias("network_suspicious"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("network_amount_usd"))
    return members.join(networks, "network_id").select(
        "account", "network_id", "network_accounts", "network_suspicious", "network_amount_usd")


def structured_transfers(matched: DataFrame, threshold: float = DEFAULT_THRESHOLD, window_s: int = DAY_S) -> DataFrame:
    """Transfers to watchlisted countries that pass one by one but exceed the threshold together.

    Each is summed with those that its creditor account received in the `window_s` seconds before.
    An account's transfers are cut into spans of that length, so no task holds the whole history of
    a busy account, and running sums add each transfer once and take it out once, however many the
    window holds.
    """
    amount = F.col("amount_usd")
    small = (matched.where(usable_id(F.col("creditor_account")) & F.col("on_watchlist")
                           & (amount > 0) & (amount <= threshold))
             .select(*POSITION, "creditor_account", "ingest_ts", to_money(amount).alias("amount_usd"))
             .dropDuplicates(POSITION))
    length = window_s * 1_000_000
    at = F.unix_micros("ingest_ts")
    span = F.floor(at / length)
    # A transfer counts from its own time on and leaves the window, a span later, at the end of its time.
    moves = small.select("*", F.explode(F.array(
        F.struct(span.alias("span"), at.alias("at"), F.lit(1).alias("sign")),
        F.struct((span + 1).alias("span"), (at + length).alias("at"), F.lit(-1).alias("sign")))).alias("_move"))
    whole = Window.partitionBy("creditor_account", "_move.span")
    so_far = whole.orderBy("_move.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    leaving = F.col("_move.sign") == -1
    signed = F.when(leaving, -F.col("amount_usd")).otherwise(F.col("amount_usd"))
    # What leaves during a span was in the window when the span began.
    summed = moves.withColumns({
        "window_transfers": F.count(F.when(leaving, 1)).over(whole) + F.sum("_move.sign").over(so_far),
        "window_amount_usd": (F.coalesce(F.sum(F.when(leaving, F.col("amount_usd"))).over(whole), F.lit(0))
                              + F.sum(signed).over(so_far)).cast("decimal(28,2)")})
    return summed.where(~leaving & (F.col("window_amount_usd") > threshold)).select(
        *POSITION, "creditor_account", "ingest_ts", "amount_usd", "window_transfers", "window_amount_usd")


def transfers_during_gaps(screened: DataFrame, gaps: DataFrame, bin_s: int = 60) -> DataFrame:
    """Transfers that arrived inside at least one gap, with how many series were silent and how long.

    `gaps` has a row per series and interval (`gap_start`, `gap_end`); those of one series don't
    overlap. Both sides meet in time bins, so each transfer only meets the gaps of its own bin.
    """
    def time_bin(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / bin_s)

    binned = gaps.select("gap_start", "gap_end", F.explode(
        F.sequence(time_bin(F.col("gap_start")), time_bin(F.col("gap_end")))).alias("_bin"))
    arrived = (screened.select(*POSITION, "id", "ingest_ts", "is_suspicious").dropDuplicates(POSITION)
               .withColumn("_bin", time_bin(F.col("ingest_ts"))))
    inside = arrived.join(binned, "_bin").where("gap_start < ingest_ts and ingest_ts < gap_end")
    return inside.groupBy(*POSITION).agg(
        F.any_value("id").alias("id"), F.any_value("ingest_ts").alias("ingest_ts"),
        F.any_value("is_suspicious").alias("is_suspicious"), F.count("*").alias("blind_targets"),
        F.min("gap_start").alias("blind_from"), F.max("gap_end").alias("blind_until"))
