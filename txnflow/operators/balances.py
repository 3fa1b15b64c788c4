"""Gold: per-customer balances and the views derived from them.

A deposit adds its amount; a withdrawal or a transfer subtracts it (a transfer
has no counterparty).  There is no opening balance or overdraft check, so
balances may be negative, and ``currency`` is not looked at.

Totals are exact: amounts are summed as decimals inside one aggregation, which
Spark combines map-side before the shuffle, and turned into doubles at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import amount_parts, combine_parts, exact_sum, exact_sum_parts
from ..functions.times import utc_day
from ..schemas import GOLD_KEY
from .sequence import joined_runs, prefix_total

DEPOSIT = "deposit"
DEBITS = ("withdrawal", "transfer")


def _is_deposit() -> Column:
    return F.col("type") == F.lit(DEPOSIT)


def signed_amount() -> Column:
    """Amount with its effect on the balance: + for deposits, - otherwise."""
    return F.when(_is_deposit(), F.col("amount")).otherwise(-F.col("amount"))


def partial_sums() -> list[Column]:
    """Decimal partial totals; re-aggregating them gives exact roll-ups."""
    dep = F.when(_is_deposit(), F.col("amount"))
    wd = F.when(F.col("type").isin(*DEBITS), F.col("amount"))
    d_dec, d_inf = exact_sum_parts(dep)
    w_dec, w_inf = exact_sum_parts(wd)
    b_dec, b_inf = exact_sum_parts(signed_amount())
    return [b_dec.alias("_b"), b_inf.alias("_bi"), d_dec.alias("_d"), d_inf.alias("_di"),
            w_dec.alias("_w"), w_inf.alias("_wi"),
            F.count("transaction_id").alias("transaction_count"),
            F.max("event_timestamp").alias("last_updated")]


def rolled_up() -> list[Column]:
    """Aggregates that join partial totals of several groups into one."""
    return [*[F.sum(c).alias(c) for c in ("_b", "_bi", "_d", "_di", "_w", "_wi", "transaction_count")],
            F.max("last_updated").alias("last_updated")]


def finish_partials(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Turn decimal partial totals (from ``balance_partials``) into Gold columns."""
    return df.select(
        *keys, *extra,
        combine_parts(F.col("_b"), F.col("_bi")).alias("balance"),
        combine_parts(F.col("_d"), F.col("_di")).alias("total_deposits"),
        combine_parts(F.col("_w"), F.col("_wi")).alias("total_withdrawals"),
        F.col("transaction_count").cast("long"),
        F.col("last_updated"))


def balance_partials(clean: DataFrame, keys: Sequence[str] = GOLD_KEY) -> DataFrame:
    """Per-key decimal totals, before conversion to doubles."""
    return clean.groupBy(*keys).agg(*partial_sums())


def user_balances(clean: DataFrame, keys: Sequence[str] = GOLD_KEY) -> DataFrame:
    """The Gold table: one row per customer profile key."""
    return finish_partials(balance_partials(clean, keys), keys)


def user_balances_by_user(clean: DataFrame) -> DataFrame:
    """Gold keyed by ``user_id`` alone; ``profiles`` counts the user's Gold keys.

    Rolled up from the per-profile partial totals, so the large aggregation runs
    once and the roll-up only touches one row per profile.
    """
    parts = balance_partials(clean, GOLD_KEY)
    rolled = parts.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"), *rolled_up())
    return finish_partials(rolled, ["user_id"], [F.col("profiles").cast("long")])


def split_customer_profiles(clean: DataFrame) -> DataFrame:
    """Customers whose Gold balance is split over several profile rows."""
    parts = balance_partials(clean, GOLD_KEY)
    return (parts.groupBy("user_id").agg(
                F.count(F.lit(1)).alias("gold_rows"),
                F.count_distinct("user_name").alias("names"),
                F.count_distinct("bank").alias("banks"),
                F.count_distinct("account_number").alias("accounts"),
                F.sum("_b").alias("_b"), F.sum("_bi").alias("_bi"))
            .filter(F.col("gold_rows") >= 2)
            .select("user_id", "gold_rows", "names", "banks", "accounts",
                    combine_parts(F.col("_b"), F.col("_bi")).alias("balance")))


def top_balances(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest balances with a stable tie order and a rank.

    ``row_number() <= k`` over a global order is planned with a window group
    limit: each task keeps its own top ``k`` before the single final sort, so
    only ``k`` rows per task move.
    """
    order = [F.col("balance").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in GOLD_KEY]
    w = Window.orderBy(*order)
    return (gold.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), *GOLD_KEY, "balance", "transaction_count"))


def running_balance_series(clean: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each clean transaction with the customer's balance right after it.

    Order within a user: event time ascending with null times first, then
    ``transaction_id``.  Running totals are exact decimals, computed per time
    bucket and offset by the bucket totals before it (see ``sequence``).
    """
    slim = clean.select("transaction_id", "user_id", "event_timestamp", "amount", "type")
    exact, huge = amount_parts(signed_amount())
    out = prefix_total(slim, ["user_id"], "event_timestamp", [F.col("transaction_id")],
                       exact, "_running", bucket_seconds, also=huge, also_out="_huge")
    return out.select("transaction_id", "user_id", "event_timestamp",
                      signed_amount().alias("signed_amount"),
                      combine_parts(F.col("_running"), F.col("_huge")).alias("running_balance"))


def daily_user_movements(clean: DataFrame) -> DataFrame:
    """Per customer and UTC event day: money in, money out, net and count."""
    dated = clean.filter(F.col("event_timestamp").isNotNull()) \
        .withColumn("day", utc_day(F.col("event_timestamp")))
    dep = F.when(_is_deposit(), F.col("amount"))
    wd = F.when(F.col("type").isin(*DEBITS), F.col("amount"))
    d_dec, d_inf = exact_sum_parts(dep)
    w_dec, w_inf = exact_sum_parts(wd)
    n_dec, n_inf = exact_sum_parts(signed_amount())
    return (dated.groupBy("user_id", "day")
            .agg(d_dec.alias("_d"), d_inf.alias("_di"), w_dec.alias("_w"), w_inf.alias("_wi"),
                 n_dec.alias("_n"), n_inf.alias("_ni"), F.count(F.lit(1)).alias("transactions"))
            .select("user_id", "day",
                    combine_parts(F.col("_d"), F.col("_di")).alias("deposits"),
                    combine_parts(F.col("_w"), F.col("_wi")).alias("withdrawals"),
                    combine_parts(F.col("_n"), F.col("_ni")).alias("net"),
                    F.col("transactions").cast("long")))


def daily_close_restatements(clean: DataFrame) -> DataFrame:
    """Customer days whose net movement changed after the day was closed at UTC midnight.

    ``clean`` has the landing instant of each row as ``ingested_at``.  A row is late when it
    landed after the day of its event.  Rows without either time are left out.
    """
    day = utc_day(F.col("event_timestamp"))
    late = utc_day(F.col("ingested_at")) > day
    per_day = (clean.dropna(subset=["event_timestamp", "ingested_at"])
               .groupBy("user_id", day.alias("day"))
               .agg(exact_sum(F.when(~late, signed_amount())).alias("closed_net"),
                    exact_sum(signed_amount()).alias("restated_net"),
                    F.count_if(late).alias("late_rows"),
                    F.max(F.when(late, F.col("ingested_at"))).alias("last_landed_at")))
    return per_day.where("late_rows > 0")


def customer_profile_history(clean: DataFrame) -> DataFrame:
    """Each customer's successive names, banks and accounts, and when each was in force.

    ``clean`` has the landing instant of each row as ``ingested_at``; rows follow each other
    by it (unreadable ones last), then by id.  A profile that returns later is a new version.
    """
    profile = GOLD_KEY[1:]
    arrival = F.struct(F.col("ingested_at").isNull().alias("untimed"), "ingested_at", "transaction_id")
    rows = clean.select("user_id", *profile, "ingested_at", arrival.alias("arrival"),
                        F.lit(1).cast("long").alias("transactions"))
    versions = joined_runs(
        rows, ["user_id"], "ingested_at", "arrival",
        lambda above: reduce(or_, [~F.col(c).eqNullSafe(above(c)) for c in profile]),
        {"arrival": F.min("arrival"), "transactions": F.sum("transactions")} | {c: F.min(c) for c in profile},
        "version")
    following = F.lead("arrival").over(Window.partitionBy("user_id").orderBy("version"))
    return versions.withColumn("following", following).select(
        "user_id", "version", *profile, F.col("arrival.ingested_at").alias("valid_from"),
        F.col("following.ingested_at").alias("valid_to"), F.col("following").isNull().alias("is_current"),
        "transactions")


def currency_mix(clean: DataFrame) -> DataFrame:
    """Per customer and currency: clean rows and money in and out.

    Balances add amounts whatever their currency; a customer with more than one
    currency row here has a balance that mixes units.  ``currencies`` repeats,
    on every row of a customer, how many currencies that customer uses.
    """
    dep = F.when(_is_deposit(), F.col("amount"))
    wd = F.when(F.col("type").isin(*DEBITS), F.col("amount"))
    d_dec, d_inf = exact_sum_parts(dep)
    w_dec, w_inf = exact_sum_parts(wd)
    per = (clean.groupBy("user_id", "currency")
           .agg(F.count(F.lit(1)).alias("transactions"), d_dec.alias("_d"), d_inf.alias("_di"),
                w_dec.alias("_w"), w_inf.alias("_wi")))
    users = per.groupBy("user_id").agg(F.count(F.lit(1)).alias("currencies"))
    return (per.join(users, "user_id")
            .select("user_id", "currency", F.col("transactions").cast("long"),
                    combine_parts(F.col("_d"), F.col("_di")).alias("deposits"),
                    combine_parts(F.col("_w"), F.col("_wi")).alias("withdrawals"),
                    F.col("currencies").cast("long")))
