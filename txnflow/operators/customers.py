"""Real customers behind user ids and accounts.

A customer who registers again gets a new user id or a new account, and ids arrive in several
spellings.  Rows that share either mark belong together, and so do rows linked through any
chain of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import saved
from .balances import finish_partials, partial_sums, rolled_up

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def user_mark(user_id: Column) -> Column:
    """A user id without surrounding spaces and ASCII capitals; null if nothing is left."""
    return F.nullif(F.translate(F.trim(user_id), _CAPITALS, _SMALL), F.lit(""))


def account_mark(bank: Column, number: Column) -> Column:
    """Bank and account number as one exact text; null if either is missing or empty."""
    return F.when((bank != "") & (number != ""), F.concat(F.length(bank).cast("string"), F.lit(":"), bank, number))


def linked(edges: DataFrame) -> DataFrame:
    """Each node of ``edges(a, b)`` with the smallest node it is linked to, as ``node, root``.

    Nodes are hung under the smallest neighbour they know, larger neighbours first and then
    smaller ones, until nothing moves.  Every step is an aggregation that combines before the
    shuffle and a join, so a node with very many neighbours meets no task as a whole; chains
    shrink by a constant factor per round.  Each round is stored, and only its checksum
    reaches the driver.
    """
    hung = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = hung.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return hung
        seen = state
        both = hung.unionByName(hung.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = (both.where("root >= node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        larger = saved(larger, "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root <> least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        hung = saved(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")


def consolidated_balances(clean: DataFrame) -> DataFrame:
    """One balance per real customer, over all rows linked by user id or account.

    ``customer_id`` is the smallest of the customer's user ids, null if there is none;
    ``user_ids`` and ``accounts`` count the distinct marks.  A row without any mark is a
    customer of its own.
    """
    user, account = user_mark(F.col("user_id")), account_mark(F.col("bank"), F.col("account_number"))
    marked = clean.withColumns({"user": user, "account": account}).withColumn(
        "alone", F.when(F.col("user").isNull() & F.col("account").isNull(), F.col("transaction_id")))
    # Few rows per customer are left after this step, however many transactions there are.
    parts = saved(marked.groupBy("user", "account", "alone").agg(
        *partial_sums(), F.min("transaction_id").alias("first_transaction_id")), "customer-parts")
    user_node, account_node = F.concat(F.lit("u"), "user"), F.concat(F.lit("a"), "account")
    roots = linked(parts.select(F.coalesce(user_node, account_node).alias("a"), F.coalesce(account_node, user_node).alias("b"))
                   .where("a is not null"))
    node = F.coalesce(user_node, account_node, F.concat(F.lit("t"), "alone"))
    customers = (parts.withColumn("node", node).join(roots, "node", "left")
                 .groupBy(F.coalesce("root", "node").alias("customer"))
                 .agg(*rolled_up(), F.min("first_transaction_id").alias("first_transaction_id"),
                      F.min("user").alias("customer_id"), F.count_distinct("user").alias("user_ids"),
                      F.count_distinct("account").alias("accounts")))
    return finish_partials(customers, ["first_transaction_id", "customer_id", "user_ids", "accounts"])
