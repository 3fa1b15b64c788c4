"""Features for a fraud model: what was known of a customer just before each transaction.

Only rows with a strictly earlier event time count, so rows of equal time don't see each other
and later events never change a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import amount_parts, combine_parts
from ..functions.times import MICROS_PER_SECOND
from .sequence import sums_before

HOUR, WEEK = 3_600, 7 * 86_400


def fraud_model_features(clean: DataFrame) -> DataFrame:
    """One row per clean transaction with an event time, over its customer's earlier ones.

    ``count_1h``, ``count_7d``, ``amount_7d`` and ``same_amount_7d`` look back an hour or seven
    days, bounds included.  ``amount_ratio`` is the amount over the mean of those seven days, and
    null without any.  ``seconds_since_previous`` and ``new_channel`` look at the whole history.

    ``clean`` is read several times; pass a stored table.
    """
    rows = (clean.where(F.col("event_timestamp").isNotNull())
            .select("transaction_id", "user_id", "event_timestamp", "amount", "channel"))
    exact, huge = amount_parts(F.col("amount"))
    one = F.lit(1).cast("long")
    by_user = sums_before(rows, ["user_id"], "transaction_id", "event_timestamp",
                          {"1h": HOUR, "7d": WEEK}, {"count": one, "exact": exact, "huge": huge})
    by_amount = sums_before(rows, ["user_id", "amount"], "transaction_id", "event_timestamp",
                            {"7d": WEEK}, {"same_amount": one}).select("transaction_id", "same_amount_7d")
    channels = rows.groupBy("user_id", "channel").agg(F.min("event_timestamp").alias("first_used"))
    known = (rows.alias("r").join(channels.alias("c"), (F.col("r.user_id") == F.col("c.user_id"))
                                  & F.col("r.channel").eqNullSafe(F.col("c.channel")))
             .select("r.*", (F.col("first_used") == F.col("event_timestamp")).alias("new_channel")))
    none = F.lit(0).cast("long")
    count, total = F.coalesce("count_7d", none), combine_parts(F.col("exact_7d"), F.col("huge_7d"))
    since = F.unix_micros("event_timestamp") - F.unix_micros("previous")
    return (known.join(by_user, "transaction_id").join(by_amount, "transaction_id").select(
        "transaction_id", "user_id", "event_timestamp", "amount",
        F.coalesce("count_1h", none).alias("count_1h"), count.alias("count_7d"), total.alias("amount_7d"),
        F.when(count > 0, F.col("amount") / (total / count)).alias("amount_ratio"),
        F.coalesce("same_amount_7d", none).alias("same_amount_7d"),
        (since / F.lit(MICROS_PER_SECOND)).alias("seconds_since_previous"), "new_channel"))
