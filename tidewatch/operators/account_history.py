"""What was known of an account at the time of each of its transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timelines import totals_before


def account_history(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Per ``txn_id`` the account's transactions in the ``hours`` before it and
    the mean amount of all earlier ones.

    Only strictly earlier transactions count, so nothing looks ahead.  Null, NaN
    and infinite amounts are left out of the mean, which is null if none remain.

    Each transaction asks for the totals before it and before the start of its
    window; the difference is the count inside, without comparing rows in pairs."""
    amount = F.col("transaction_amount")
    finite = F.abs(amount) < float("inf")
    moment = F.col("event_time")
    own = F.struct(moment.alias("at"), F.lit(1).alias("sign"), F.lit(1).alias("n"),
                   F.when(finite, amount).alias("amount"), finite.cast("int").alias("amounts"))
    start = F.struct((moment - F.expr(f"INTERVAL {hours} HOURS")).alias("at"), F.lit(-1).alias("sign"), F.lit(0).alias("n"),
                     F.lit(None).cast("double").alias("amount"), F.lit(0).alias("amounts"))
    asked = (transactions.dropDuplicates(["txn_id"])
             .select("txn_id", "account_id", "event_time", F.inline(F.array(own, start))))
    seen = totals_before(asked, ["account_id"], "at", ["n", "amount", "amounts"])
    here = F.col("sign") == 1
    return (seen.groupBy("txn_id", "account_id", "event_time")
            .agg(F.sum(F.col("sign") * F.col("before_n")).alias("recent"),
                 F.max(F.when(here, F.col("before_amount"))).alias("total"), F.max(F.when(here, F.col("before_amounts"))).alias("amounts"))
            .select("txn_id", "account_id", "event_time", F.col("recent").alias(f"transactions_last_{hours}h"),
                    F.try_divide("total", "amounts").alias("average_transaction_amount")))
