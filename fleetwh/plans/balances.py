"""Clients' current balances, the largest debts, and how late clients pay.

The history report has a row for every ride with every later payment of its
price. These reports need only its last row per client, or a payment's first
ride, so they count these rows and don't pair rides with payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwh.functions.time import seconds_between
from fleetwh.operators.lineage import materialize
from fleetwh.plans.clients import payment_client_match_load
from fleetwh.plans.facts import client_rides
from fleetwh.plans.history_rows import count_history_rows, first_candidates, rides_meet_payments

#: A client's rides are spread over so many parts before they meet its last row.
_PARTS = 16


def client_balances(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Each phone's running totals as of its latest arrival, as its last row in the client history has them."""
    matches = materialize(matches)
    rides, dropped = count_history_rows(facts, matches)
    last = rides.where("rows > dropped").groupBy("phone_num").agg(
        F.max_by(F.struct(*rides.drop("phone_num").columns), F.struct("ride_arrival_dt", "ride_id")).alias("last")
    )
    last = materialize(last)

    # Where payments of the last ride were dropped, its last row is that of the last payment kept.
    trimmed = last.where("not last.alone and last.dropped > 0").select("phone_num", "last.amount", "last.ride_id", "last.ride_arrival_dt")
    payments = matches.select("phone_num", F.col("transaction_amt").alias("amount"), "transaction_id", "transaction_dt")
    last_kept = (
        trimmed.join(payments, ["phone_num", "amount"]).where("ride_arrival_dt < transaction_dt")
        .join(dropped, ["ride_id", "transaction_id"], "left_anti")
        .groupBy("ride_id").agg(F.max("transaction_id").alias("last_kept"))
    )
    after = dropped.join(last_kept, "ride_id").where("transaction_id > last_kept").groupBy("ride_id").agg(F.count("*").alias("after"))
    last = last.join(after.withColumnRenamed("ride_id", "_ride"), F.col("last.ride_id") == F.col("_ride"), "left").select(
        F.col("phone_num").alias("_phone"), "last", (F.col("last.rows") - F.coalesce("after", F.lit(0))).alias("own_rows"),
        F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_part"),
    )

    place = lambda of: F.struct(*(F.col(of + c) for c in ("cancelled", "ride_start_dt", "ride_id")))
    summed = F.col("last.cancelled") | (F.col("ride_start_dt") <= F.col("last.ride_start_dt"))
    money = F.lit(0).cast("decimal(12,2)")
    kept = F.col("rows") - F.col("dropped")
    spent = F.when(F.col("cancelled") | F.col("alone"), money).otherwise(F.col("amount") * kept)
    owed = F.when(~F.col("cancelled") & F.col("alone"), F.col("amount")).otherwise(money)
    same = F.col("phone_num").eqNullSafe(F.col("_phone")) & (F.pmod("ride_id", F.lit(_PARTS)) == F.col("_part"))
    return rides.join(last, same).groupBy("phone_num").agg(
        (F.sum(F.when(place("") < place("last."), F.col("rows")).otherwise(0)) + F.max("own_rows")).alias("rides_cnt"),
        F.sum(F.when(summed & F.col("cancelled"), kept).otherwise(0)).alias("cancelled_cnt"),
        F.sum(F.when(summed, spent)).cast("decimal(22,2)").alias("spent_amt"),
        F.sum(F.when(summed & (kept > 0), owed)).cast("decimal(22,2)").alias("debt_amt"),
        F.max("last.ride_arrival_dt").alias("last_start_dt"),
    )


def top_by_debt(balances: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` largest positive debts, ties by phone; a top-k, not a sort of all rows."""
    top = balances.where(F.col("debt_amt") > 0).orderBy(F.col("debt_amt").desc(), F.col("phone_num")).limit(limit)
    # The window below sees at most ``limit`` rows.
    w = Window.orderBy(F.col("debt_amt").desc(), F.col("phone_num"))
    return top.select(F.row_number().over(w).alias("debt_rank"), "phone_num", "debt_amt")


def delay_profile(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Per phone and payment day: payments with a candidate ride, and the delay
    from the first-ranked ride's arrival to the payment (min, max, sum, and how
    many under one hour, the window of the rule that drops second candidates)."""
    first = first_candidates(rides_meet_payments(facts, matches)).where("match_rank = 1")
    delay = seconds_between("ride.ride_arrival_dt", "transaction_dt")
    return first.groupBy("phone_num", F.to_date("transaction_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("payments_cnt"),
        F.min(delay).alias("delay_min"),
        F.max(delay).alias("delay_max"),
        F.sum(delay).alias("delay_sum"),
        F.count(F.when(delay < 3600, 1)).alias("under_hour_cnt"),
    )


# --- jobs over a source folder ----------------------------------------------

def client_current_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's latest running totals: rides, cancellations, spend and debt."""
    return client_balances(client_rides(spark, source_dir), payment_client_match_load(spark, source_dir))


def top_debtors(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """The clients with the largest current debt."""
    return top_by_debt(client_current_balance(spark, source_dir), limit)


def payment_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after arrival each client's rides are paid, per payment day."""
    return delay_profile(client_rides(spark, source_dir), payment_client_match_load(spark, source_dir))
