"""Settling rides with payments one to one.

The client history lets a payment count for every earlier ride at its price,
which overstates what was spent. Here each payment settles one ride: the
earliest started one that waits for this amount. What is left over are open
rides, and payments that settle nothing, each with its likely cause.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwh.functions.time import micros_between, open_end
from fleetwh.operators.lineage import materialize
from fleetwh.operators.row_streams import map_key_runs
from fleetwh.operators.temporal import asof_join
from fleetwh.plans.clients import payment_client_match
from fleetwh.plans.dimensions import dim_clients_load
from fleetwh.plans.facts import client_rides, fact_payments_load

SETTLEMENT_SCHEMA = (
    "ride_id bigint, transaction_id bigint, phone_num string, amount decimal(12,2), "
    "ride_arrival_dt timestamp_ntz, transaction_dt timestamp_ntz, status string"
)


def payers(matches: DataFrame) -> DataFrame:
    """``transaction_id, phone_num``: of the phones a payment matches, the one whose card version
    started last, then the smallest number."""
    latest_first = F.struct(micros_between("start_dt", open_end()), "phone_num")
    return matches.groupBy("transaction_id").agg(F.min(latest_first)["phone_num"].alias("phone_num"))


def _take_turns(run: Iterator[tuple]) -> Iterator[tuple]:
    """Settle the rides of one phone at one price; only rides still open are kept."""
    waiting: list[tuple] = []
    phone = amount = None
    for phone, amount, at, is_ride, number, start in run:
        if is_ride:
            heapq.heappush(waiting, (start, number, at))
        elif waiting:
            _, ride, arrival = heapq.heappop(waiting)
            yield ride, number, phone, amount, arrival, at, "settled"
        else:
            yield None, number, phone, amount, None, at, "unapplied"
    for _, ride, arrival in waiting:
        yield ride, None, phone, amount, arrival, None, "open"


def settle_rides(facts: DataFrame, payments: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per settled pair, open ride and unapplied payment.

    Payments take their turn by time, then id. Each settles, among the started
    rides of its phone at exactly its amount that arrived before it and are
    still open, the one that started first (then the smallest id).

    Rides and payments of one phone at one price pass a task in time order, with
    the open rides in a heap. So a busy phone is spread over its prices, and no
    ride meets more than one payment.
    """
    rides = facts.where("ride_start_dt is not null").select(
        F.col("client_phone_num").alias("phone_num"), F.col("price_amt").alias("amount"), F.col("ride_arrival_dt").alias("at"),
        F.lit(True).alias("is_ride"), F.col("ride_id").alias("number"), F.col("ride_start_dt").alias("start"),
    )
    paid = payments.join(payers(matches), "transaction_id", "left").select(
        "phone_num", F.col("transaction_amt").alias("amount"), F.col("transaction_dt").alias("at"),
        F.lit(False).alias("is_ride"), F.col("transaction_id").alias("number"), F.lit(None).cast("timestamp_ntz").alias("start"),
    )
    entries = rides.unionByName(paid)
    can_match = "phone_num is not null and amount is not null"
    # At one time payments come first: a ride must have arrived before its payment.
    queues = entries.where(can_match).repartition("phone_num", "amount").sortWithinPartitions(
        "phone_num", "amount", "at", "is_ride", "number"
    )
    of_ride = lambda value: F.when(F.col("is_ride"), F.col(value))
    of_payment = lambda value: F.when(~F.col("is_ride"), F.col(value))
    unmatched = entries.where(f"not ({can_match})").select(
        of_ride("number").alias("ride_id"), of_payment("number").alias("transaction_id"), "phone_num", "amount",
        of_ride("at").alias("ride_arrival_dt"), of_payment("at").alias("transaction_dt"),
        F.when(F.col("is_ride"), "open").otherwise("unapplied").alias("status"),
    )
    return map_key_runs(queues, 2, _take_turns, SETTLEMENT_SCHEMA).unionByName(unmatched)


def payment_causes(settlement: DataFrame, facts: DataFrame, payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Why each unapplied payment settles nothing, judged by its phone's latest ride before it.

    The first cause that holds: the card is in no client's history, or was
    nobody's at the time; the phone had no ride yet; the ride was cancelled, is
    settled by another payment, or has no price; else the amount is too small or too large.
    """
    settlement = materialize(settlement)
    known = clients.where("card_num is not null").select("card_num", F.lit(True).alias("_known")).distinct()
    unapplied = (
        settlement.where("status = 'unapplied'").select("transaction_id", "transaction_dt", "phone_num", "amount")
        .join(payments.select("transaction_id", "card_num"), "transaction_id").join(known, "card_num", "left")
    )
    attributed = F.col("phone_num").isNotNull()
    with_ride = asof_join(
        unapplied.where(attributed), facts.where("client_phone_num is not null"),
        point_keys=["phone_num"], mark_keys=["client_phone_num"],
        point_time="transaction_dt", mark_time="ride_arrival_dt",
        payload=["ride_id", "price_amt", "ride_start_dt"], name="_ride",
        strict=True, mark_tie_order=[("ride_id", "asc")],
    )
    settled = settlement.where("status = 'settled'").select("ride_id", F.lit(True).alias("_settled"))
    rows = (
        with_ride.select("*", "_ride.*").drop("_ride")
        .unionByName(unapplied.where(~attributed), allowMissingColumns=True)
        .join(settled, "ride_id", "left")
        .withColumn("difference", (F.col("amount") - F.col("price_amt")).cast("decimal(13,2)"))
    )
    cause = (
        F.when(~attributed & F.col("_known").isNull(), "card_unknown")
        .when(~attributed, "card_not_current")
        .when(F.col("ride_id").isNull(), "no_ride")
        .when(F.col("ride_start_dt").isNull(), "cancelled")
        .when(F.col("_settled"), "settled")
        .when(F.col("price_amt").isNull(), "no_price")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return rows.select("transaction_id", "transaction_dt", "phone_num", "amount", "ride_id", "difference", cause.alias("cause"))


# --- jobs over a source folder ----------------------------------------------

def _settled_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    facts = materialize(client_rides(spark, source_dir))
    payments = materialize(fact_payments_load(spark, source_dir).drop("source_file"))
    clients = materialize(dim_clients_load(spark, source_dir))
    return settle_rides(facts, payments, payment_client_match(payments, clients)), facts, payments, clients


def ride_payment_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides settled with payments one to one, open rides and unapplied payments."""
    return _settled_tables(spark, source_dir)[0]


def unapplied_payment_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely cause of every payment that settles no ride."""
    return payment_causes(*_settled_tables(spark, source_dir))
