"""Payments, histories and settlements of clients against plain loops over the same facts."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pytest

from fleetwh.functions.time import OPEN_END
from fleetwh.plans import balances
from fleetwh.plans.dimensions import dim_clients_load
from fleetwh.plans.facts import fact_payments_load, fact_rides_load

HOUR = dt.timedelta(hours=1)
LATE = dt.datetime.max
ABSENT = float("inf")


class Books:
    """What the tables say about clients, worked out one payment and one ride at a time."""

    def __init__(self, rides, payments, versions):
        self.rides, self.payments, self.versions = rides, payments, versions
        of_card = defaultdict(list)
        for v in versions:
            of_card[v.card_num].append(v)
        self.matches = {}
        for p in payments:
            for v in of_card[p.card_num] if p.card_num is not None else ():
                if v.start_dt < p.transaction_dt < v.end_dt:
                    start, end = self.matches.get((p.transaction_id, v.phone_num), (v.start_dt, v.end_dt))
                    self.matches[p.transaction_id, v.phone_num] = min(start, v.start_dt), max(end, v.end_dt)
        self.by_id = {p.transaction_id: p for p in payments}
        self.of_price = defaultdict(list)
        for r in rides:
            self.of_price[r.client_phone_num, r.price_amt].append(r)

    def payment_client_match(self):
        for (i, phone), (start, end) in self.matches.items():
            p = self.by_id[i]
            yield i, phone, p.card_num, p.transaction_dt, p.transaction_amt, start, end

    def unattributed_payments(self):
        matched = {i for i, _ in self.matches}
        return [(p.transaction_id, p.transaction_dt, p.card_num, p.transaction_amt) for p in self.payments if p.transaction_id not in matched]

    def pairs(self):
        """Each payment with each earlier ride of its phones at its amount, and the ride's rank."""
        found = defaultdict(list)
        for i, phone in self.matches:
            p = self.by_id[i]
            found[i] += [r for r in self.of_price[phone, p.transaction_amt] if r.ride_arrival_dt < p.transaction_dt]
        for i, rides in found.items():
            rides.sort(key=lambda r: (r.ride_start_dt or LATE, r.ride_id))
            yield from ((r, self.by_id[i], rank) for rank, r in enumerate(rides, 1))

    def payment_ride_candidates(self):
        for r, p, rank in self.pairs():
            seconds = (p.transaction_dt - r.ride_arrival_dt) // dt.timedelta(seconds=1)
            yield r.ride_id, p.transaction_id, r.client_phone_num, r.price_amt, r.ride_arrival_dt, p.transaction_dt, rank, seconds

    def unpaid_rides(self):
        paid = {r.ride_id for r, _, _ in self.pairs()}
        return [(r.ride_id, r.client_phone_num, r.price_amt, r.ride_arrival_dt, r.ride_start_dt) for r in self.rides if r.ride_id not in paid]

    def rep_clients_hist_load(self):
        entries = defaultdict(list)
        unpaid = {row[0] for row in self.unpaid_rides()}
        for r, p, rank in self.pairs():
            entries[r.client_phone_num].append((r, p, rank))
        for r in self.rides:
            if r.ride_start_dt is None or r.ride_id in unpaid:
                entries[r.client_phone_num].append((r, None, None))
        number = lambda p: ABSENT if p is None else p.transaction_id
        rows = []
        for phone, own in entries.items():
            own.sort(key=lambda e: (e[0].ride_start_dt or LATE, e[0].ride_id, number(e[1])))
            counted = [(n, *e) for n, e in enumerate(own, 1)]
            kept = [e for e in counted if not (e[3] == 2 and e[2].transaction_dt < e[1].ride_arrival_dt + HOUR)]
            amount = lambda r, p: 0 if r.ride_start_dt is None or p is None else p.transaction_amt
            sums, cancelled, spent, debt = {}, 0, Decimal(0), None  # like a sum in SQL, null until some price is known
            for _, r, p, _ in kept:
                cancelled += r.ride_start_dt is None
                spent += amount(r, p)
                owed = r.price_amt if r.ride_start_dt is not None and amount(r, p) == 0 else Decimal(0)
                debt = debt if owed is None else (debt or 0) + owed
                sums[r.ride_start_dt] = cancelled, spent, debt
            kept.sort(key=lambda e: (e[1].ride_arrival_dt, e[1].ride_id, number(e[2])))
            ends = [e[1].ride_arrival_dt for e in kept[1:]] + [OPEN_END]
            rows += [
                ((r.ride_arrival_dt, r.ride_id, number(p)), (phone, n, r.ride_arrival_dt, "N", *sums[r.ride_start_dt], end))
                for (n, r, p, _), end in zip(kept, ends)
            ]
        rows.sort(key=lambda row: row[0])
        return [(*row, i) for i, (_, row) in enumerate(rows, 1)]

    def client_current_balance(self):
        last = {row[0]: row for row in self.rep_clients_hist_load()}
        return [(phone, n, cancelled, spent, debt, at) for phone, n, at, _, cancelled, spent, debt, _, _ in last.values()]

    def top_debtors(self):
        debts = sorted((-row[4], row[0]) for row in self.client_current_balance() if row[4])
        return [(i, phone, -debt) for i, (debt, phone) in enumerate(debts[:100], 1)]

    def payment_delay_profile(self):
        delays = defaultdict(list)
        for r, p, rank in self.pairs():
            if rank == 1:
                delays[r.client_phone_num, p.transaction_dt.date()].append((p.transaction_dt - r.ride_arrival_dt) // dt.timedelta(seconds=1))
        return [(*key, len(d), min(d), max(d), sum(d), sum(s < 3600 for s in d)) for key, d in delays.items()]

    def ride_payment_settlement(self):
        phone_of = {}
        for (i, phone), (start, _) in sorted(self.matches.items(), key=lambda m: m[0], reverse=True):
            if i not in phone_of or start >= phone_of[i][0]:
                phone_of[i] = start, phone
        waiting = {r.ride_id: r for r in self.rides if r.ride_start_dt is not None}
        for p in sorted(self.payments, key=lambda p: (p.transaction_dt, p.transaction_id)):
            _, phone = phone_of.get(p.transaction_id, (None, None))
            fits = [
                r for r in self.of_price[phone, p.transaction_amt]
                if phone is not None and r.ride_id in waiting and r.ride_arrival_dt < p.transaction_dt
            ]
            r = min(fits, key=lambda r: (r.ride_start_dt, r.ride_id), default=None)
            if r is None:
                yield None, p.transaction_id, phone, p.transaction_amt, None, p.transaction_dt, "unapplied"
            else:
                del waiting[r.ride_id]
                yield r.ride_id, p.transaction_id, phone, r.price_amt, r.ride_arrival_dt, p.transaction_dt, "settled"
        for r in waiting.values():
            yield r.ride_id, None, r.client_phone_num, r.price_amt, r.ride_arrival_dt, None, "open"

    def unapplied_payment_causes(self):
        rows = list(self.ride_payment_settlement())
        settled = {row[0] for row in rows if row[6] == "settled"}
        cards = {v.card_num for v in self.versions}
        own = defaultdict(list)
        for r in self.rides:
            own[r.client_phone_num].append(r)
        for _, i, phone, amount, _, at, status in rows:
            if status != "unapplied":
                continue
            earlier = [r for r in own[phone] if r.ride_arrival_dt < at] if phone is not None else []
            r = max(earlier, key=lambda r: (r.ride_arrival_dt, r.ride_id), default=None)
            difference = None if r is None or r.price_amt is None else amount - r.price_amt
            if phone is None:
                cause = "card_not_current" if self.by_id[i].card_num in cards else "card_unknown"
            elif r is None:
                cause = "no_ride"
            elif r.ride_start_dt is None:
                cause = "cancelled"
            elif r.ride_id in settled:
                cause = "settled"
            else:
                cause = "no_price" if difference is None else "underpaid" if difference < 0 else "overpaid"
            yield i, at, phone, amount, r and r.ride_id, difference, cause
_books = {}


def books(spark, folder):
    if folder not in _books:
        _books[folder] = Books(*(load(spark, folder).collect() for load in (fact_rides_load, fact_payments_load, dim_clients_load)))
    return _books[folder]


def random_tables(spark, seed, minutes):
    """Made-up rides and payments with few times, prices and phones, so that most of them tie: as tables and as plain rows."""
    rng = random.Random(seed)
    minute = lambda most: dt.datetime(2024, 1, 5, 10) + dt.timedelta(minutes=rng.randrange(most))
    price = lambda: rng.choice([None, Decimal("1.00"), Decimal("2.00")])
    rides = [(i, minute(minutes * 2 // 3), rng.choice([None, minute(minutes)]), price(), rng.choice("ab")) for i in range(300)]
    payments = [(i, minute(minutes), rng.choice("ABC"), price() or Decimal("3.00")) for i in range(300)]
    versions = [(card.lower(), card, dt.datetime(2024, 1, 1), OPEN_END) for card in "AB"] + [("b", "A", dt.datetime(2024, 1, 2), OPEN_END)]
    tables = [
        (rides, "ride_id long, ride_arrival_dt timestamp_ntz, ride_start_dt timestamp_ntz, price_amt decimal(12,2), client_phone_num string"),
        (payments, "transaction_id long, transaction_dt timestamp_ntz, card_num string, transaction_amt decimal(12,2)"),
        (versions, "phone_num string, card_num string, start_dt timestamp_ntz, end_dt timestamp_ntz"),
    ]
    as_rows = lambda rows, schema: [SimpleNamespace(**dict(zip((c.split()[0] for c in schema.split(", ")), r))) for r in rows]
    return [spark.createDataFrame(*t) for t in tables], Books(*(as_rows(*t) for t in tables))


def test_last_ride_whose_later_payment_is_dropped(spark):
    # Made up for the test: the last ride is the second candidate of the payment with the largest id.
    at = lambda hour, minute=0: dt.datetime(2024, 1, 5, hour, minute)
    one = Decimal("1.00")
    rides = [(1, at(10), at(10, 5), one, "a"), (2, at(12), at(12, 5), one, "a")]
    payments = [(7, at(15), "A", one), (9, at(12, 30), "A", one)]
    facts = spark.createDataFrame(
        rides, "ride_id long, ride_arrival_dt timestamp_ntz, ride_start_dt timestamp_ntz, price_amt decimal(12,2), client_phone_num string"
    )
    matches = spark.createDataFrame(
        [(i, "a", card, when, amount) for i, when, card, amount in payments],
        "transaction_id long, phone_num string, card_num string, transaction_dt timestamp_ntz, transaction_amt decimal(12,2)",
    )
    found = balances.client_balances(facts, matches).collect()
    assert [tuple(r) for r in found] == [("a", 3, 0, Decimal("3.00"), Decimal("0.00"), at(12))]
