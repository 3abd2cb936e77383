"""Properties of lot settlement on generated rows: batches in arrival order equal one pass, lot
totals equal the settled net, and numbers per merchant run 1..n."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators import lots as L

NOW = dt.datetime(2024, 7, 1)
SCHEMA = "arrival_seq bigint, transaction_id bigint, parcel_number int, net_amount decimal(21,6), payday date, tax_type_id int, company_id bigint"

arrival = st.tuples(
    st.integers(1, 3),  # merchant
    st.integers(1, 2),  # payout mode
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 10_000_000)), min_size=1, max_size=4),  # (day offset, micros)
)


@settings(max_examples=10, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=8), st.integers(0, 8))
def test_two_batches_equal_one_pass(spark, arrivals, cut):
    rows = []
    for seq, (merchant, mode, parcels) in enumerate(arrivals, 1):
        for parcel, (offset, micros) in enumerate(parcels, 1):
            day = dt.date(2024, 3, 1) + dt.timedelta(days=offset)
            rows.append((seq, seq, parcel, Decimal(micros) / Decimal(1_000_000), day, mode, merchant))
    eligible = spark.createDataFrame(rows, SCHEMA)
    one = L.settle_installments(eligible, None, NOW)
    first = L.settle_installments(eligible.where(F.col("arrival_seq") <= cut), None, NOW)
    two = L.settle_installments(eligible.where(F.col("arrival_seq") > cut), first if cut > 0 else None, NOW)
    assert sorted(one.collect()) == sorted(two.collect())
    total = sum(r[3] for r in rows)
    assert one.agg(F.sum("amount")).first()[0] == total
    numbers = {}
    for r in one.collect():
        numbers.setdefault(r.company_id, []).append(r.number)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values())
