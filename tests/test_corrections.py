"""Hand-built cases for lot corrections, repeated payouts, account statements and the rate audit."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, RATE
from ledgerflow.operators import corrections as C
from ledgerflow.operators import history as H
from ledgerflow.operators import lots as L
from ledgerflow.operators import reports as R
from ledgerflow.plans import settlement, storage
from ledgerflow.sources.tables import SCHEMAS, Tables
from tests.comparing import spark_rows

MAY = date(2024, 5, 1)


def test_late_authorization_is_added_and_cancellation_withdrawn(spark):
    """Transaction 1 was settled and stays, 2 was authorized late, 3 was cancelled after settlement, 4 never authorized."""
    priced = spark.createDataFrame(
        [(i, i, Decimal(10**i), MAY, 1) for i in (1, 2, 3, 4)], f"arrival_seq long, transaction_id long, net_amount {MONEY}, payday date, tax_type_id int"
    )
    links = spark.createDataFrame([(i, 7) for i in (1, 2, 3, 4)], "transaction_id long, company_id long")
    statuses = spark.createDataFrame([(1, 1, 6), (2, 2, 1), (3, 2, 6), (4, 3, 6), (5, 3, 7)], "transaction_status_id long, transaction_id long, status_id int")
    log = spark.createDataFrame([(1, 6), (2, 1), (3, 6)], "arrival_seq long, status_id int")
    lots = L.corrected_lots(L.settled_and_due(priced, links, statuses, log)).collect()
    assert [tuple(map(int, row[2:])) for row in lots] == [(1010, 100, 1000, 110)]


def test_correction_applies_once(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    folder = tempfile.mkdtemp(prefix="corrections-")
    first = settlement.correct_lots(spark, tables, folder, "may")
    again = settlement.correct_lots(spark, tables, folder, "may")
    assert all(again[name].inputFiles() == first[name].inputFiles() for name in first)
    lots = settlement.settle_installments(spark, f"{data_root}/sf0.001").where("amount <> 0")
    corrected = first["amounts"].where("corrected_amount <> 0")
    assert spark_rows(lots.select("company_id", "schedule_date", "amount")) == spark_rows(corrected.select("company_id", "payday", "corrected_amount"))
    # The links afterwards carry exactly what the corrected lots pay.
    linked = first["links"].join(first["changes"], ["company_lote_id", "transaction_installment_id"]).groupBy("company_lote_id").agg(F.sum("net_amount").cast(MONEY).alias("amount"))
    assert spark_rows(linked.where("amount <> 0")) == spark_rows(first["lots"].where("amount <> 0").select("company_lote_id", "amount"))


def test_corrections_keep_numbers_and_add_lots_after_them(spark):
    """Merchant 7 was paid on May 1 and 3; May 2 is due late, and what May 3 paid was cancelled."""
    rows = [("a", 1, 1, True, True, 10), ("b", 2, 2, False, True, 20), ("c", 3, 3, True, False, 30), ("d", 4, 1, False, True, 40)]
    marked = spark.createDataFrame(
        [(i, a, a, None, 7, MAY.replace(day=day), s, d, Decimal(n), 1) for i, a, day, s, d, n in rows],
        f"transaction_installment_id string, arrival_seq long, transaction_id long, parcel_number int, company_id long, payday date, settled boolean, due boolean, net_amount {MONEY}, tax_type_id int",
    )
    lots = C.numbered_lots(marked, datetime(2024, 7, 1))
    assert {(r.number, r.schedule_date.day, int(r.amount)) for r in lots.collect()} == {(1, 1, 50), (2, 3, 0), (3, 2, 20)}
    changes = {(r.transaction_installment_id, r.company_lote_id, r.change) for r in C.corrected_links(marked, lots).collect()}
    assert changes == {("a", "7:1", "kept"), ("b", "7:3", "added"), ("c", "7:2", "withdrawn"), ("d", "7:1", "added")}


def test_debts_are_carried_into_later_payouts(spark):
    """Merchant 7 owes 100 and gets 30, 50 and 60; merchant 8 is owed 5 and gets it at once; merchant 9 owes from an earlier run."""
    june, july = date(2024, 6, 1), date(2024, 7, 1)
    rows = [(7, june, 100, 0), (7, july, 0, 30), (7, date(2024, 7, 2), 0, 50), (7, date(2024, 7, 9), 0, 60), (8, june, 10, 15), (9, july, 0, 4)]
    wide = "decimal(38,6)"
    amounts = spark.createDataFrame([(c, d, Decimal(s), Decimal(n)) for c, d, s, n in rows], f"company_id long, payday date, settled_amount {wide}, corrected_amount {wide}")
    debts = spark.createDataFrame([(9, Decimal(-3))], f"company_id long, carried_out {wide}")
    got = C.carry_forward(amounts, july, debts).orderBy("company_id", "payday").collect()
    assert [(r.company_id, *map(int, r[2:])) for r in got] == [
        (7, -100, 30, 0, -70), (7, -70, 50, 0, -20), (7, -20, 60, 40, 0), (8, 5, 0, 5, 0), (9, -3, 4, 1, 0)
    ]


def test_a_published_settlement_is_found_by_name_and_not_doubled(spark, data_root, tmp_path):
    folder = f"{tmp_path}/published"
    first = spark_rows(settlement.publish_settlement(spark, f"{data_root}/sf0.001", folder))
    assert spark_rows(settlement.publish_settlement(spark, f"{data_root}/sf0.001", folder)) == first
    totals = {row[0]: row for row in first}
    assert set(totals) == {"installments", "lots", "links", "rejects", "transactions"} and totals["lots"][3] == totals["links"][3]
    assert all(spark.read.parquet(f"{folder}/{name}").count() == row[2] for name, row in totals.items())


def test_a_table_that_a_failed_run_left_is_published_beside_it(spark, tmp_path):
    (tmp_path / "lots").mkdir()
    path = storage.publish(spark.range(3), str(tmp_path), "lots")
    assert path.startswith(f"{tmp_path}/lots-") and storage.publish(spark.range(5), str(tmp_path), "lots") == path


def test_repeated_payouts_count_deliveries_and_ignore_null_amounts(spark):
    rows = [(1, 1, 1, 5), (1, 1, 2, 7), (1, 2, 1, 5), (2, None, 3, None), (2, None, 3, None), (3, 1, 4, 2), (3, 1, 4, None)]
    eligible = spark.createDataFrame(
        [(t, p, a, 7, None if n is None else Decimal(n)) for t, p, a, n in rows],
        f"transaction_id long, parcel_number int, arrival_seq long, company_id long, net_amount {MONEY}",
    )
    found = R.repeated_payouts(eligible).orderBy("transaction_id").collect()
    assert [(r[0], r[1], r.payouts, r.deliveries, int(r.paid), int(r.excess)) for r in found] == [(1, 1, 2, 2, 12, 5), (2, None, 2, 1, 0, 0), (3, 1, 2, 1, 2, 0)]


def test_account_statement_carries_the_balance_to_zero(spark):
    eligible = spark.createDataFrame(
        [(7, date(2024, 1, 31), date(2024, 3, 1), Decimal(100), Decimal(98)), (7, date(2024, 1, 2), date(2024, 1, 30), Decimal(50), Decimal(49)),
         (7, date(2024, 2, 2), date(2024, 4, 2), None, None)],
        f"company_id long, txn_day date, payday date, amount {MONEY}, net_amount {MONEY}",
    )
    rows = R.merchant_account_statement(eligible).orderBy("month").collect()
    assert [(r.month.month, *map(int, r[2:])) for r in rows] == [(1, 0, 150, 3, 49, 98), (3, 98, 0, 0, 98, 0)]


def _event(seq, at, before, after):
    def image(rate):
        return None if rate is None else {"company_id": 7, "tax_id": 1, "percentage": Decimal(rate)}

    return (seq, "company_tax", "update", at, image(before), image(after))


@pytest.mark.parametrize(("day", "logged"), [(1, None), (3, 2), (5, 3), (7, 3), (9, None)])
def test_greatest_sequence_so_far_decides_the_rate(spark, day, logged):
    """Event 2 carries a later time than event 3, and event 4 deletes the rate."""
    moments = {1: 2, 3: 4, 2: 6, 4: 8}
    events = [(1, None, 2), (3, 2, 3), (2, 2, 9), (4, 3, None)]
    feed = spark.createDataFrame([_event(s, datetime(2024, 5, moments[s]), b, a) for s, b, a in events], SCHEMAS["db_change"])
    terms = spark.createDataFrame([(1, 7, 1, Decimal(5))], f"transaction_id long, company_id long, tax_id int, tax {RATE}")
    txns = spark.createDataFrame([(1, 1, None, Decimal(200), datetime(2024, 5, day))], f"transaction_id long, transaction_type_id long, number_installments int, amount {MONEY}, date timestamp_ntz")
    statuses = spark.createDataFrame([(1, 1, 6)], "transaction_status_id long, transaction_id long, status_id int")
    for hot in ([], [7]):
        found = R.charged_rate_audit(terms, txns, statuses, H.rate_periods(feed), hot).collect()
        assert [(int(r.logged_rate), int(r.fee_difference)) for r in found] == ([] if logged is None else [(logged, 2 * (5 - logged))])
