"""Hand-built cases for late, split, out-of-order and extreme input."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import dates, numerals
from ledgerflow.operators import lots as L
from ledgerflow.operators import pricing as P
from ledgerflow.operators import trades as TR
from ledgerflow.plans import export, settlement
from ledgerflow.sources.tables import SCHEMAS, Tables
from ledgerflow.streaming import jobs
from tests.comparing import spark_rows

NOW = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_rate_event_months_late_is_logged_once(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="late-")
    row = Tables(spark, tables_dir).db_change.where("source_table = 'company_tax' AND op = 'update'").limit(1)
    moments = [datetime(2024, 6, 1), datetime(2024, 6, 20), datetime(2024, 4, 1), datetime(2024, 6, 20)]
    for i, (seq, at) in enumerate(zip([10, 11, 12, 11], moments, strict=True)):
        changed = row.withColumns({"change_seq": F.lit(seq).cast("long"), "changed_at": dates.ntz(at)})
        changed.coalesce(1).write.parquet(f"{folder}/feed/{i}")
    source = spark.readStream.schema(SCHEMAS["db_change"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/feed/*")
    jobs.rate_history_stream(source, f"{folder}/job")
    assert sorted(r.change_seq for r in jobs.logged_rate_history(spark, f"{folder}/job").collect()) == [10, 11, 12]


def test_arrival_split_over_two_batches_is_stored_whole(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = t.installment_in.dropDuplicates()
    odd = F.coalesce(F.col("parcel_number"), F.lit(0)) % 2 == 1
    store = settlement.SettlementStore(spark, tempfile.mkdtemp(prefix="split-"), t)
    store.settle_batch(1, rows.where(odd))
    store.settle_batch(3, rows.where(~odd).unionByName(rows.where(odd)))
    columns = P.PRICED_COLUMNS
    assert spark_rows(store.installments().select(*columns)) == spark_rows(settlement.priced(spark, tables_dir).select(*columns))
    with pytest.raises(ValueError, match="never settled"):
        store.settle_batch(2, rows)


def test_new_checkpoint_on_old_state_fails(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="reset-")
    store = settlement.SettlementStore(spark, f"{folder}/state", Tables(spark, tables_dir))
    store.settle_batch(1, store.tables.installment_in.limit(5))
    source = spark.readStream.schema(SCHEMAS["installment_in"]).parquet(f"{tables_dir}/{{installment_in.parquet}}")
    with pytest.raises(RuntimeError, match="no checkpoint"):
        jobs.settlement_stream(source, store.tables, folder)


def _priced(spark, rows):
    """Priced rows of one merchant: (arrival, parcel, payday, moved)."""
    one = Decimal(1)
    data = [(a, 1, p, one, one, one, one, one, d, d, 1, 0, m) for a, p, d, m in rows]
    types = ["long", "long", "int", *["decimal(21,6)"] * 3, *["decimal(9,6)"] * 2, "date", "date", "int", "short", "timestamp_ntz"]
    return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in zip(P.PRICED_COLUMNS, types, strict=True)))


def test_rows_a_microsecond_apart_get_two_ids(spark):
    rows = _priced(spark, [(1, 1, date(2024, 5, 1), NOW), (1, 1, date(2024, 5, 1), NOW + timedelta(microseconds=1))])
    assert P.store_priced_installments(None, rows).select("transaction_installment_id").distinct().count() == 2


def test_new_lots_follow_parcel_order_with_null_first(spark):
    days = {-1: 4, 0: 3, 1: 2, None: 1}
    rows = _priced(spark, [(1, parcel, date(2024, 5, day), NOW) for parcel, day in days.items()])
    lots = L.settle_installments(rows.withColumn("company_id", F.lit(9).cast("long")), None, NOW)
    assert [r.schedule_date.day for r in lots.orderBy("number").collect()] == [1, 4, 3, 2]


def test_import_with_very_large_sequence_numbers(spark):
    schema = "trade_seq long, trade_ts timestamp_ntz, quantity long, price decimal(15,2)"
    source = spark.createDataFrame([(3_000_000_000, NOW - timedelta(days=400), 1, Decimal(1))], schema)
    out = TR.import_trades(source.where("false"), source, NOW)
    assert all(r.trade_seq >= 3_000_000_000 for r in out.collect()) and out.count() > 0


@pytest.mark.parametrize(
    ("text", "whole", "cents"),
    [("1.0000000000000000001", None, None), ("1.000000000000000000000", 1, 1), ("100e-2", 1, 1), ("1e-25", None, None),
     ("0.0", 0, 0), ("1.5", None, Decimal("1.5")), ("-3", -3, -3), ("+.5e+1 ", 5, 5), ("9.E0", 9, 9), (".", None, None),
     ("-0012.340", None, Decimal("-12.34")), ("٣", None, None), ("3e99999999999999999999", None, None), ("", None, None)],
)
def test_numerals_are_checked_before_rounding(spark, text, whole, cents):
    row = spark.createDataFrame([(text,)], "t string").select(
        numerals.whole_of(numerals.numeral(F.col("t"))).alias("whole"), numerals.cents_of(numerals.numeral(F.col("t"))).alias("cents")
    )
    assert row.first() == (whole, cents)


def test_second_sixty_is_no_instant(spark):
    rows = spark.createDataFrame([("2024-05-01T10:11:60.000Z",), ("2024-05-01T10:11:59.000Z",)], "t string")
    assert [r[0] for r in rows.select(dates.served_instant(F.col("t"))).collect()] == [None, datetime(2024, 5, 1, 10, 11, 59)]


def test_exporting_again_adds_nothing(spark, tables_dir):
    t = Tables(spark, tables_dir)
    path = f"{tempfile.mkdtemp(prefix='export-')}/sync"
    first = export.export_new_responses(spark, t.txn_response, t, path).count()
    assert export.export_new_responses(spark, t.txn_response, t, path).count() == first > 0


def test_write_back_takes_the_smallest_plan_of_priced_transactions(spark):
    """Two merchants share transaction 1; transaction 2 was not priced; merchant 7 holds two plans."""
    rate = "decimal(9,6)"
    txns = spark.createDataFrame([(1, 1, 1, NOW), (2, 1, 1, NOW)], "transaction_id long, transaction_type_id long, number_installments int, date timestamp_ntz")
    links = spark.createDataFrame([(1, 7), (1, 8), (2, 8)], "transaction_id long, company_id long")
    fees = spark.createDataFrame([(7, 5, None), (7, 4, Decimal(2)), (8, 3, Decimal(1))], f"company_id long, tax_id int, percentage {rate}")
    plans = spark.createDataFrame([(i, 1, 1, 30, i * 10) for i in (3, 4, 5)], "tax_id int, transaction_type_id long, tax_type_id int, number_days int, payment_term_id int")
    priced = spark.createDataFrame([(1, None), (1, Decimal(2)), (1, Decimal(1))], f"transaction_id long, tax {rate}")
    for hot in ([], [7, 8]):
        out = P.rate_write_back(priced, txns, links, P.Rates(fees, plans, None, hot))
        assert [(r.transaction_id, r.tax, r.payment_term_id) for r in out.collect()] == [(1, Decimal(1), 30)]
