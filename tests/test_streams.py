"""Streaming jobs over input split into several files equal the batch results, and replays are no-ops."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import export as X
from ledgerflow.operators import history as H
from ledgerflow.operators import lots as L
from ledgerflow.operators import trades as TR
from ledgerflow.plans import settlement
from ledgerflow.sources.tables import SCHEMAS, Tables
from ledgerflow.streaming import jobs
from tests.comparing import spark_rows

PARTS = 4


def _split(spark, tables_dir: str, name: str, key: str, folder: str) -> str:
    """Copy table ``name`` into ``PARTS`` files of consecutive ``key`` ranges, oldest first."""
    df = Tables(spark, tables_dir).__getattr__(name)
    bounds = df.approxQuantile(key, [i / PARTS for i in range(1, PARTS)], 0.0)
    out = os.path.join(folder, name)
    lower = None
    for i, upper in enumerate(bounds + [None]):
        part = df
        if lower is not None:
            part = part.where(F.col(key) > lower)
        if upper is not None:
            part = part.where(F.col(key) <= upper)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.makedirs(out, exist_ok=True)
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(out, f"{i:03d}.parquet"))
        lower = upper
    return out


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_settlement_stream_equals_one_pass_and_replay_is_noop(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-settle-")
    arrivals = _split(spark, tables_dir, "installment_in", "arrival_seq", scratch)
    t = Tables(spark, tables_dir)
    source = spark.readStream.schema(SCHEMAS["installment_in"]).option("maxFilesPerTrigger", 1).parquet(arrivals)
    folder = os.path.join(scratch, "job")
    jobs.settlement_stream(source, t, folder)
    store = settlement.SettlementStore(spark, f"{folder}/state", t)
    assert store.last_batch() == PARTS
    streamed = spark_rows(store.lots())
    assert streamed == spark_rows(settlement.settle_installments(spark, tables_dir))
    # Replaying a batch that already committed changes nothing.
    store.settle_batch(2, spark.read.parquet(arrivals))
    assert spark_rows(store.lots()) == streamed
    links = store.links()
    per_lot = links.join(store.installments().select("transaction_installment_id", "net_amount"), "transaction_installment_id")
    sums = per_lot.groupBy("company_lote_id").agg(F.sum("net_amount").alias("s"))
    bad = sums.join(store.lots(), "company_lote_id").where(~F.col("s").eqNullSafe(F.col("amount")))
    assert bad.count() == 0
    assert links.count() == links.select("transaction_installment_id").distinct().count()


def test_export_stream_over_several_batches(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-export-")
    responses = _split(spark, tables_dir, "txn_response", "response_id", scratch)
    source = spark.readStream.schema(SCHEMAS["txn_response"]).option("maxFilesPerTrigger", 1).parquet(responses)
    folder = os.path.join(scratch, "job")
    t = Tables(spark, tables_dir)
    jobs.export_stream(source, t, folder)
    whole = X.export_transactions(t.txn_response, t.card_txn, t.pos_terminal, t.txn_external)
    assert spark_rows(jobs.exported_transactions(spark, folder)) == spark_rows(whole)
    # Started again without new responses, the job adds nothing.
    jobs.export_stream(source, t, folder)
    assert jobs.exported_transactions(spark, folder).count() == whole.count()


def test_total_volume_stream_over_several_batches(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-total-")
    entries = _split(spark, tables_dir, "trade_entry", "trade_seq", scratch)
    source = spark.readStream.schema(SCHEMAS["trade_entry"]).option("maxFilesPerTrigger", 1).parquet(entries)
    jobs.total_volume_stream(source, os.path.join(scratch, "job"))
    got = jobs.latest_total(spark, os.path.join(scratch, "job")).collect()
    want = TR.total_volume(TR.typed_trades(Tables(spark, tables_dir).trade_entry)).collect()
    assert got == want


def test_credential_and_rate_history_streams(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-history-")
    feed = _split(spark, tables_dir, "db_change", "change_seq", scratch)
    changes = Tables(spark, tables_dir).db_change

    def source():
        return spark.readStream.schema(SCHEMAS["db_change"]).option("maxFilesPerTrigger", 1).parquet(feed)

    jobs.credential_history_stream(source(), os.path.join(scratch, "pw"))
    got = spark_rows(jobs.latest_password_history(spark, os.path.join(scratch, "pw")))
    assert got == spark_rows(H.credential_history(changes))
    jobs.rate_history_stream(source(), os.path.join(scratch, "rates"))
    logged = jobs.logged_rate_history(spark, os.path.join(scratch, "rates"))
    assert spark_rows(logged) == spark_rows(H.rate_history_log(changes))


def test_batches_in_arrival_order_equal_one_pass(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="batches-")
    t = Tables(spark, tables_dir)
    got = settlement.settle_in_batches(spark, t, folder, batches=3)
    assert spark_rows(got) == spark_rows(settlement.settle_installments(spark, tables_dir))
    # A restart resumes after the last finished batch and leaves the result as it is.
    again = settlement.settle_in_batches(spark, t, folder, batches=3)
    assert spark_rows(again) == spark_rows(got)
    assert L.LOT_COLUMNS == got.columns


def test_uncommitted_attempt_is_ignored_and_kept(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="settle-retry-")
    t = Tables(spark, tables_dir)
    store = settlement.SettlementStore(spark, folder, t)
    # A failed attempt left installments and a lot but never committed.
    junk = settlement.priced(spark, tables_dir).limit(5).withColumn("transaction_installment_id", F.lit("left-over"))
    junk.write.parquet(f"{folder}/installments/batch=1/attempt=afailed")
    spark.createDataFrame([("9:1", 1, 9, None, None, None)], L.LOT_SCHEMA).write.parquet(f"{folder}/lots/batch=1/attempt=afailed")
    assert store.lots() is None and store.installments() is None
    store.settle_batch(1, t.installment_in)
    assert spark_rows(store.lots()) == spark_rows(settlement.settle_installments(spark, tables_dir))
    assert store.installments().where(F.col("transaction_installment_id") == "left-over").count() == 0
    assert os.path.isdir(f"{folder}/installments/batch=1/attempt=afailed")
