"""What settlement moves, stores and repeats must not outgrow its input."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import lots as L
from ledgerflow.operators import pricing as P
from ledgerflow.plans import settlement, storage
from ledgerflow.sources.tables import Tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def few_rows_a_task(spark, monkeypatch):
    """Small tables are dealt out like large ones, which are never broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    monkeypatch.setattr(P, "TASK_ROWS", 50, raising=False)
    spark.conf.set(limit, "-1")
    yield
    spark.conf.set(limit, before)


@pytest.mark.parametrize("query", [ settlement.check_installment_deliveries])
def test_more_arrivals_are_dealt_to_more_tasks(spark, tables_dir, few_rows_a_task, query):
    assert query(spark, tables_dir).rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stored_ids_take_half_their_length(spark):
    path = f"{tempfile.mkdtemp(prefix='ids-')}/ids"
    storage.write(spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("transaction_installment_id")).coalesce(1), path)
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 20_000 * 45


def test_a_batch_stores_its_priced_rows_once(spark, tables_dir):
    t, folder = Tables(spark, tables_dir), tempfile.mkdtemp(prefix="stored-once-")
    settlement.SettlementStore(spark, folder, t).settle_batch(1, t.installment_in)
    wide = [part for part in storage.names(spark, folder) if part != "commits" and "acquirer_payday" in spark.read.parquet(f"{folder}/{part}").columns]
    assert wide == ["installments"]


def test_repeated_links_count_once(spark):
    rows = spark.createDataFrame([("a", 7, datetime(2024, 5, 1).date())] * 2, "transaction_installment_id string, company_id long, payday date")
    lots = rows.limit(1).select(F.lit("7:1").alias("company_lote_id"), "company_id", F.col("payday").alias("schedule_date"))
    assert L.link_installments(rows, lots, datetime(2024, 7, 1)).count() == 1


@pytest.mark.parametrize("query", [settlement.correct_lot_links, settlement.correct_settled_lots, settlement.carry_corrections_forward])
def test_corrections_store_no_id_before_the_changes(spark, tables_dir, query):
    folder = tempfile.mkdtemp(prefix="corrections-")
    query(spark, tables_dir, folder)
    rows = f"{folder}/rows" if storage.exists(spark, f"{folder}/rows") else f"{folder}/corrections/rows"
    assert "transaction_installment_id" not in spark.read.parquet(rows).columns
