"""Checks for queries whose result is not stated by SQL: brute force, laws and round trips."""

from __future__ import annotations

import bisect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import pricing as P
from ledgerflow.plans import cards, history, settlement, trades
from ledgerflow.sources.tables import Tables, read_table
from tests.comparing import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_ticket_quantiles_are_within_one_percent_of_rank(spark, tables_dir):
    got = {(r.transaction_type_id, r.day): r for r in cards.ticket_size_quantiles(spark, tables_dir).collect()}
    txns = Tables(spark, tables_dir).card_txn.where(F.col("amount").isNotNull())
    groups = {}
    for r in txns.select("transaction_type_id", F.to_date("date").alias("day"), F.col("amount").cast("double").alias("a")).collect():
        groups.setdefault((r.transaction_type_id, r.day), []).append(r.a)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.95, got[key].p95)):
            exact_rank = q * n
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert est in values
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def test_each_eligible_row_has_one_link_and_lots_equal_linked_sums(spark, tables_dir):
    links = settlement.link_installments(spark, tables_dir)
    rows = settlement.eligible(spark, tables_dir).withColumn("transaction_installment_id", P.installment_id())
    assert links.count() == rows.select("transaction_installment_id").distinct().count()
    assert links.select("transaction_installment_id").distinct().count() == links.count()
    recon = settlement.lot_reconciliation(spark, tables_dir)
    assert recon.where(~F.col("difference").eqNullSafe(F.lit(0)) & F.col("linked_net").isNotNull()).count() == 0
    lots = settlement.settle_installments(spark, tables_dir)
    per_merchant = lots.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"), F.max("number").alias("top"), F.min("number").alias("low"))
    assert per_merchant.where((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0


def test_replayed_rate_table_matches_applied_changes(spark, tables_dir):
    replayed = history.replay_rate_tables(spark, tables_dir).where(F.col("table") == "company_tax")
    as_rows = replayed.select(
        F.get_json_object("key", "$.company_id").cast("bigint").alias("company_id"),
        F.get_json_object("key", "$.tax_id").cast("int").alias("tax_id"),
        F.col("image.percentage").alias("percentage"),
        F.col("image.custom").alias("custom"),
    )
    assert spark_rows(as_rows) == spark_rows(history.apply_rate_changes(spark, tables_dir))


def test_trace_counters_follow_lot_numbers(spark, tables_dir):
    trace = settlement.settlement_trace(spark, tables_dir)
    keys = ["arrival_seq", "transaction_id"]
    assert spark_rows(trace.select(keys)) == spark_rows(settlement.priced(spark, tables_dir).select(keys).distinct())
    # The law holds for an arrival that delivers one transaction; odd inputs may reuse an arrival id.
    single = trace.groupBy("arrival_seq").agg(F.count("transaction_id").alias("n")).where("n = 1")
    created = trace.join(single, "arrival_seq", "left_semi").where(F.col("new_lots") != "").select(
        "last_number_before", F.split("new_lots", " ").getItem(0).cast("int").alias("first_new")
    )
    assert created.where(F.col("first_new") != F.col("last_number_before") + 1).count() == 0


def test_lots_do_not_depend_on_partitioning(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(settlement.settle_installments(spark, tables_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_reader_rejects_missing_or_retyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(1, 2)], "transaction_id bigint, company_id int").write.parquet(f"{folder}/txn_merchant.parquet")
    with pytest.raises(ValueError, match="company_id"):
        read_table(spark, folder, "txn_merchant")
    spark.createDataFrame([(1, 6)], "transaction_id bigint, status_id int").write.parquet(f"{folder}/txn_status.parquet")
    with pytest.raises(ValueError, match="transaction_status_id"):
        read_table(spark, folder, "txn_status")
