"""Tables in buckets, and runs of numbers."""

from __future__ import annotations
from ledgerflow.plans import settlement
from ledgerflow.plans.buckets import BucketedTable
from ledgerflow.sources.tables import Tables
from tests.comparing import spark_rows

SCHEMA = "user long, value int"


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "user", SCHEMA, 16)
    assert table.read({}).count() == 0
    rows = spark.createDataFrame([(i, 0) for i in range(50)] + [(None, 0)], SCHEMA)
    first = table.write(rows, "a", {}, table.buckets_of(rows))
    one = spark.createDataFrame([(7, 1)], SCHEMA)
    (bucket,) = touched = table.buckets_of(one)
    changed = table.read(first, touched).where("user <> 7").unionByName(one)
    second = table.write(changed, "b", first, touched)
    assert {b for b in first if second[b] != first[b]} == {bucket}
    assert spark_rows(table.read(second)) == spark_rows(rows.where("user IS NULL OR user <> 7").unionByName(one))
    assert spark_rows(table.read(first)) == spark_rows(rows)
    assert set(table.write(changed.where("false"), "c", second, touched)) == set(second) - {bucket}


def test_a_small_settlement_batch_leaves_most_lots_in_place(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/sf0.001")
    store = settlement.SettlementStore(spark, str(tmp_path), tables)
    arrivals = tables.installment_in
    merchants = settlement.eligible(spark, f"{data_root}/sf0.001").orderBy("arrival_seq", ascending=False)
    last = merchants.first()["arrival_seq"]
    store.settle_batch(1, arrivals.where(f"arrival_seq < {last}"))
    before = set(store.lots().inputFiles())
    store.settle_batch(2, arrivals.where(f"arrival_seq = {last}"))
    after = store.lots()
    assert len(before - set(after.inputFiles())) <= 1 and len(before) > 2
    assert spark_rows(after) == spark_rows(settlement.settle_installments(spark, f"{data_root}/sf0.001").join(after, "company_lote_id", "left_semi"))
