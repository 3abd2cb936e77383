"""Export job and lookup-gap report over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.operators import export as X
from ledgerflow.plans import storage
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import Tables


def export_new_responses(spark: SparkSession, responses: DataFrame, tables: Tables, sync_path: str) -> DataFrame:
    """Append export rows for responses not yet in the synchronization table; returns the table.

    Responses already exported are removed with an anti-join on response_id before the append,
    so running the job again (or after a failure) exports each response once.
    """
    if storage.has_data(spark, sync_path):
        lo, hi = responses.agg(F.min("response_id"), F.max("response_id")).first()
        exported = spark.read.parquet(sync_path).select("response_id")
        if lo is not None:
            # Response ids grow over time: the range filter skips row groups of older exports.
            exported = exported.where(F.col("response_id").between(lo, hi))
        responses = responses.join(exported, "response_id", "left_anti")
    rows = X.export_transactions(responses, tables.card_txn, tables.pos_terminal, tables.txn_external)
    storage.write(rows, sync_path, mode="append")
    return spark.read.parquet(sync_path)


def export_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole export job into a new synchronization table."""
    t = Tables(spark, tables_dir)
    sync_path = f"{run_folder(spark, 'export')}/transaction_synchronization"
    return export_new_responses(spark, t.txn_response, t, sync_path)


def export_lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported responses missing a terminal or acquirer-side lookup, per gap and acquirer code."""
    t = Tables(spark, tables_dir)
    return X.export_lookup_gaps(X.export_detail(t.txn_response, t.card_txn, t.pos_terminal, t.txn_external))
