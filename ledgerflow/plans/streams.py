"""Streaming queries over a tables folder: each runs its job to the end of the input and returns
what the job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.export import export_transactions
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming import jobs


def stream_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ledger count and total volume over the trade entries."""
    folder = run_folder(spark, "stream-total-volume")
    jobs.total_volume_stream(Tables(spark, tables_dir).stream("trade_entry"), folder)
    return jobs.latest_total(spark, folder)


def stream_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming settlement of the arrivals; returns the final lots."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "stream-settlement")
    jobs.settlement_stream(t.stream("installment_in"), t, folder)
    return jobs.SettlementStore(spark, f"{folder}/state", t).lots()


def stream_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rate history log over the change feed."""
    folder = run_folder(spark, "stream-rate-history")
    jobs.rate_history_stream(Tables(spark, tables_dir).stream("db_change"), folder)
    logged = jobs.logged_rate_history(spark, folder)
    return logged if logged is not None else spark.createDataFrame([], "history_table string, change_seq bigint, source_op string")


def stream_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming export of the acquirer responses."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "stream-export")
    jobs.export_stream(t.stream("txn_response"), t, folder)
    exported = jobs.exported_transactions(spark, folder)
    if exported is None:  # no response arrived
        return export_transactions(t.txn_response, t.card_txn, t.pos_terminal, t.txn_external).limit(0)
    return exported


def stream_credential_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming password history over the user change feed."""
    folder = run_folder(spark, "stream-password-history")
    jobs.credential_history_stream(Tables(spark, tables_dir).stream("db_change"), folder)
    return jobs.latest_password_history(spark, folder)
