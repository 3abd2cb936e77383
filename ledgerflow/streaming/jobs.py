"""Streaming jobs over a folder of arriving files per table.

``source`` arguments are streaming DataFrames (for instance ``Tables.stream(name)``); ``folder``
is where the job keeps its checkpoint and outputs. ``run`` drives a query to the end of the
available input (``availableNow``) and waits for it; pass a processing-time trigger instead to
keep a job running.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.ordering import joined_runs, named_rows, unbroken_runs
from ledgerflow.operators import export as X
from ledgerflow.operators import history as H
from ledgerflow.operators import trades as TR
from ledgerflow.plans import storage
from ledgerflow.plans.history import latest_password_history as history_latest
from ledgerflow.plans.history import update_password_history
from ledgerflow.plans.settlement import SettlementStore
from ledgerflow.sources.tables import Tables

EXPORTED = "transaction_synchronization"


def require_own_checkpoint(spark: SparkSession, folder: str, state: str) -> None:
    """Fail when ``state`` holds batches but the stream's checkpoint is gone.

    A new checkpoint numbers its batches from 0 again; they would be taken for settled ones and skipped.
    """
    if storage.commits(spark, state) and not storage.exists(spark, f"{folder}/checkpoint/metadata"):
        raise RuntimeError(f"{folder} has stored batches but no checkpoint; restore the checkpoint or start in a new folder")


def run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming write with its checkpoint; with ``available_now`` wait until the input is consumed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def total_volume_stream(source: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the trade count and total volume current; each batch records the full running total.

    A global aggregate in complete mode carries its running state in the checkpoint; clearing
    the ledger means a new source and a new folder.
    """
    totals = TR.total_volume(TR.typed_trades(source))
    spark = source.sparkSession

    def emit(batch: DataFrame, batch_id: int) -> None:
        if storage.committed_attempt(spark, folder, f"total-{batch_id}"):
            return
        attempt = storage.new_attempt()
        storage.write(batch, f"{folder}/total/batch={batch_id}/attempt={attempt}")
        storage.commit(spark, folder, f"total-{batch_id}", attempt, batch=batch_id)

    return run(totals.writeStream.outputMode("complete").foreachBatch(emit), f"{folder}/checkpoint", available_now)


def latest_total(spark: SparkSession, folder: str) -> DataFrame:
    """The running total recorded by the newest committed batch; zero before any."""
    found = storage.newest(spark, folder, "total")
    if not found:
        return TR.total_volume(spark.createDataFrame([], "trade_seq long, quantity long, price decimal(15,2)"))
    return spark.read.parquet(f"{folder}/total/batch={found[0]}/attempt={found[1]['attempt']}")


def settlement_stream(source: DataFrame, tables: Tables, folder: str, available_now: bool = True) -> StreamingQuery:
    """Price, store, settle and write back each micro-batch of whole arrivals exactly once."""
    require_own_checkpoint(tables.spark, folder, f"{folder}/state")
    store = SettlementStore(tables.spark, f"{folder}/state", tables)

    def settle(batch: DataFrame, batch_id: int) -> None:
        store.settle_batch(batch_id + 1, batch)

    return run(source.writeStream.foreachBatch(settle), f"{folder}/checkpoint", available_now)


def rate_history_stream(source: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append rate history rows from the live feed; redelivered events are logged once.

    An event counts however late it comes. Every commit records which change_seq values were seen, as
    runs without a gap, so copies are found without reading the log; the feed numbers its events
    without gaps, and a run is open only where one is still to come. Each batch writes its rows per
    history table under its own attempt folder and commits last, so a replayed batch is skipped or
    rewritten, never doubled.
    """
    spark = source.sparkSession
    require_own_checkpoint(spark, folder, folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        if storage.committed_attempt(spark, folder, f"batch-{batch_id}"):
            return
        found = storage.newest(spark, folder, "batch")
        seen = json.loads(found[1]["seen"]) if found else []
        attempt = storage.new_attempt()
        events = batch.dropDuplicates(["change_seq"]).persist()
        runs = unbroken_runs(events, "change_seq")
        if runs:
            for first, last in seen:
                if first <= runs[-1][1] and last >= runs[0][0]:
                    events = events.where(~F.col("change_seq").between(first, last))
        logged = H.logged_events(events).persist()
        for table in H.HISTORY_TABLES:
            storage.write(H.logged_images(logged, table), f"{folder}/{table}_history/batch={batch_id}/attempt={attempt}")
        storage.write(H.rate_history_log(logged), f"{folder}/log/batch={batch_id}/attempt={attempt}")
        logged.unpersist()
        events.unpersist()
        storage.commit(spark, folder, f"batch-{batch_id}", attempt, batch=batch_id, seen=json.dumps(joined_runs([*seen, *runs])))

    return run(source.writeStream.foreachBatch(append), f"{folder}/checkpoint", available_now)


def logged_rate_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rate history log rows of committed batches, or None before any batch."""
    attempts = list(storage.numbered(storage.commits(spark, folder), "batch").values())
    parts = storage.committed_parts(spark, f"{folder}/log", attempts)
    return None if parts is None else parts.drop("batch")


def export_stream(source: DataFrame, tables: Tables, folder: str, available_now: bool = True) -> StreamingQuery:
    """Export each arriving response once; ``exported_transactions`` reads the result.

    Every batch first cuts the lookup tables to the transactions and terminals that it names, so only
    those rows are grouped and moved, and of tables in the order of their ids only a part is read. It writes under its own attempt folder and commits last.
    """
    spark = tables.spark
    require_own_checkpoint(spark, folder, folder)

    def export(batch: DataFrame, batch_id: int) -> None:
        if storage.committed_attempt(spark, folder, f"batch-{batch_id}"):
            return
        attempt = storage.new_attempt()
        part = f"batch={batch_id}/attempt={attempt}"
        responses = storage.write_and_read(batch, f"{folder}/responses/{part}")
        txns, external = named_rows([tables.card_txn, tables.txn_external], responses, "transaction_id")
        txns = storage.write_and_read(txns, f"{folder}/transactions/{part}")
        (terminals,) = named_rows([tables.pos_terminal], txns, "pos_id")
        storage.write(X.export_transactions(responses, txns, terminals, external), f"{folder}/{EXPORTED}/{part}")
        storage.commit(spark, folder, f"batch-{batch_id}", attempt, batch=batch_id)

    return run(source.writeStream.foreachBatch(export), f"{folder}/checkpoint", available_now)


def exported_transactions(spark: SparkSession, folder: str) -> DataFrame | None:
    """Export rows of committed batches, or None before any batch."""
    attempts = list(storage.numbered(storage.commits(spark, folder), "batch").values())
    parts = storage.committed_parts(spark, f"{folder}/{EXPORTED}", attempts)
    return None if parts is None else parts.drop("batch")


def credential_history_stream(source: DataFrame, folder: str, keep: int = 4, available_now: bool = True) -> StreamingQuery:
    """Maintain password history from the user change feed; each batch stores the next version."""
    users = source.where(F.col("source_table") == H.USERS)
    spark = source.sparkSession
    require_own_checkpoint(spark, folder, f"{folder}/state")

    def apply(batch: DataFrame, batch_id: int) -> None:
        update_password_history(spark, batch, f"{folder}/state", batch_id + 1, keep)

    return run(users.writeStream.foreachBatch(apply), f"{folder}/checkpoint", available_now)


def latest_password_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed password history in ``folder``."""
    return history_latest(spark, f"{folder}/state")
