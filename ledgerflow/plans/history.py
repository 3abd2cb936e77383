"""Change-feed jobs and queries: rate history, password history, rate snapshots."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.operators import history as H
from ledgerflow.plans import storage
from ledgerflow.plans.buckets import BucketedTable
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import Tables

RATES_AT = datetime(2024, 4, 1)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).db_change


def merchant_tier_inserts(spark, tables_dir):
    """History rows for inserted merchant tier rates (new images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_tax_installment", "insert")


def merchant_tier_updates(spark, tables_dir):
    """History rows for updated merchant tier rates (old images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_tax_installment", "update")


def plan_inserts(spark, tables_dir):
    """History rows for inserted rate plans (new images)."""
    return H.history_rows(_feed(spark, tables_dir), "tax", "insert")


def plan_updates(spark, tables_dir):
    """History rows for updated rate plans (old images)."""
    return H.history_rows(_feed(spark, tables_dir), "tax", "update")


def plan_tier_inserts(spark, tables_dir):
    """History rows for inserted plan tier defaults (new images)."""
    return H.history_rows(_feed(spark, tables_dir), "tax_installment", "insert")


def plan_tier_updates(spark, tables_dir):
    """History rows for updated plan tier defaults (old images)."""
    return H.history_rows(_feed(spark, tables_dir), "tax_installment", "update")


def merchant_rate_inserts(spark, tables_dir):
    """History rows for inserted merchant plan rates (new images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_tax", "insert")


def merchant_rate_updates(spark, tables_dir):
    """History rows for updated merchant plan rates (old images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_tax", "update")


def mirror_plan_inserts(spark, tables_dir):
    """History rows for inserted merchant mirror plans (new images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_mirror_plan", "insert")


def mirror_plan_updates(spark, tables_dir):
    """History rows for updated merchant mirror plans (old images)."""
    return H.history_rows(_feed(spark, tables_dir), "company_mirror_plan", "update")


def append_rate_history(spark: SparkSession, events: DataFrame, folder: str) -> None:
    """Append the images of unique logged ``events`` to their tables' histories, skipping change_seqs already there."""
    for table in H.HISTORY_TABLES:
        rows, path = H.logged_images(events, table), f"{folder}/{table}_history"
        if storage.has_data(spark, path):
            rows = rows.join(spark.read.parquet(path).select("change_seq"), "change_seq", "left_anti")
        storage.write(rows, path, mode="append")


def written_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """(history_table, change_seq) of the rows in the five history tables."""
    parts = [
        spark.read.parquet(f"{folder}/{t}_history").select(F.lit(f"{t}_history").alias("history_table"), "change_seq")
        for t in H.HISTORY_TABLES
        if storage.has_data(spark, f"{folder}/{t}_history")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_history_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: append the feed's images to the five history tables in ``folder``.

    The feed is read and freed of copies once; the histories are cut from what was stored.
    """
    folder = folder or run_folder(spark, "rate-history")
    events = storage.write_and_read(H.logged_events(_feed(spark, tables_dir)), f"{run_folder(spark, 'logged-events')}/events")
    append_rate_history(spark, events, folder)
    written = written_rate_history(spark, folder)
    return H.rate_history_log(events).join(written, ["history_table", "change_seq"], "left_semi")


def merchant_rate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: from when to when each merchant plan and tier rate applied."""
    return H.merchant_rate_periods(_feed(spark, tables_dir))


def credential_changes(spark, tables_dir):
    """Password history rows for updates that change the password."""
    return H.credential_changes(_feed(spark, tables_dir))


def password_change_activity(spark, tables_dir):
    """Per user: logged and ignored password updates, first and last change time."""
    return H.password_change_activity(_feed(spark, tables_dir))


PASSWORDS = "password_history_id bigint, group_permissions_users_id bigint, password string"


def _password_table(spark: SparkSession, folder: str, state: dict | None) -> BucketedTable:
    """Passwords by user; the first version decides the number of buckets."""
    count = state["buckets"] if state else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return BucketedTable(spark, f"{folder}/history", "group_permissions_users_id", PASSWORDS, count)


def update_password_history(spark: SparkSession, changes: DataFrame, folder: str, version: int, keep: int = 4) -> DataFrame:
    """Apply logged password changes to the newest stored history, store the next version and return it.

    Only the buckets of users with a change are read and written. Changes whose id is already in the
    history are dropped first; a redelivered change that was trimmed earlier is trimmed again, so
    applying a change twice never alters the history.
    """
    if storage.committed_attempt(spark, folder, f"history-{version}"):
        return latest_password_history(spark, folder)
    last, state = storage.newest(spark, folder, "history") or (0, None)
    if version < last:
        raise ValueError(f"version {version} was never applied, but version {last} was; apply batches in order")
    attempt = storage.new_attempt()
    part = f"version={version}/attempt={attempt}"
    new = storage.write_and_read(H.credential_changes(changes), f"{folder}/changes/{part}")
    table, places = _password_table(spark, folder, state), json.loads(state["places"]) if state else {}
    touched = table.buckets_of(new)
    current = None
    if places:
        current = table.read(places, touched)
        new = new.join(current.select("password_history_id"), "password_history_id", "left_anti")
    places = table.write(H.retain_recent_credentials(current, new, keep), part, places, touched)
    storage.commit(spark, folder, f"history-{version}", attempt, version=version, buckets=table.count, places=json.dumps(places))
    return table.read(places)


def latest_password_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed password history in ``folder``."""
    found = storage.newest(spark, folder, "history")
    state = found[1] if found else None
    return _password_table(spark, folder, state).read(json.loads(state["places"]) if state else {})


def credential_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: log password changes into a new history and keep each user's four most recent."""
    folder = run_folder(spark, "password-history")
    return update_password_history(spark, _feed(spark, tables_dir), folder, 1)


def apply_rate_changes_job(spark: SparkSession, merchant_fee: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Upsert the company_tax feed into the stored merchant rate table, recording the last change_seq.

    A restart reads the newest stored snapshot and applies only changes after its change_seq.
    """
    version, mark = storage.newest(spark, folder, "rates") or (0, None)
    rate_changes = changes.where(F.col("source_table") == "company_tax")
    if mark:
        current = spark.read.parquet(f"{folder}/merchant_rates/version={version}/attempt={mark['attempt']}")
        last_seq = mark.get("last_change_seq")
        pending = rate_changes.where(F.col("change_seq") > F.lit(last_seq)) if last_seq is not None else rate_changes
        snapshot = H.replay(pending, "company_tax", H.merchant_rate_snapshot(current))
    else:
        last_seq, pending = None, rate_changes
        snapshot = H.replay(pending, "company_tax", H.merchant_rate_snapshot(merchant_fee))
    top = pending.agg(F.max("change_seq")).first()[0]
    rows = snapshot.select(
        F.col("key.company_id").alias("company_id"),
        F.col("key.tax_id").alias("tax_id"),
        F.col("image.percentage").alias("percentage"),
        F.col("image.custom").alias("custom"),
    )
    nxt, attempt = version + 1, storage.new_attempt()
    out = storage.write_and_read(rows, f"{folder}/merchant_rates/version={nxt}/attempt={attempt}")
    storage.commit(spark, folder, f"rates-{nxt}", attempt, version=nxt, last_change_seq=top if top is not None else last_seq)
    return out


def apply_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: merchant rate table with the feed applied, stored and restartable."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "merchant-rates")
    return apply_rate_changes_job(spark, t.merchant_fee, t.db_change, folder)


def rate_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant plan rates in effect on 2024-04-01, rebuilt from the feed alone."""
    return H.rate_as_of(_feed(spark, tables_dir), RATES_AT)


def replay_rate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rate tables and the user table at the end of the feed, as one long table."""
    t = Tables(spark, tables_dir)
    return H.replay_rate_tables(t.db_change, t.merchant_fee, t.fee_plan)


def tier_rate_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant tier rates in effect at the same instant as ``rate_as_of``, from the feed alone."""
    rows = H.replay(_feed(spark, tables_dir), "company_tax_installment", None, until=RATES_AT)
    return rows.select(
        F.col("key.company_id").alias("company_id"),
        F.col("key.tax_id").alias("tax_id"),
        F.col("key.installments").alias("installments"),
        F.col("image.percentage").alias("percentage"),
        "change_seq",
    )
