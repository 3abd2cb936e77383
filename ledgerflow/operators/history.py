"""Change-feed history: row images of the rate tables, password history, and table replay.

The feed holds (change_seq, source_table, op, changed_at, before, after); an insert logs its new
image and an update its old image, no-op updates included; deletes log nothing. Copies of an
event share its change_seq and are logged once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.functions.dates import ntz
from ledgerflow.sources.tables import CHANGE_IMAGE

# Columns of each logged table, in the order of its history table.
HISTORY_TABLES: dict[str, list[str]] = {
    "company_tax_installment": ["tax_id", "installments", "company_id", "percentage"],
    "tax": [
        "tax_id",
        "name",
        "percentage_default",
        "payment_term_id",
        "transaction_type_id",
        "tax_type_id",
        "category_id",
        "percentage_minimum",
        "percentage_maximum",
    ],
    "tax_installment": ["tax_id", "installments", "percentage", "percentage_minimum", "percentage_maximum"],
    "company_tax": ["company_id", "tax_id", "percentage", "custom"],
    "company_mirror_plan": [
        "company_id",
        "value_debit_instal",
        "value_credit_cash_instal",
        "value_2to6_instal",
        "value_7to12_instal",
        "days_debit",
        "days_credit_cash",
        "days_credit_2to6",
        "anticipated",
        "name",
        "enabled_debit",
        "enabled_credit_cash",
        "enabled_credit_2to6",
        "enabled_credit_7to12",
        "enabled_anticipated",
    ],
}
USERS = "group_permissions_users"

# Key columns of every table the feed carries, used when replaying it into table snapshots.
TABLE_KEYS: dict[str, list[str]] = {
    "company_tax": ["company_id", "tax_id"],
    "company_tax_installment": ["company_id", "tax_id", "installments"],
    "tax": ["tax_id"],
    "tax_installment": ["tax_id", "installments"],
    "company_mirror_plan": ["company_id"],
    USERS: ["group_permissions_users_id"],
}
LOGGED_IMAGE = {"insert": "after", "update": "before"}


def unique_events(changes: DataFrame) -> DataFrame:
    """The feed with redelivered copies (same change_seq) removed."""
    return changes.dropDuplicates(["change_seq"])


def history_rows(changes: DataFrame, source_table: str, op: str) -> DataFrame:
    """Rows to append to ``source_table``'s history for events of kind ``op``."""
    image = LOGGED_IMAGE[op]
    cols = HISTORY_TABLES[source_table]
    events = changes.where((F.col("source_table") == source_table) & (F.col("op") == op))
    return unique_events(events).select("change_seq", *[F.col(f"{image}.{c}").alias(c) for c in cols])


def logged_events(changes: DataFrame) -> DataFrame:
    """Unique events that add a row to a history table."""
    return unique_events(changes.where(F.col("source_table").isin(*HISTORY_TABLES) & F.col("op").isin(*LOGGED_IMAGE)))


def logged_images(events: DataFrame, source_table: str) -> DataFrame:
    """All history rows of ``source_table`` for unique ``events``: new images of inserts, old ones of updates."""
    image = F.when(F.col("op") == "insert", F.col("after")).otherwise(F.col("before"))
    rows = events.where(F.col("source_table") == source_table).select("change_seq", image.alias("image"))
    return rows.select("change_seq", *[F.col(f"image.{c}").alias(c) for c in HISTORY_TABLES[source_table]])


def rate_history_log(changes: DataFrame) -> DataFrame:
    """One row per logged change of the five rate tables: history table, change_seq, op."""
    return logged_events(changes).select(
        F.concat(F.col("source_table"), F.lit("_history")).alias("history_table"),
        "change_seq",
        F.col("op").alias("source_op"),
    )


# ---------------------------------------------------------------- passwords


def password_updates(changes: DataFrame) -> DataFrame:
    """Unique user updates with the user id and whether the password change is logged.

    Logged means both passwords are non-NULL and differ as exact strings (case and blanks count).
    """
    events = unique_events(changes.where((F.col("source_table") == USERS) & (F.col("op") == "update")))
    old, new = F.col("before.password"), F.col("after.password")
    return events.select(
        "change_seq",
        "changed_at",
        F.coalesce(F.col("after.group_permissions_users_id"), F.col("before.group_permissions_users_id")).alias(
            "group_permissions_users_id"
        ),
        new.alias("password"),
        (old.isNotNull() & new.isNotNull() & (old != new)).alias("logged"),
    )


def credential_changes(changes: DataFrame) -> DataFrame:
    """Password history rows: id = change_seq, the user and the new password."""
    return (
        password_updates(changes)
        .where("logged")
        .select(F.col("change_seq").alias("password_history_id"), "group_permissions_users_id", "password")
    )


def retain_recent_credentials(history: DataFrame | None, new: DataFrame, keep: int = 4) -> DataFrame:
    """History after inserting ``new`` rows one at a time, trimming each user to max(keep, prior count).

    Inserting in id order and dropping the lowest id whenever a user exceeds the bound leaves
    each user's max(keep, prior count) greatest ids, so one window per user computes it.
    """
    cols = ["password_history_id", "group_permissions_users_id", "password"]
    newest_first = Window.partitionBy("group_permissions_users_id").orderBy(F.col("password_history_id").desc())
    if history is None:
        # The literal rank bound lets Spark keep at most ``keep`` rows per user before the shuffle.
        ranked = new.select(*cols, F.row_number().over(newest_first).alias("_rank"))
        return ranked.where(F.col("_rank") <= keep).select(*cols)
    rows = history.select(*cols, F.lit(1).alias("_old")).unionByName(new.select(*cols, F.lit(0).alias("_old")))
    per_user = Window.partitionBy("group_permissions_users_id")
    ranked = rows.select(
        *cols,
        F.row_number().over(newest_first).alias("_rank"),
        F.sum("_old").over(per_user).alias("_prior"),
    )
    return ranked.where(F.col("_rank") <= F.greatest(F.lit(keep), F.col("_prior"))).select(*cols)


def credential_history(changes: DataFrame, keep: int = 4) -> DataFrame:
    """Whole password history job from an empty history: each user's ``keep`` most recent logged rows."""
    return retain_recent_credentials(None, credential_changes(changes), keep)


def password_change_activity(changes: DataFrame) -> DataFrame:
    """Per user with updates: logged and ignored counts, first and last logged change times."""
    u = password_updates(changes)
    logged = F.col("logged")
    return u.groupBy("group_permissions_users_id").agg(
        F.count(F.when(logged, 1)).alias("logged"),
        F.count(F.when(~logged, 1)).alias("ignored"),
        F.min(F.when(logged, F.col("changed_at"))).alias("first_change"),
        F.max(F.when(logged, F.col("changed_at"))).alias("last_change"),
    )


# ---------------------------------------------------------------- replaying the feed into tables


def _key_struct(image: str, keys: list[str]) -> Column:
    return F.struct(*[F.col(f"{image}.{k}").alias(k) for k in keys])


def replay(changes: DataFrame, source_table: str, snapshot: DataFrame | None = None, until: datetime | None = None) -> DataFrame:
    """Rows of ``source_table`` after applying its feed events, in change_seq order, to ``snapshot``.

    ``snapshot`` holds (key struct, image struct) rows (``key``, ``image``); without it the replay
    starts from nothing. Each event's effects are: insert sets its after key; update removes its
    before key, then sets its after key; delete removes its before key. The last effect per key
    (by change_seq, a set after a remove within one event) decides: a set leaves the image, a
    remove leaves nothing, no effect keeps the snapshot row. One aggregate per key; no ordering
    of the whole feed is needed. Returns ``key``, ``image`` and ``change_seq`` (NULL when kept).
    """
    keys = TABLE_KEYS[source_table]
    events = changes.where(F.col("source_table") == source_table)
    if until is not None:
        events = events.where(F.col("changed_at") <= ntz(until))
    events = unique_events(events)
    removes = events.where(F.col("op").isin("update", "delete")).select(
        _key_struct("before", keys).alias("key"),
        F.col("change_seq"),
        F.lit(0).alias("step"),
        F.lit(None).cast(CHANGE_IMAGE).alias("image"),
    )
    sets = events.where(F.col("op").isin("insert", "update")).select(
        _key_struct("after", keys).alias("key"), F.col("change_seq"), F.lit(1).alias("step"), F.col("after").alias("image")
    )
    last = (
        removes.unionByName(sets)
        .groupBy("key")
        .agg(F.max_by(F.struct("step", "image"), F.struct("change_seq", "step")).alias("_last"), F.max("change_seq").alias("change_seq"))
        .select("key", F.col("_last.step").alias("_step"), F.col("_last.image").alias("_image"), "change_seq")
    )
    if snapshot is None:
        return last.where(F.col("_step") == 1).select("key", F.col("_image").alias("image"), "change_seq")
    base = snapshot.select(F.col("key").alias("_key"), F.col("image").alias("_base"))
    joined = base.join(last, base["_key"].eqNullSafe(last["key"]), "full_outer")
    return joined.where(F.col("_step").isNull() | (F.col("_step") == 1)).select(
        F.coalesce(F.col("key"), F.col("_key")).alias("key"),
        F.when(F.col("_step") == 1, F.col("_image")).otherwise(F.col("_base")).alias("image"),
        F.col("change_seq"),
    )


def image_of(df: DataFrame, **fields: Column) -> Column:
    """A feed image struct built from ``fields``; fields the table lacks are NULL."""
    return F.struct(
        *[(fields[f.name] if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name) for f in CHANGE_IMAGE.fields]
    )


def _keyed(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        F.struct(*[F.col(k) for k in TABLE_KEYS[table]]).alias("key"),
        image_of(df, **{c: F.col(c) for c in HISTORY_TABLES[table]}).alias("image"),
    )


def merchant_rate_snapshot(merchant_fee: DataFrame) -> DataFrame:
    """company_tax as (key, image) rows; a key held twice keeps its greatest percentage (NULL lowest)."""
    rows = merchant_fee.groupBy("company_id", "tax_id").agg(F.max(F.struct("percentage", "custom")).alias("_v"))
    return _keyed(rows.select("company_id", "tax_id", "_v.percentage", "_v.custom"), "company_tax")


def rate_snapshots(merchant_fee: DataFrame, fee_plan: DataFrame) -> dict[str, DataFrame]:
    """The rate tables as (key, image) rows, derived from the merchant fee and plan tables."""
    m_tiers = (
        merchant_fee.select("company_id", "tax_id", F.explode("tiers").alias("t"))
        .groupBy("company_id", "tax_id", F.col("t.installments").alias("installments"))
        .agg(F.max("t.percentage").alias("percentage"))
    )
    p_tiers = fee_plan.select("tax_id", F.explode("tiers").alias("t")).select("tax_id", "t.*")
    return {
        "company_tax": merchant_rate_snapshot(merchant_fee),
        "company_tax_installment": _keyed(m_tiers, "company_tax_installment"),
        "tax": _keyed(fee_plan, "tax"),
        "tax_installment": _keyed(p_tiers, "tax_installment"),
    }


def apply_rate_changes(merchant_fee: DataFrame, changes: DataFrame) -> DataFrame:
    """Current merchant plan rates: the merchant fee table with the company_tax feed applied."""
    rows = replay(changes, "company_tax", merchant_rate_snapshot(merchant_fee))
    return rows.select(
        F.col("key.company_id").alias("company_id"),
        F.col("key.tax_id").alias("tax_id"),
        F.col("image.percentage").alias("percentage"),
        F.col("image.custom").alias("custom"),
    )


def rate_as_of(changes: DataFrame, at: datetime) -> DataFrame:
    """Merchant plan rates in effect at ``at``, rebuilt from the feed alone."""
    rows = replay(changes, "company_tax", None, until=at)
    return rows.select(
        F.col("key.company_id").alias("company_id"),
        F.col("key.tax_id").alias("tax_id"),
        F.col("image.percentage").alias("percentage"),
        F.col("image.custom").alias("custom"),
        "change_seq",
    )


def rate_periods(changes: DataFrame) -> DataFrame:
    """Merchant rates with the time each was in force (``since``, ``until`` exclusive; NULL: still is).

    Tier rates are ``tiered`` and have their count of ``installments``, plan rates have 0. At any time the event with the greatest
    change_seq so far decides, also where events carry times out of order. Times without a rate have
    no row.
    """
    events = unique_events(changes.where(F.col("source_table").isin("company_tax", "company_tax_installment")))
    tiered = F.col("source_table") == "company_tax_installment"

    def effect(image: str, step: int) -> Column:
        installments = F.when(tiered, F.col(f"{image}.installments")).otherwise(F.lit(0))
        return F.struct(
            F.col(image).isNotNull().alias("known"), F.col(f"{image}.company_id").alias("company_id"), F.col(f"{image}.tax_id").alias("tax_id"),
            installments.alias("installments"), F.lit(step).alias("step"), F.col(f"{image}.percentage").alias("percentage"),
        )

    effects = events.select("change_seq", "changed_at", tiered.alias("tiered"), F.inline(F.array(effect("before", 0), effect("after", 1)))).where("known")
    keys = ["company_id", "tax_id", "tiered", "installments"]
    last = effects.groupBy(*keys, F.col("changed_at").alias("since")).agg(F.max(F.struct("change_seq", "step", "percentage")).alias("last"))
    by_time = Window.partitionBy(*keys).orderBy("since")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = last.select(*keys, "since", F.lead("since").over(by_time).alias("until"), F.max("last").over(so_far).alias("decides"))
    return periods.where("decides.step = 1").select(*keys, "since", "until", F.col("decides.percentage").alias("logged_rate"))


def merchant_rate_periods(changes: DataFrame) -> DataFrame:
    """Every merchant plan and tier rate that the feed sets, with the time it applied (``valid_to`` exclusive).

    A rate ends when a later event names its key, at the earliest time of such events; rates that
    were over before they began are left out. ``installments`` is NULL for plan rates.
    """
    events = unique_events(changes.where(F.col("source_table").isin("company_tax", "company_tax_installment")))
    tiered = F.col("source_table") == "company_tax_installment"

    def named(image: str, ops: list[str], sets: bool) -> Column:
        installments = F.when(tiered, F.col(f"{image}.installments"))
        known = F.col("op").isin(*ops) & F.col(f"{image}.company_id").isNotNull() & F.col(f"{image}.tax_id").isNotNull() & (~tiered | installments.isNotNull())
        return F.struct(
            known.alias("known"), F.lit(sets).alias("sets"), F.col(f"{image}.company_id").alias("company_id"), F.col(f"{image}.tax_id").alias("tax_id"),
            installments.alias("installments"), F.col(f"{image}.percentage").alias("percentage"),
        )

    both = F.array(named("before", ["update", "delete"], False), named("after", ["insert", "update"], True))
    images = events.select("source_table", "change_seq", "changed_at", F.inline(both)).where("known")
    later = Window.partitionBy("source_table", "company_id", "tax_id", "installments").orderBy(F.desc("change_seq"))
    ends = F.min("changed_at").over(later.rangeBetween(Window.unboundedPreceding, -1))
    periods = images.withColumn("valid_to", ends).where("sets AND (valid_to IS NULL OR valid_to > changed_at)")
    return periods.select("change_seq", "company_id", "tax_id", "installments", "percentage", F.col("changed_at").alias("valid_from"), "valid_to")


def replay_rate_tables(changes: DataFrame, merchant_fee: DataFrame, fee_plan: DataFrame) -> DataFrame:
    """All five rate tables and the user table at the end of the feed, as one long table.

    Columns: table, key (JSON of the key columns), image (the row), change_seq of the event that
    set the row (NULL for rows unchanged since the starting snapshot). Snapshot rows and the effects of
    events are taken together by table and key, and the last one decides; the feed is read once.
    """
    events = unique_events(changes.where(F.col("source_table").isin(*TABLE_KEYS)))

    def effect(image: str, step: int) -> Column:
        keys = F.coalesce(*[F.when(F.col("source_table") == table, F.to_json(_key_struct(image, keys))) for table, keys in TABLE_KEYS.items()])
        return F.struct(keys.alias("key"), F.lit(step).alias("step"), F.col(image).alias("image"))

    effects = F.filter(F.array(effect("before", 0), effect("after", 1)), lambda e: e["image"].isNotNull())
    rows = events.select(F.col("source_table").alias("table"), "change_seq", F.inline(effects))
    for table, snapshot in rate_snapshots(merchant_fee, fee_plan).items():
        start = [F.lit(table).alias("table"), F.lit(None).cast("bigint").alias("change_seq"), F.to_json("key").alias("key"), F.lit(1).alias("step")]
        rows = rows.unionByName(snapshot.select(*start, "image"))
    last = rows.groupBy("table", "key").agg(F.max_by(F.struct("step", "image", "change_seq"), F.struct("change_seq", "step")).alias("last"))
    return last.where("last.step = 1").select("table", "key", "last.image", "last.change_seq")
