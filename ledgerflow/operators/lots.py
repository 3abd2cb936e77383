"""Payout lots: authorization, eligibility, lot matching, top-ups, numbering and links.

A lot is one merchant's payout on one date. Settling a set of eligible priced installments into
the existing lots is one plan, whatever the mix of cases:

1. aggregate the eligible rows per (merchant, payday): net total, first (arrival_seq, parcel);
2. full-outer-join to the existing lots on (merchant, date): matches are topped up, lots without
   incoming rows pass through, incoming dates without a lot become new lots;
3. number the new lots per merchant after its highest existing number, in order of first arrival,
   then date; the window runs over aggregated rows, so even a hot merchant has one row per date;
4. join the installments back to their lot for the links.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.functions import money
from ledgerflow.functions.dates import ntz
from ledgerflow.operators.pricing import PRICED_COLUMNS, merchant_links

AUTHORIZED = 6
PAYOUT_MODES = (1, 2)
LOT_COLUMNS = ["company_lote_id", "number", "company_id", "created_at", "amount", "schedule_date"]
LOT_SCHEMA = (
    "company_lote_id string, number int, company_id bigint, created_at timestamp_ntz, "
    "amount decimal(21,6), schedule_date date"
)
LINK_SCHEMA = "company_lote_id string, transaction_installment_id string, created_at timestamp_ntz"
# Shifts parcel numbers to 1 and above; a NULL parcel is 0 and comes before every number.
_PARCEL_SHIFT = 2**31 + 1
# Consecutive arrival ids that are counted together.
_STRETCH = 100_000


def lot_id(company: Column, number: Column) -> Column:
    """Lot id: merchant id, ':', lot number."""
    return F.concat(company.cast("string"), F.lit(":"), number.cast("string"))


def latest_status(statuses: DataFrame) -> DataFrame:
    """Current status per transaction: the status of its greatest transaction_status_id."""
    return statuses.groupBy("transaction_id").agg(F.max_by("status_id", "transaction_status_id").alias("status_id"))


def merchant_counts(txn_merchant: DataFrame) -> DataFrame:
    """Per linked transaction: number of distinct merchants and the merchant when there is one."""
    return merchant_links(txn_merchant).groupBy("transaction_id").agg(
        F.count("company_id").alias("merchants"), F.min("company_id").alias("_only_company")
    )


def classify(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """Priced rows of currently authorized transactions with their merchant and reject reason.

    ``reject_reason`` is NULL for rows that can be settled, else the first of no_merchant,
    many_merchants, null_payday, unknown_mode that applies.
    """
    authorized = latest_status(statuses).where(F.col("status_id") == AUTHORIZED).select("transaction_id")
    return _with_reasons(priced.join(authorized, "transaction_id", "left_semi"), txn_merchant)


def assess(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """All priced rows as in ``classify``, with ``authorized`` telling which of them it holds."""
    authorized = latest_status(statuses).where(F.col("status_id") == AUTHORIZED).select("transaction_id", F.lit(True).alias("authorized"))
    return _with_reasons(priced.join(authorized, "transaction_id", "left").fillna(False, ["authorized"]), txn_merchant)


def _with_reasons(priced: DataFrame, txn_merchant: DataFrame) -> DataFrame:
    rows = priced.join(merchant_counts(txn_merchant), "transaction_id", "left")
    n = F.col("merchants")
    reason = (
        F.when(n.isNull(), F.lit("no_merchant"))
        .when(n > 1, F.lit("many_merchants"))
        .when(F.col("payday").isNull(), F.lit("null_payday"))
        .when(~F.coalesce(F.col("tax_type_id").isin(*PAYOUT_MODES), F.lit(False)), F.lit("unknown_mode"))
    )
    return rows.select(
        "*", F.when(n == 1, F.col("_only_company")).alias("company_id"), reason.alias("reject_reason")
    ).drop("_only_company", "merchants")


def settled_and_due(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame, arrival_log: DataFrame) -> DataFrame:
    """Rows that lots pay or should pay: ``settled`` (taken up as authorized) and ``due`` (authorized now).

    Settlement looks at a delivery once, so the two differ where a transaction was authorized or
    cancelled afterwards. Rows without a single merchant, a payday or a payout mode are never paid.
    """
    payable = priced.where(F.col("payday").isNotNull() & F.col("tax_type_id").isin(*PAYOUT_MODES))
    merchants = merchant_counts(txn_merchant).where("merchants = 1").select("transaction_id", F.col("_only_company").alias("company_id"))
    now = latest_status(statuses).where(F.col("status_id") == AUTHORIZED).select("transaction_id", F.lit(True).alias("due"))
    taken = arrival_log.where(F.col("status_id") == AUTHORIZED).select("arrival_seq", F.lit(True).alias("settled")).distinct()
    rows = payable.join(merchants, "transaction_id").join(now, "transaction_id", "left").join(taken, "arrival_seq", "left")
    return rows.fillna(False, ["settled", "due"]).where("settled OR due")


def corrected_lots(rows: DataFrame) -> DataFrame:
    """Per merchant and payday of ``settled_and_due`` rows: what was settled, what corrections add and take out."""

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("net_amount"))), F.lit(0)).cast(money.WIDE_MONEY)

    return rows.groupBy("company_id", "payday").agg(
        total("settled").alias("settled_amount"),
        total("due AND NOT settled").alias("added_amount"),
        total("settled AND NOT due").alias("withdrawn_amount"),
        total("due").alias("corrected_amount"),
    )


def authorized_installments(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """Priced rows whose transaction is currently authorized, with its single merchant (else NULL)."""
    return classify(priced, txn_merchant, statuses).select(*PRICED_COLUMNS, "company_id")


def eligible_installments(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """Authorized rows with one merchant, a payday and payout mode 1 or 2: these are settled."""
    return classify(priced, txn_merchant, statuses).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(classified: DataFrame) -> DataFrame:
    """Rows of ``classify`` that cannot be settled, with the reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "transaction_id", "arrival_seq", "parcel_number", "net_amount", "payday", "tax_type_id", F.col("reject_reason").alias("reason")
    )


def settlement_rejects(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """Authorized priced rows that cannot be settled, with the reason."""
    return rejected(classify(priced, txn_merchant, statuses))


_PARCEL_SPAN = 10**10


def _first_seen_key(arrival: Column, parcel: Column) -> Column:
    """(arrival_seq, parcel) as one exact decimal that orders like the pair (NULL parcel first).

    A single decimal keeps the minimum in a hash aggregate; a struct minimum would force a sort.
    """
    p = F.coalesce(parcel.cast("bigint") + _PARCEL_SHIFT, F.lit(0)).cast("decimal(38,0)")
    return arrival.cast("decimal(38,0)") * F.lit(_PARCEL_SPAN).cast("decimal(38,0)") + p


def incoming_by_lot(eligible: DataFrame) -> DataFrame:
    """Eligible rows per (merchant, payday): net total, first arrival and the payout modes present."""
    return _with_first(_incoming_sums(eligible))


def _with_first(df: DataFrame) -> DataFrame:
    span = F.lit(_PARCEL_SPAN).cast("decimal(38,0)")
    arrival = F.floor(F.col("_first_key") / span).cast("bigint")
    parcel = (F.col("_first_key") % span).cast("bigint")
    return df.withColumn("_first", F.struct(arrival.alias("arrival_seq"), parcel.alias("parcel"))).drop("_first_key")


def _incoming_sums(eligible: DataFrame) -> DataFrame:
    return eligible.groupBy("company_id", "payday").agg(
        F.sum("net_amount").alias("_in_amount"),
        F.min(_first_seen_key(F.col("arrival_seq"), F.col("parcel_number"))).alias("_first_key"),
        F.max((F.col("tax_type_id") == 1).cast("int")).alias("_mode1"),
        F.max((F.col("tax_type_id") == 2).cast("int")).alias("_mode2"),
    )


def require_unique_lots(lots: DataFrame) -> DataFrame:
    """``lots`` unchanged, failing the job if a merchant has two lots on one date or one number.

    Such a table would top up a lot twice or give two lots one id. The check is part of the plan
    (a filter that raises), so it costs no extra action; the windows group lots by merchant and
    date or number, which are small groups.
    """
    by_date = Window.partitionBy("company_id", "schedule_date")
    by_number = Window.partitionBy("company_id", "number")
    dated = F.col("schedule_date").isNotNull()
    bad = (dated & (F.count(F.lit(1)).over(by_date) > 1)) | (F.count(F.lit(1)).over(by_number) > 1)
    guard = F.when(bad, F.raise_error(F.lit("lot table has two lots for one merchant and date or number"))).otherwise(
        F.lit(True)
    )
    return lots.withColumn("_unique", guard).where(F.col("_unique")).drop("_unique")


def lot_counters(lots: DataFrame) -> DataFrame:
    """Highest lot number and number of lots per merchant."""
    return lots.groupBy("company_id").agg(
        F.max("number").alias("last_number"), F.count(F.lit(1)).cast("int").alias("lot_count")
    )


def _number_new(new: DataFrame, now: datetime) -> DataFrame:
    """Lots of merchants without any, numbered from one."""
    number = F.row_number().over(Window.partitionBy("company_id").orderBy(F.col("_first"), F.col("payday"))).cast("int")
    return new.select(
        lot_id(F.col("company_id"), number).alias("company_lote_id"),
        number.alias("number"),
        "company_id",
        ntz(now).alias("created_at"),
        F.col("_in_amount").cast(money.MONEY).alias("amount"),
        F.col("payday").alias("schedule_date"),
        F.lit("new").alias("state"),
        "_mode1",
        "_mode2",
        F.lit(False).alias("merchant_had_lots"),
        "_first",
    )


def _add_amounts(lot: Column, incoming: Column) -> Column:
    """Lot amount plus incoming net, with SQL sum semantics: NULL only when both sides are NULL."""
    both_null = lot.isNull() & incoming.isNull()
    return F.when(~both_null, F.coalesce(lot, F.lit(0)) + F.coalesce(incoming, F.lit(0))).cast(money.MONEY)


def plan_lots(eligible: DataFrame, lots: DataFrame | None, now: datetime) -> DataFrame:
    """Every lot after settling ``eligible`` into ``lots``, tagged with what happened to it.

    Columns: the lot columns, ``state`` ('new', 'topped' or 'kept'), ``_mode1``/``_mode2``
    (incoming rows of payout mode 1/2 landed on it), ``merchant_had_lots`` and ``_first``.
    Existing lots with a NULL date never match and never block a new lot.
    """
    incoming = incoming_by_lot(eligible)
    if lots is None:
        return _number_new(incoming, now)
    existing = require_unique_lots(lots.select(*LOT_COLUMNS))
    inc = incoming.withColumnRenamed("company_id", "_c").withColumnRenamed("payday", "_d")
    joined = existing.join(inc, (existing["company_id"] == inc["_c"]) & (existing["schedule_date"] == inc["_d"]), "full_outer")
    new = F.col("company_lote_id").isNull()
    # All lots of a merchant meet once, for its highest number and for the order of the new ones.
    lots_now = joined.select(
        "company_lote_id", "number", F.coalesce("company_id", "_c").alias("company_id"),
        F.when(new, ntz(now)).otherwise(F.col("created_at")).alias("created_at"),
        _add_amounts(F.col("amount"), F.col("_in_amount")).alias("amount"),
        F.when(new, F.col("_d")).otherwise(F.col("schedule_date")).alias("schedule_date"),
        F.when(new, "new").when(F.col("_c").isNotNull(), "topped").otherwise("kept").alias("state"),
        F.coalesce("_mode1", F.lit(0)).alias("_mode1"), F.coalesce("_mode2", F.lit(0)).alias("_mode2"), "_first",
    ).repartition("company_id")
    last = F.max("number").over(Window.partitionBy("company_id"))
    place = F.row_number().over(Window.partitionBy("company_id", "state").orderBy("_first", "schedule_date"))
    ranked = lots_now.withColumn("_last", last).withColumn("_place", place)
    added = F.col("state") == "new"
    number = F.when(added, F.coalesce("_last", F.lit(0)) + F.col("_place")).otherwise(F.col("number")).cast("int")
    return ranked.withColumn("number", number).select(
        F.when(added, lot_id(F.col("company_id"), F.col("number"))).otherwise(F.col("company_lote_id")).alias("company_lote_id"),
        "number", "company_id", "created_at", "amount", "schedule_date", "state", "_mode1", "_mode2",
        (~added | F.col("_last").isNotNull()).alias("merchant_had_lots"), "_first",
    )


def settle_installments(eligible: DataFrame, lots: DataFrame | None, now: datetime) -> DataFrame:
    """The lot table after settling ``eligible`` (``lots=None`` starts with no lots)."""
    return plan_lots(eligible, lots, now).select(*LOT_COLUMNS)


def match_existing_lots(eligible: DataFrame, lots: DataFrame) -> DataFrame:
    """Existing lots whose (merchant, date) equals an incoming row's (merchant, payday), unchanged."""
    keys = eligible.select(F.col("company_id"), F.col("payday").alias("schedule_date")).distinct()
    return lots.select(*LOT_COLUMNS).join(keys, ["company_id", "schedule_date"], "left_semi").select(*LOT_COLUMNS)


def top_up_lots(eligible: DataFrame, lots: DataFrame, mode: int, now: datetime) -> DataFrame:
    """Existing lots matched by incoming rows of payout ``mode``, each plus what is due on its date."""
    planned = plan_lots(eligible.where(F.col("tax_type_id") == mode), lots, now)
    return planned.where(F.col("state") == "topped").select(*LOT_COLUMNS)


def next_lots(eligible: DataFrame, lots: DataFrame, mode: int, now: datetime) -> DataFrame:
    """New lots of merchants that already had lots, holding incoming rows of payout ``mode``."""
    planned = plan_lots(eligible, lots, now)
    flag = "_mode1" if mode == 1 else "_mode2"
    return planned.where((F.col("state") == "new") & F.col("merchant_had_lots") & (F.col(flag) == 1)).select(*LOT_COLUMNS)


def first_lots(eligible: DataFrame, lots: DataFrame, now: datetime) -> DataFrame:
    """New lots of merchants that had none, numbered from one."""
    planned = plan_lots(eligible, lots, now)
    return planned.where((F.col("state") == "new") & ~F.col("merchant_had_lots")).select(*LOT_COLUMNS)


def link_installments(stored_eligible: DataFrame, lots: DataFrame, now: datetime) -> DataFrame:
    """(lot, installment, created_at) for every stored eligible row, joined on (merchant, date).

    Repeated links are dropped within their merchant and date, where the join has brought them.
    """
    keys = lots.select("company_lote_id", "company_id", F.col("schedule_date").alias("payday"))
    return (
        stored_eligible.select("transaction_installment_id", "company_id", "payday")
        .join(keys, ["company_id", "payday"])
        .distinct()
        .select("company_lote_id", "transaction_installment_id", ntz(now).alias("created_at"))
    )


def _lots_before(rows: DataFrame, lots: DataFrame) -> DataFrame:
    """``rows`` with ``lots_before``: the merchant's lots whose ``first_arrival`` is below the row's arrival_seq.

    Rows and lot creations are merged in the order of arrival. The merge works on stretches of arrivals,
    so that no task sees all rows of a merchant; each stretch starts with the lots of those before.
    """
    stretch = F.floor(F.col("arrival_seq") / _STRETCH).alias("_stretch")
    created = lots.select("company_id", F.col("first_arrival").alias("arrival_seq"), F.lit(1).alias("_created"))
    merged = rows.withColumn("_created", F.lit(0)).unionByName(created, allowMissingColumns=True).select("*", stretch)
    earlier = Window.partitionBy("company_id", "_stretch").orderBy("arrival_seq").rangeBetween(Window.unboundedPreceding, -1)
    stretches = Window.partitionBy("company_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = merged.groupBy("company_id", "_stretch").agg(F.sum("_created").alias("_lots"))
    starts = starts.select("company_id", "_stretch", F.sum("_lots").over(stretches).alias("_start"))
    counted = merged.withColumn("_within", F.sum("_created").over(earlier)).where("_created = 0")
    total = F.coalesce("_start", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return counted.join(starts, ["company_id", "_stretch"], "left").withColumn("lots_before", total.cast("int")).select(*rows.columns, "lots_before")


def settlement_trace(priced: DataFrame, txn_merchant: DataFrame, statuses: DataFrame, now: datetime) -> DataFrame:
    """Audit row per arrival and transaction, as if arrivals were settled one at a time in arrival order.

    A lot is created by the arrival holding its first row and topped up by later arrivals. Lots of a
    merchant are numbered 1..n in the order of creation, so its highest number and its lot count before
    an arrival are the same. ``priced`` is read more than once; store it first.
    """
    keys = ["arrival_seq", "transaction_id"]
    eligible = eligible_installments(priced, txn_merchant, statuses)
    lots = plan_lots(eligible, None, now).select(
        "company_id", F.col("schedule_date").alias("payday"), "number", F.col("_first.arrival_seq").alias("first_arrival")
    )

    def listed(numbers: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_set(numbers)), lambda x: x.cast("string")), " ")

    older = F.col("first_arrival") < F.col("arrival_seq")
    touched = eligible.select(*keys, "company_id", "payday").join(lots, ["company_id", "payday"]).groupBy(*keys).agg(
        listed(F.when(older, F.col("number"))).alias("matched_lots"), listed(F.when(~older, F.col("number"))).alias("new_lots")
    )
    single = merchant_counts(txn_merchant).select("transaction_id", F.when(F.col("merchants") == 1, F.col("_only_company")).alias("company_id"))
    rows = priced.groupBy(*keys).agg(listed(F.col("parcel_number")).alias("parcels"))
    rows = rows.join(touched, keys, "left").join(latest_status(statuses), "transaction_id", "left").join(single, "transaction_id", "left")
    before = F.col("lots_before")
    return _lots_before(rows, lots).select(
        *keys, "company_id", "status_id", "parcels",
        F.coalesce("matched_lots", F.lit("")).alias("matched_lots"), F.coalesce("new_lots", F.lit("")).alias("new_lots"),
        F.when(F.col("company_id").isNull(), 0).otherwise(before).alias("last_number_before"),
        F.when(F.col("company_id").isNull(), 0).otherwise(before).alias("lot_count_before"),
    )
