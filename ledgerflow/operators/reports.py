"""Settlement and card analytics built on the priced and settled rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.functions import money
from ledgerflow.functions.cards import normalized_card
from ledgerflow.functions.skew import salt_count, salted_join
from ledgerflow.operators.lots import AUTHORIZED, eligible_installments, latest_status
from ledgerflow.operators.pricing import INSTALLMENT_TYPE, PRICED_COLUMNS, installment_key, merchant_links

W = money.WIDE_MONEY


def authorized_transactions(statuses: DataFrame) -> DataFrame:
    """Transactions whose current status is authorized."""
    return latest_status(statuses).where(F.col("status_id") == AUTHORIZED).select("transaction_id")


def merchant_payout_calendar(eligible: DataFrame) -> DataFrame:
    """Per (merchant, payday): counts, gross, merchant fee, net (the lot amount) and running net.

    The running total is a window per merchant over aggregated rows: one row per payout date.
    """
    daily = eligible.groupBy("company_id", "payday").agg(
        F.count(F.lit(1)).alias("installments"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("amount").cast(W).alias("gross"),
        F.sum(F.col("amount") - F.col("net_amount")).cast(W).alias("merchant_fee"),
        F.sum("net_amount").cast(W).alias("net"),
    )
    upto = Window.partitionBy("company_id").orderBy("payday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_net", F.sum("net").over(upto).cast(W))


def acquirer_receivables_schedule(detail: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per (acquirer, acquirer payday) over authorized priced rows: rows, gross, fee, receivable."""
    rows = (
        detail.select(*PRICED_COLUMNS, "acquirer_id")
        .distinct()
        .join(authorized_transactions(statuses), "transaction_id", "left_semi")
    )
    return rows.groupBy("acquirer_id", "acquirer_payday").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("amount").cast(W).alias("gross"),
        F.sum("acquirer_net_amount").cast(W).alias("acquirer_fee"),
        (F.sum("amount") - F.sum("acquirer_net_amount")).cast(W).alias("receivable"),
    )


def lot_funding(rows: DataFrame) -> DataFrame:
    """Per acquirer payout and the merchant lot it funds: their common rows, what is paid for them and what they add to the lot.

    ``rows`` are eligible priced rows with the ``acquirer_id`` whose terms gave them; one priced alike by
    several acquirers comes once for each.
    """
    return rows.groupBy("acquirer_id", "acquirer_payday", "company_id", F.col("payday").alias("schedule_date")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.coalesce(F.sum(F.col("amount") - F.col("acquirer_net_amount")), F.lit(0)).cast(W).alias("payout"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(W).alias("lot_net"),
    )


def payout_lot_funding(funding: DataFrame, lots: DataFrame) -> DataFrame:
    """``lot_funding`` with the id of each lot and the days from its payment to the acquirer's."""
    return funding.join(lots.select("company_lote_id", "company_id", "schedule_date"), ["company_id", "schedule_date"]).select(
        "acquirer_id", "acquirer_payday", "company_lote_id", "company_id", "schedule_date", "installments", "payout", "lot_net",
        F.datediff("acquirer_payday", "schedule_date").alias("days_ahead"),
    )


def acquirer_payout_calendar(funding: DataFrame) -> DataFrame:
    """Per acquirer and payout date: rows it pays, what it pays, and the merchant lots the rows go to."""
    return funding.groupBy("acquirer_id", "acquirer_payday").agg(
        F.sum("installments").alias("installments"),
        F.sum("payout").cast(W).alias("payout"),
        F.count(F.lit(1)).alias("lots"),
        F.sum("lot_net").cast(W).alias("lots_net"),
    )


def settlement_backlog_age(eligible: DataFrame, arrival_log: DataFrame, txns: DataFrame, now: datetime) -> DataFrame:
    """Per merchant: rows that could be settled but are not, and the age of their oldest transaction.

    Settlement looks at a delivery once. A transaction authorized later is never looked at again, so
    its rows stay open although they are eligible now.
    """
    settled = arrival_log.where(F.col("status_id") == AUTHORIZED).select("arrival_seq")
    still_open = eligible.join(settled, "arrival_seq", "left_anti")
    per_txn = still_open.groupBy("company_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("net_amount").alias("net")
    )
    dated = per_txn.join(txns.groupBy("transaction_id").agg(F.min("date").alias("date")), "transaction_id", "left")
    return dated.groupBy("company_id").agg(
        F.sum("rows").alias("installments"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(W).alias("net_amount"),
        F.min("date").alias("oldest_at"),
        F.datediff(F.lit(now.date()), F.to_date(F.min("date"))).alias("age_days"),
    )


def repeated_payouts(eligible: DataFrame) -> DataFrame:
    """Installments that lots pay more than once, with the amount paid beyond the greatest single payout.

    ``deliveries`` of 1 means that several rates or terms matched one delivery. NULL amounts pay nothing.
    """
    per = eligible.groupBy("transaction_id", "parcel_number").agg(
        F.min("company_id").alias("company_id"),
        F.count(F.lit(1)).alias("payouts"),
        F.countDistinct("arrival_seq").alias("deliveries"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(W).alias("paid"),
        F.coalesce(F.sum("net_amount") - F.max("net_amount"), F.lit(0)).cast(W).alias("excess"),
    )
    return per.where("payouts > 1")


def merchant_account_statement(eligible: DataFrame) -> DataFrame:
    """Per merchant and month: opening balance, sales, fees, payouts and the balance still owed.

    ``eligible`` also holds ``txn_day``, the day of the sale. A row counts in the month it was sold and
    in the month it is paid; rows without a net amount in neither. Months are summed before the
    running balance, so that window sees one row per merchant and month.
    """
    zero = F.lit(0).cast(money.MONEY)
    sold = F.struct(F.trunc("txn_day", "month").alias("month"), F.col("amount").alias("gross"), (F.col("amount") - F.col("net_amount")).alias("fees"), zero.alias("paid"))
    paid = F.struct(F.trunc("payday", "month").alias("month"), zero.alias("gross"), zero.alias("fees"), F.col("net_amount").alias("paid"))
    sides = eligible.where(F.col("net_amount").isNotNull()).select("company_id", F.inline(F.array(sold, paid)))
    months = sides.groupBy("company_id", "month").agg(*[F.sum(name).cast(W).alias(name) for name in ("gross", "fees", "paid")])
    change = F.col("gross") - F.col("fees") - F.col("paid")
    upto = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = months.withColumn("closing", F.sum(change).over(upto).cast(W))
    return closed.select("company_id", "month", (F.col("closing") - change).cast(W).alias("opening"), "gross", "fees", "paid", "closing")


def charged_rate_audit(terms: DataFrame, txns: DataFrame, statuses: DataFrame, logged: DataFrame, hot_merchants: list) -> DataFrame:
    """Authorized transactions whose merchant rate differs from the logged rate in force at their time.

    ``terms`` are merchant terms, ``logged`` the periods of ``history.rate_periods``. A positive
    ``fee_difference`` means that the merchant paid too much. Transactions of hot merchants are spread
    over several tasks.
    """
    kind = F.col("transaction_type_id")
    facts = txns.select(
        "transaction_id", "date", "amount",
        (kind == INSTALLMENT_TYPE).alias("tiered"),
        installment_key(kind, F.col("number_installments")).alias("installments"),
    )
    charged = terms.distinct().join(authorized_transactions(statuses), "transaction_id", "left_semi").join(facts, "transaction_id")
    keys = ["company_id", "tax_id", "tiered", "installments"]
    paired = salted_join(charged, logged, keys, "company_id", hot_merchants, F.xxhash64("transaction_id"), salt_count(charged))
    in_force = (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    differs = ~F.col("tax").eqNullSafe(F.col("logged_rate"))
    difference = F.round(F.col("amount") * (F.col("tax") - F.col("logged_rate")) * money.one_percent(), 6)
    return paired.where(in_force & differs).select(
        "transaction_id", "company_id", "tax_id", F.col("tax").alias("charged_rate"), "logged_rate", difference.cast(W).alias("fee_difference")
    )


def settlement_cash_gap(eligible: DataFrame, lots: DataFrame) -> DataFrame:
    """Per date: acquirer receipts in, lot payouts out, net and the cumulative balance.

    Both sides are aggregated to one row per calendar date before the running balance, so the
    single ordered window runs over at most one row per day of the settlement period.
    """
    inflow = (
        eligible.where(F.col("acquirer_payday").isNotNull())
        .groupBy(F.col("acquirer_payday").alias("day"))
        .agg(F.sum(F.col("amount") - F.col("acquirer_net_amount")).alias("inflow"))
    )
    outflow = (
        lots.where(F.col("schedule_date").isNotNull())
        .groupBy(F.col("schedule_date").alias("day"))
        .agg(F.sum("amount").alias("outflow"))
    )
    days = inflow.join(outflow, "day", "full_outer").select(
        "day",
        F.coalesce("inflow", F.lit(0)).cast(W).alias("inflow"),
        F.coalesce("outflow", F.lit(0)).cast(W).alias("outflow"),
    )
    days = days.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(W))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", F.sum("net").over(upto).cast(W))


def fee_revenue_daily(detail: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per transaction day over authorized priced rows: gross, merchant fees, acquirer fees, margin."""
    rows = (
        detail.select(*PRICED_COLUMNS, "txn_day")
        .distinct()
        .join(authorized_transactions(statuses), "transaction_id", "left_semi")
    )
    merchant_fees = F.sum(F.col("amount") - F.col("net_amount"))
    acquirer_fees = F.sum("acquirer_net_amount")
    return rows.groupBy(F.col("txn_day").alias("day")).agg(
        F.countDistinct("transaction_id").alias("transactions"),
        F.sum("amount").cast(W).alias("gross"),
        merchant_fees.cast(W).alias("merchant_fees"),
        acquirer_fees.cast(W).alias("acquirer_fees"),
        (merchant_fees - acquirer_fees).cast(W).alias("margin"),
    )


def merchant_fee_margin(authorized: DataFrame) -> DataFrame:
    """Per merchant: gross, merchant fees, acquirer fees, margin and margin rate."""
    per = authorized.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.sum("amount").cast(W).alias("gross"),
        F.sum(F.col("amount") - F.col("net_amount")).cast(W).alias("merchant_fees"),
        F.sum("acquirer_net_amount").cast(W).alias("acquirer_fees"),
    )
    per = per.withColumn("margin", (F.col("merchant_fees") - F.col("acquirer_fees")).cast(W))
    rate = F.when(F.col("gross") != 0, F.col("margin").cast("double") / F.col("gross").cast("double"))
    return per.withColumn("margin_rate", rate)


def top_terminals_by_volume(txns: DataFrame, statuses: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` terminals by authorized volume (ties: smaller pos_id), ranked from 1.

    Volumes are partially aggregated before the shuffle, so a hot terminal costs one row per
    partition; the top-k is taken per partition before the final merge.
    """
    per = (
        txns.where(F.col("pos_id").isNotNull() & F.col("amount").isNotNull())
        .join(authorized_transactions(statuses), "transaction_id", "left_semi")
        .groupBy("pos_id")
        .agg(F.sum("amount").cast(W).alias("volume"), F.count(F.lit(1)).alias("transactions"))
    )
    best = per.orderBy(F.col("volume").desc(), F.col("pos_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("volume").desc(), F.col("pos_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "pos_id", "volume", "transactions")


def distinct_cards_per_merchant(txns: DataFrame, txn_merchant: DataFrame) -> DataFrame:
    """Distinct normalised cards per merchant (every distinct merchant of a transaction counts).

    Counted exactly: (merchant, card) pairs are de-duplicated in a shuffle keyed by both, which
    spreads a hot merchant's cards over all partitions, and then counted with partial sums.
    """
    cards = txns.select("transaction_id", normalized_card(F.col("card_number")).alias("card")).where(
        F.col("card").isNotNull()
    )
    pairs = cards.join(merchant_links(txn_merchant), "transaction_id").select("company_id", "card").distinct()
    return pairs.groupBy("company_id").agg(F.count(F.lit(1)).alias("cards"))


def ticket_size_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (transaction type, day): exact count and approximate median and 95th percentile.

    percentile_approx keeps a bounded sketch per group (rank error at most n / ``accuracy``)
    that merges across partitions, so no group is ever gathered whole.
    """
    rows = txns.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    return (
        rows.groupBy("transaction_type_id", F.to_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("transaction_type_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def rate_limit_violations(merchant_fee: DataFrame, fee_plan: DataFrame) -> DataFrame:
    """Merchant plan rates and tier rates strictly outside their plan's (tier's) minimum and maximum."""
    plan = F.broadcast(fee_plan.select("tax_id", "percentage_minimum", "percentage_maximum"))
    plan_rates = merchant_fee.select("company_id", "tax_id", F.lit(None).cast("int").alias("installments"), "percentage").join(
        plan, "tax_id"
    )
    plan_tiers = F.broadcast(
        fee_plan.select("tax_id", F.explode("tiers").alias("t")).select(
            "tax_id",
            F.col("t.installments").alias("installments"),
            F.col("t.percentage_minimum").alias("percentage_minimum"),
            F.col("t.percentage_maximum").alias("percentage_maximum"),
        )
    )
    tier_rates = (
        merchant_fee.select("company_id", "tax_id", F.explode("tiers").alias("t"))
        .select("company_id", "tax_id", F.col("t.installments").alias("installments"), F.col("t.percentage").alias("percentage"))
        .join(plan_tiers, ["tax_id", "installments"])
    )
    rates = plan_rates.unionByName(tier_rates)
    kind = F.when(F.col("percentage") < F.col("percentage_minimum"), F.lit("below")).when(
        F.col("percentage") > F.col("percentage_maximum"), F.lit("above")
    )
    return rates.select(
        "company_id", "tax_id", "installments", "percentage", "percentage_minimum", "percentage_maximum", kind.alias("kind")
    ).where(F.col("kind").isNotNull())
