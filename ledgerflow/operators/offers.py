"""Offers to merchants: other rate plans, and future payouts paid today."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions import money
from ledgerflow.operators import history as H
from ledgerflow.operators.lots import merchant_counts
from ledgerflow.operators.pricing import installment_key
from ledgerflow.operators.reports import authorized_transactions


def plan_rates(fee_plan: DataFrame) -> DataFrame:
    """Default rate of every plan by transaction type and installment key; of a tier listed twice, the lowest."""
    single = fee_plan.where("transaction_type_id <> 3").select("tax_id", "transaction_type_id", F.lit(0).alias("installments"), F.col("percentage_default").alias("rate"))
    tiers = fee_plan.where("transaction_type_id = 3").select("tax_id", "transaction_type_id", F.inline("tiers"))
    lowest = tiers.groupBy("tax_id", "transaction_type_id", "installments").agg(F.min("percentage").alias("rate"))
    return single.unionByName(lowest).where("rate IS NOT NULL")


def compare_rate_plans(charged: DataFrame, txns: DataFrame, txn_merchant: DataFrame, statuses: DataFrame, merchant_fee: DataFrame, fee_plan: DataFrame) -> DataFrame:
    """What each merchant's authorized sales would cost under every plan of their type, against what they cost now.

    ``charged`` holds the rate (``tax``) of each priced transaction. Sales without an amount or a charged
    rate can't be compared and are left out. ``has_plan`` tells whether the merchant has the plan.
    """
    merchants = merchant_counts(txn_merchant).where("merchants = 1").select("transaction_id", F.col("_only_company").alias("company_id"))
    facts = txns.where("amount IS NOT NULL").select(
        "transaction_id", "transaction_type_id", "amount", installment_key(F.col("transaction_type_id"), F.col("number_installments")).alias("installments")
    )
    sales = facts.join(charged.where("tax IS NOT NULL").select("transaction_id", "tax"), "transaction_id").join(merchants, "transaction_id")
    sales = sales.join(authorized_transactions(statuses), "transaction_id", "left_semi")
    # Plans are a handful of rows by nature.
    pairs = sales.join(F.broadcast(plan_rates(fee_plan)), ["transaction_type_id", "installments"])
    wide = money.WIDE_MONEY
    per = pairs.groupBy("company_id", "tax_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(wide).alias("volume"),
        F.sum(money.fee(F.col("amount"), F.col("tax"))).cast(wide).alias("charged_fees"),
        F.sum(money.fee(F.col("amount"), F.col("rate"))).cast(wide).alias("plan_fees"),
    )
    held = merchant_fee.select("company_id", "tax_id", F.lit(True).alias("has_plan")).distinct()
    return per.join(held, ["company_id", "tax_id"], "left").select(
        "company_id", "tax_id", F.coalesce("has_plan", F.lit(False)).alias("has_plan"), "transactions", "volume", "charged_fees", "plan_fees",
        (F.col("charged_fees") - F.col("plan_fees")).cast(wide).alias("saving"),
    )


def prepay_future_lots(lots: DataFrame, changes: DataFrame, today: date) -> DataFrame:
    """Lots payable after ``today`` of merchants whose mirror plan allows prepayment, with its price.

    The mirror plans are those at the end of the change feed.
    """
    plans = H.replay(changes, "company_mirror_plan").where("image.enabled_anticipated AND image.anticipated IS NOT NULL")
    terms = plans.select(F.col("key.company_id").alias("company_id"), F.col("image.anticipated").alias("rate"))
    offered = lots.where(F.col("schedule_date") > F.lit(today)).join(terms, "company_id").withColumn("discount", money.fee(F.col("amount"), F.col("rate")))
    payable = (F.col("amount") - F.col("discount")).cast(money.MONEY)
    return offered.select("company_lote_id", "company_id", "schedule_date", "amount", "rate", "discount", payable.alias("payable_now"))
