"""Checks of deliveries and sales after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions import money
from ledgerflow.operators.lots import AUTHORIZED, merchant_counts
from ledgerflow.operators.pricing import by_transaction


def check_installment_deliveries(arrivals: DataFrame, txns: DataFrame) -> DataFrame:
    """Deliveries whose parcels or amounts don't match their transaction, and by how much.

    A transaction of n installments expects the parcels 1 to n. ``difference`` compares whole cents. All
    counts are NULL where n is, and the difference where an amount is; repeated equal rows count once.
    """
    expected = txns.select("transaction_id", F.col("number_installments").alias("n"), F.col("amount").alias("total"))
    rows = by_transaction(arrivals).distinct().join(expected, "transaction_id")
    fits = F.coalesce(F.col("parcel_number").between(1, F.col("n")), F.lit(False))
    # Rows of a parcel first, so that parcels are counted without keeping their numbers.
    parcels = rows.groupBy("arrival_seq", "transaction_id", "n", "total", F.when(fits, F.col("parcel_number")).alias("parcel")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount")
    )
    found = parcels.groupBy("arrival_seq", "transaction_id", "n", "total").agg(
        F.count("parcel").alias("held"),
        F.sum(F.when(F.col("parcel").isNotNull(), F.col("rows") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("parcel").isNull(), F.col("rows")).otherwise(0)).alias("unexpected"),
        F.when(F.sum("rows") == F.sum("amounts"), F.sum("amount")).alias("delivered"),
    )

    def counted(name: str):
        return F.when(F.col("n").isNotNull(), F.col(name)).cast("bigint").alias(name)

    compared = found.withColumn("missing", F.greatest(F.col("n"), F.lit(0)) - F.col("held")).select(
        "arrival_seq", "transaction_id", *[counted(name) for name in ("missing", "repeated", "unexpected")],
        (money.round_cents(F.col("delivered")) - money.round_cents(F.col("total"))).cast(money.WIDE_CENTS).alias("difference"),
    )
    return compared.where("missing <> 0 OR repeated <> 0 OR unexpected <> 0 OR difference <> 0")


def merchant_reversals(txns: DataFrame, txn_merchant: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per merchant and month of sale: sales that were authorized once, and those that no longer are."""
    history = statuses.groupBy("transaction_id").agg(
        F.max_by("status_id", "transaction_status_id").alias("now"), F.max((F.col("status_id") == AUTHORIZED).cast("int")).alias("authorized")
    )
    sales = history.where("authorized = 1").select("transaction_id", (~F.col("now").eqNullSafe(F.lit(AUTHORIZED))).alias("reversed"))
    merchants = merchant_counts(txn_merchant).where("merchants = 1").select("transaction_id", F.col("_only_company").alias("company_id"))
    rows = txns.select("transaction_id", F.trunc("date", "month").alias("month"), "amount").join(sales, "transaction_id").join(merchants, "transaction_id")
    gone = F.when(F.col("reversed"), F.col("amount"))
    per = rows.groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("authorized"),
        F.count_if("reversed").alias("reversed"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(money.WIDE_MONEY).alias("authorized_amount"),
        F.coalesce(F.sum(gone), F.lit(0)).cast(money.WIDE_MONEY).alias("reversed_amount"),
    )
    return per.withColumn("reversed_share", F.col("reversed") / F.col("authorized"))
