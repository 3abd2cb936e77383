"""Card and terminal analytics and rate-plan checks over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports as R
from ledgerflow.sources.tables import Tables


def top_terminals_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 terminals with the largest authorized volume, ranked."""
    t = Tables(spark, tables_dir)
    return R.top_terminals_by_volume(t.card_txn, t.txn_status, 100)


def distinct_cards_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised cards used at each merchant."""
    t = Tables(spark, tables_dir)
    return R.distinct_cards_per_merchant(t.card_txn, t.txn_merchant)


def ticket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction type and day: count, approximate median and 95th percentile of amount."""
    return R.ticket_size_quantiles(Tables(spark, tables_dir).card_txn)


def rate_limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant rates and tier rates outside their plan's limits."""
    t = Tables(spark, tables_dir)
    return R.rate_limit_violations(t.merchant_fee, t.fee_plan)
