"""Installment pricing: merchant plan terms, acquirer terms, amounts, paydays and write-back.

Join order follows the data's shape. Transactions and their merchants are joined first, then the
merchant's plan rates on (company_id, transaction_type_id), where adaptive execution broadcasts them
when their measured size allows and hot merchants are salted. Arrivals, the widest rows, meet these
terms last: they move once, to their transaction, and stay there for whatever follows. The fixed plan
and acquirer tables are broadcast outright.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions import money
from ledgerflow.functions.skew import frequent_values, salt_count, salted_join

PRICED_COLUMNS = [
    "arrival_seq",
    "transaction_id",
    "parcel_number",
    "amount",
    "net_amount",
    "acquirer_net_amount",
    "tax",
    "tax_acquirer",
    "payday",
    "acquirer_payday",
    "tax_type_id",
    "changed",
    "movement_date",
]
ARRIVAL_COLUMNS = ["arrival_seq", "transaction_id", "parcel_number", "amount", "changed", "movement_date"]
MERCHANT_TERM_COLUMNS = ["transaction_id", "company_id", "transaction_type_id", "tax_id", "tax", "number_days", "tax_type_id"]
ACQUIRER_TERM_COLUMNS = ["transaction_id", "company_id", "tax_id", "acquirer_id", "tax_acquirer_id", "tax_acquirer", "acquirer_days"]

SINGLE_TYPES = (1, 2)
INSTALLMENT_TYPE = 3
# Arrival rows that one task sorts and groups in memory.
TASK_ROWS = 250_000


class Rates:
    """The rate tables a pricing run reads: merchant plans and tiers, plans, acquirer terms."""

    def __init__(self, merchant_fee: DataFrame, fee_plan: DataFrame, acquirer_fee: DataFrame, hot_merchants: list | None = None):
        self.merchant_fee = merchant_fee
        self.fee_plan = fee_plan
        self.acquirer_fee = acquirer_fee
        # Merchants holding a large share of transactions; their joins are salted.
        self.hot_merchants = hot_merchants or []

    @classmethod
    def from_tables(cls, tables, find_hot_merchants: bool = True) -> "Rates":
        hot = frequent_values(tables.txn_merchant, "company_id") if find_hot_merchants else []
        return cls(tables.merchant_fee, tables.fee_plan, tables.acquirer_fee, hot)

    def plans(self) -> DataFrame:
        """Each merchant plan row with its plan's type, payout mode, days and payment term."""
        plan = self.fee_plan.select(
            "tax_id",
            "transaction_type_id",
            "tax_type_id",
            "number_days",
            F.col("payment_term_id").alias("plan_payment_term_id"),
        )
        return self.merchant_fee.join(F.broadcast(plan), "tax_id")

    def single_plans(self) -> DataFrame:
        return self.plans().where(F.col("transaction_type_id").isin(*SINGLE_TYPES)).select(
            "company_id", "transaction_type_id", "tax_id", F.col("percentage").alias("tax"), "number_days", "tax_type_id"
        )

    def tier_plans(self) -> DataFrame:
        """Merchant tier rates of installment plans; a tier listed twice with equal values counts once."""
        return (
            self.plans()
            .where(F.col("transaction_type_id") == INSTALLMENT_TYPE)
            .select("company_id", "transaction_type_id", "tax_id", "number_days", "tax_type_id", F.explode("tiers").alias("t"))
            .select(
                "company_id",
                "transaction_type_id",
                "tax_id",
                "number_days",
                "tax_type_id",
                F.col("t.installments").alias("installments"),
                F.col("t.percentage").alias("tax"),
            )
            .distinct()
        )

    def merchant_rates(self) -> DataFrame:
        """One lookup for both kinds of merchant terms, keyed (company, type, installment key).

        Single-payment types use installment key 0 and the plan rate; installment credit uses the
        tier's installment count and the tier rate. A transaction then needs a single equi-join.
        """
        single = self.single_plans().withColumn("installments", F.lit(0))
        return single.unionByName(self.tier_plans())

    def acquirer_single(self) -> DataFrame:
        return F.broadcast(
            self.acquirer_fee.where(F.col("transaction_type_id").isin(*SINGLE_TYPES)).select(
                "transaction_type_id",
                "acquirer_id",
                "tax_acquirer_id",
                F.col("percentage").alias("tax_acquirer"),
                F.col("number_days").alias("acquirer_days"),
            )
        )

    def acquirer_tiers(self) -> DataFrame:
        """Acquirers of installment credit with their days, and every tier any of their rows holds."""
        acq = self.acquirer_fee
        handles = acq.where(F.col("transaction_type_id") == INSTALLMENT_TYPE).select(
            "acquirer_id", F.col("number_days").alias("acquirer_days")
        )
        tiers = acq.select("acquirer_id", "tax_acquirer_id", F.explode("tiers").alias("t")).select(
            "acquirer_id",
            "tax_acquirer_id",
            F.col("t.installments").alias("installments"),
            F.col("t.percentage").alias("tax_acquirer"),
        )
        return F.broadcast(handles.join(tiers, "acquirer_id"))

    def acquirer_rates(self) -> DataFrame:
        """One broadcast lookup of acquirer terms keyed (type, installment key), as for merchants."""
        single = self.acquirer_single().withColumn("installments", F.lit(0))
        tiered = self.acquirer_tiers().withColumn("transaction_type_id", F.lit(INSTALLMENT_TYPE).cast("bigint"))
        return F.broadcast(single.unionByName(tiered))


def merchant_links(txn_merchant: DataFrame) -> DataFrame:
    """Transaction -> merchant links; identical repeated rows count once."""
    return txn_merchant.select("transaction_id", "company_id").distinct()


def installment_key(kind: Column, count: Column) -> Column:
    """0 for single-payment types, the total installment count for installment credit, else NULL."""
    return F.when(kind.isin(*SINGLE_TYPES), F.lit(0)).when(kind == INSTALLMENT_TYPE, count)


def _transaction_facts(txns: DataFrame) -> DataFrame:
    return txns.select(
        "transaction_id",
        "transaction_type_id",
        installment_key(F.col("transaction_type_id"), F.col("number_installments")).alias("installments"),
        F.to_date("date").alias("txn_day"),
    )


def _merchant_terms(left: DataFrame, rates: Rates) -> DataFrame:
    """Rows of ``left`` (with company, type and installment key) paired with each matching plan rate.

    Rows of hot merchants are spread over several tasks by transaction id (salted join).
    """
    return salted_join(
        left,
        rates.merchant_rates(),
        ["company_id", "transaction_type_id", "installments"],
        "company_id",
        rates.hot_merchants,
        F.xxhash64("transaction_id"),
        salt_count(left),
    )


def _with_acquirers(terms: DataFrame, rates: Rates) -> DataFrame:
    return terms.join(rates.acquirer_rates(), ["transaction_type_id", "installments"])


def _single_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("transaction_type_id").isin(*SINGLE_TYPES))


def _tiered_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("transaction_type_id") == INSTALLMENT_TYPE)


def _transactions_with_merchants(txns: DataFrame, txn_merchant: DataFrame) -> DataFrame:
    return _transaction_facts(txns).join(merchant_links(txn_merchant), "transaction_id")


def merchant_terms(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Merchant terms of all priced types: each (transaction, merchant, plan or tier rate) match."""
    return _merchant_terms(_transactions_with_merchants(txns, txn_merchant), rates).select(*MERCHANT_TERM_COLUMNS)


def merchant_terms_single(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Debit and single-payment credit: each (transaction, merchant, plan of the type) match."""
    terms = _merchant_terms(_single_only(_transactions_with_merchants(txns, txn_merchant)), rates)
    return terms.select(*MERCHANT_TERM_COLUMNS)


def merchant_terms_tiered(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Installment credit: the merchant tier rate for the transaction's total installment count."""
    terms = _merchant_terms(_tiered_only(_transactions_with_merchants(txns, txn_merchant)), rates)
    return terms.select(*MERCHANT_TERM_COLUMNS)


def acquirer_terms_single(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Merchant single terms with each acquirer of the type: its fee rate and payout days."""
    terms = _merchant_terms(_single_only(_transactions_with_merchants(txns, txn_merchant)), rates)
    return _with_acquirers(terms, rates).select(*ACQUIRER_TERM_COLUMNS)


def acquirer_terms_tiered(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Merchant tier terms with each installment acquirer's days and its tier fee for the count."""
    terms = _merchant_terms(_tiered_only(_transactions_with_merchants(txns, txn_merchant)), rates)
    return _with_acquirers(terms, rates).select(*ACQUIRER_TERM_COLUMNS)


def merchant_payday(kind: Column, mode: Column, day: Column, days: Column, parcel: Column) -> Column:
    """Types 1, 2: day + days. Type 3: mode 1 day + days x parcel; mode 2 day + days; else NULL."""
    return F.when(kind.isin(*SINGLE_TYPES), F.date_add(day, days)).when(
        kind == INSTALLMENT_TYPE,
        F.when(mode == 1, F.date_add(day, days * parcel)).when(mode == 2, F.date_add(day, days)),
    )


def acquirer_payday(kind: Column, day: Column, days: Column, parcel: Column) -> Column:
    """Types 1, 2: day + acquirer days. Type 3: day + acquirer days x parcel, whatever the mode."""
    return F.when(kind.isin(*SINGLE_TYPES), F.date_add(day, days)).when(
        kind == INSTALLMENT_TYPE, F.date_add(day, days * parcel)
    )


def by_transaction(arrivals: DataFrame) -> DataFrame:
    """Arrival rows dealt out by transaction, to more tasks the more rows there are.

    Joins, groups and windows on transaction_id that follow need no exchange of their own, and no
    task has to hold more rows as the input grows. The number of tasks is given, as adaptive execution
    would merge shares by their compressed size, which says little about the memory they take.
    """
    tasks = ceil(arrivals.count() / TASK_ROWS)
    rows = arrivals.select(*ARRIVAL_COLUMNS)
    if tasks <= 1:
        return rows.repartition("transaction_id")
    return rows.repartition(max(tasks, arrivals.sparkSession.sparkContext.defaultParallelism), "transaction_id")


def merchant_priced_terms(arrivals: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Arrival rows paired with every merchant term row of their transaction (no acquirer yet)."""
    terms = _merchant_terms(_transactions_with_merchants(txns, txn_merchant), rates)
    return by_transaction(arrivals).join(terms, "transaction_id")


def priced_detail(arrivals: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Every (arrival row, merchant term, acquirer term) match with amounts and paydays.

    Keeps the match's company, plan, acquirer and transaction day next to the priced columns, for
    reports that need to know which merchant or acquirer a priced row came from.
    """
    matched = _with_acquirers(merchant_priced_terms(arrivals, txns, txn_merchant, rates), rates)
    kind, parcel, day = F.col("transaction_type_id"), F.col("parcel_number"), F.col("txn_day")
    return matched.select(
        *ARRIVAL_COLUMNS,
        "company_id",
        "tax_id",
        "acquirer_id",
        "tax_acquirer_id",
        "transaction_type_id",
        "txn_day",
        "number_days",
        "acquirer_days",
        money.net_of_fee(F.col("amount"), F.col("tax")).alias("net_amount"),
        money.fee(F.col("amount"), F.col("tax_acquirer")).alias("acquirer_net_amount"),
        F.col("tax").cast(money.RATE).alias("tax"),
        F.col("tax_acquirer").cast(money.RATE).alias("tax_acquirer"),
        merchant_payday(kind, F.col("tax_type_id"), day, F.col("number_days"), parcel).alias("payday"),
        acquirer_payday(kind, day, F.col("acquirer_days"), parcel).alias("acquirer_payday"),
        F.col("tax_type_id"),
    )


def price_installments(arrivals: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Priced installments: the 13 priced columns, identical rows collapsed.

    The rows come dealt out by transaction_id, so the de-duplication needs no exchange of its own, and
    the joins that follow on transaction_id reuse the partitioning.
    """
    return priced_detail(arrivals, txns, txn_merchant, rates).select(*PRICED_COLUMNS).distinct()


def unpriced_installments(arrivals: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Distinct arrival rows that pricing drops: no merchant, plan, tier, acquirer term or type."""
    priced_txns = priced_detail(arrivals, txns, txn_merchant, rates).select("transaction_id").distinct()
    return arrivals.select(*ARRIVAL_COLUMNS).distinct().join(priced_txns, "transaction_id", "left_anti").select(*ARRIVAL_COLUMNS)


def installment_id(columns: list[str] | None = None) -> Column:
    """Replay-stable id of a priced row: SHA-256 of its columns as JSON (equal rows, equal ids)."""
    cols = columns or PRICED_COLUMNS
    # JSON would cut timestamps to milliseconds, and rows that differ in less would share an id.
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def store_priced_installments(store: DataFrame | None, priced: DataFrame) -> DataFrame:
    """The installment store after appending ``priced``; rows already stored are not added again.

    A new store keeps what else is known about the rows in further columns.
    """
    known = [c for c in priced.columns if c not in PRICED_COLUMNS] if store is None else []
    new = priced.select(installment_id().alias("transaction_installment_id"), *PRICED_COLUMNS, *known)
    if store is None:
        return new
    fresh = new.join(store.select("transaction_installment_id"), "transaction_installment_id", "left_anti")
    return store.unionByName(fresh)


def rate_write_back(priced: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Per transaction with a priced row: the merchant rate and plan payment term to write back.

    The rate is the smallest priced one (NULL only when all are NULL). One row per transaction.
    """
    taxes = priced.groupBy("transaction_id").agg(F.min("tax").alias("tax"))
    # Only priced transactions meet the plans.
    own = txns.join(taxes, "transaction_id", "left_semi")
    links = txn_merchant.join(taxes, "transaction_id", "left_semi")
    return taxes.join(payment_terms(own, links, rates), "transaction_id")


def payment_terms(txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """The payment term of each transaction with a plan of its type that one of its merchants holds.

    The plan with the smallest tax_id wins; one per merchant and type can.
    """
    first = F.min(F.struct("tax_id", "plan_payment_term_id")).alias("_plan")
    plans = rates.plans().where(F.col("tax_id").isNotNull()).groupBy("company_id", "transaction_type_id").agg(first)
    candidates = _transactions_with_merchants(txns, txn_merchant)
    paired = salted_join(
        candidates, plans, ["company_id", "transaction_type_id"], "company_id", rates.hot_merchants,
        F.xxhash64("transaction_id"), salt_count(candidates),
    )
    chosen = paired.groupBy("transaction_id").agg(F.min("_plan").alias("_plan"))
    return chosen.select("transaction_id", F.col("_plan.plan_payment_term_id").alias("payment_term_id"))


def with_payment_terms(priced: DataFrame, txns: DataFrame, txn_merchant: DataFrame, rates: Rates) -> DataFrame:
    """Priced rows with their transaction's ``payment_term_id`` and ``has_plan``, false where no plan gives one."""
    terms = payment_terms(txns, txn_merchant, rates).withColumn("has_plan", F.lit(True))
    return priced.join(terms, "transaction_id", "left").fillna(False, ["has_plan"])


def known_write_back(rows: DataFrame) -> DataFrame:
    """``rate_write_back`` of rows that hold their payment terms already."""
    return rows.where("has_plan").groupBy("transaction_id").agg(F.min("tax").alias("tax"), F.min("payment_term_id").alias("payment_term_id"))


def update_transaction_rates(txns: DataFrame, write_back: DataFrame) -> DataFrame:
    """Transactions with written-back tax and payment_term_id; others unchanged, none added or lost."""
    wb = write_back.select(
        "transaction_id", F.col("tax").alias("_tax"), F.col("payment_term_id").alias("_term"), F.lit(True).alias("_hit")
    )
    joined = txns.join(wb, "transaction_id", "left")
    hit = F.col("_hit").isNotNull()
    out = [
        F.when(hit, F.col("_tax")).otherwise(F.col("tax")).cast(money.RATE).alias("tax")
        if c == "tax"
        else F.when(hit, F.col("_term")).otherwise(F.col("payment_term_id")).alias("payment_term_id")
        if c == "payment_term_id"
        else F.col(c)
        for c in txns.columns
    ]
    return joined.select(*out)
