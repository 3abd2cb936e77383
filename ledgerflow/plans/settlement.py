"""Settlement jobs and queries: lots, links, rejects, audit trail and settlement analytics.

``SettlementStore`` keeps the state of an incremental settlement in one folder. Every batch N
writes new folders under ``<part>/batch=N/attempt=<id>`` and commits last:

* ``installments`` priced installments stored by the batch (ids are replay-stable), with merchant,
  reject reason and payment term, from which all other parts are made;
* ``transactions`` ids of the batch's transactions;
* ``lots`` the lots of the merchants' buckets that the batch touched; the commit marker says where
  every bucket lies now (see ``buckets``);
* ``links``, ``rejects`` and ``rates`` the batch's links, quarantined rows and transaction rate
  write-backs (rates are applied on read, newest batch first);
* ``commits/step=batch-N/attempt=<id>`` the commit marker.

Readers use committed attempts only, so a failed attempt's files are never read and never
deleted. A committed batch is skipped when replayed, and an arrival already stored by an
earlier batch is not settled twice.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.functions import money
from ledgerflow.functions.dates import ntz
from ledgerflow.functions.ordering import named_rows, with_positions
from ledgerflow.operators import corrections as C
from ledgerflow.operators import checks
from ledgerflow.operators import lots as L
from ledgerflow.operators import offers
from ledgerflow.operators import pricing as P
from ledgerflow.operators import reports as R
from ledgerflow.operators.history import rate_periods
from ledgerflow.plans import storage
from ledgerflow.plans.buckets import BucketedTable
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import Tables

NOW = datetime(2024, 7, 1)


class SettlementStore:
    def __init__(self, spark: SparkSession, folder: str, tables: Tables, now: datetime = NOW):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = tables
        self.rates = P.Rates.from_tables(tables)
        self.now = now

    def _batches(self) -> dict[int, str]:
        """Committed batch number -> the attempt that committed it."""
        return storage.numbered(storage.commits(self.spark, self.folder), "batch")

    def last_batch(self) -> int | None:
        found = storage.newest(self.spark, self.folder, "batch")
        return found[0] if found else None

    def _lot_table(self, state: dict | None) -> BucketedTable:
        """Lots by merchant; the first batch decides the number of buckets."""
        count = state["buckets"] if state else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return BucketedTable(self.spark, f"{self.folder}/lots", "company_id", L.LOT_SCHEMA, count)

    def lots(self) -> DataFrame | None:
        found = storage.newest(self.spark, self.folder, "batch")
        return self._lot_table(found[1]).read(json.loads(found[1]["lots"])) if found else None

    def _read_parts(self, name: str) -> DataFrame | None:
        """Rows of committed batches only; files of failed attempts are never read."""
        return storage.committed_parts(self.spark, f"{self.folder}/{name}", list(self._batches().values()))

    def installments(self) -> DataFrame | None:
        rows = self._read_parts("installments")
        return None if rows is None else rows.select("transaction_installment_id", *P.PRICED_COLUMNS, "batch")

    def links(self) -> DataFrame | None:
        return self._read_parts("links")

    def rejects(self) -> DataFrame | None:
        return self._read_parts("rejects")

    def transactions(self) -> DataFrame:
        """card_txn with the newest written-back rates applied (merge on read)."""
        wb = self._read_parts("rates")
        if wb is None:
            return self.tables.card_txn
        newest = wb.groupBy("transaction_id").agg(F.max_by(F.struct("tax", "payment_term_id"), "batch").alias("_v"))
        return P.update_transaction_rates(
            self.tables.card_txn, newest.select("transaction_id", "_v.tax", "_v.payment_term_id")
        )

    def settle_batch(self, batch: int, arrivals: DataFrame, assessed: bool = False) -> None:
        """Price, store, settle and write back one batch of whole arrivals, exactly once.

        ``assessed`` arrivals are rows of ``assessed_installments``, priced before, and look nothing up.
        """
        if storage.committed_attempt(self.spark, self.folder, f"batch-{batch}"):
            return
        last, state = storage.newest(self.spark, self.folder, "batch") or (0, None)
        if batch < last:
            raise ValueError(f"batch {batch} was never settled, but batch {last} was; settle batches in order")
        attempt = storage.new_attempt()

        def at(name: str) -> str:
            return f"{self.folder}/{name}/batch={batch}/attempt={attempt}"

        lowest, highest = arrivals.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
        seen = state.get("last_arrival") if state else None
        if None not in (seen, lowest) and lowest <= seen:
            arrivals = _not_yet_stored(arrivals, self.installments(), lowest, highest)
        if not assessed:
            # The large tables are cut to the batch's transactions first, so that what is grouped and moved follows the batch.
            t, ids = self.tables, storage.write_and_read(arrivals.select("transaction_id").distinct(), at("transactions"))
            txns, links, statuses = named_rows([t.card_txn, t.txn_merchant, t.txn_status], ids, "transaction_id")
            arrivals = assessed_installments(arrivals, txns, links, statuses, self.rates)
        # Stored once: lots, links, rejects and rates all read these rows.
        stored = storage.write_and_read(P.store_priced_installments(None, arrivals), at("installments"))
        classified = stored.where("authorized")
        eligible = classified.where(F.col("reject_reason").isNull())
        table, version = self._lot_table(state), json.loads(state["lots"]) if state else {}
        touched = table.buckets_of(eligible)
        settled = L.settle_installments(eligible, table.read(version, touched), self.now)
        version = table.write(settled, f"batch={batch}/attempt={attempt}", version, touched)
        lots_after = table.read(version, touched)
        storage.write(L.link_installments(eligible, lots_after, self.now), at("links"))
        storage.write(
            classified.where(F.col("reject_reason").isNotNull()).select(
                "transaction_installment_id", "transaction_id", "arrival_seq", "parcel_number", "net_amount",
                "payday", "tax_type_id", F.col("reject_reason").alias("reason"),
            ),
            at("rejects"),
        )
        storage.write(P.known_write_back(stored), at("rates"))
        seen = max((n for n in (seen, highest) if n is not None), default=None)
        storage.commit(
            self.spark, self.folder, f"batch-{batch}", attempt, batch=batch, buckets=table.count, lots=json.dumps(version), last_arrival=seen
        )


def assessed_installments(arrivals: DataFrame, txns: DataFrame, txn_merchant: DataFrame, statuses: DataFrame, rates: P.Rates) -> DataFrame:
    """Priced rows with all that settlement asks about them: merchant, authorization, reject reason and payment term.

    Everything is looked up by transaction, where pricing leaves the rows, so they don't move again.
    """
    priced = P.price_installments(arrivals, txns, txn_merchant, rates)
    return P.with_payment_terms(L.assess(priced, txn_merchant, statuses), txns, txn_merchant, rates)


def _not_yet_stored(arrivals: DataFrame, stored: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Arrival rows without an equal stored row; the rest of an arrival split over batches stays.

    Needed only for arrivals that are no later than those before. Arrivals are stored roughly in id
    order, so the range filter lets the Parquet reader skip nearly every row group of older batches.
    """
    old = stored.where(F.col("arrival_seq").between(lowest, highest)).select(F.struct(*P.ARRIVAL_COLUMNS).alias("_arrival")).distinct()
    # Equal structs may hold NULLs.
    new = arrivals.withColumn("_arrival", F.struct(*P.ARRIVAL_COLUMNS))
    return new.join(old, "_arrival", "left_anti").drop("_arrival")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced installments of every arrival in ``tables_dir``."""
    t = _tables(spark, tables_dir)
    return P.price_installments(t.installment_in, t.card_txn, t.txn_merchant, P.Rates.from_tables(t))


def eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced rows that settlement puts into lots."""
    t = _tables(spark, tables_dir)
    return L.eligible_installments(priced(spark, tables_dir), t.txn_merchant, t.txn_status)


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of each transaction with status rows."""
    return L.latest_status(_tables(spark, tables_dir).txn_status)


def authorized_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced rows of authorized transactions with their single merchant."""
    t = _tables(spark, tables_dir)
    return L.authorized_installments(priced(spark, tables_dir), t.txn_merchant, t.txn_status)


def settlement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorized priced rows that cannot be settled, with the reason."""
    t = _tables(spark, tables_dir)
    return L.settlement_rejects(priced(spark, tables_dir), t.txn_merchant, t.txn_status)


def settle_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass settlement of every priced arrival into an empty lot table."""
    return L.settle_installments(eligible(spark, tables_dir), None, NOW)


def link_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every eligible stored installment to its lot, from an empty lot table."""
    rows = eligible(spark, tables_dir).withColumn("transaction_installment_id", P.installment_id())
    lots = L.settle_installments(rows, None, NOW)
    return L.link_installments(rows, lots, NOW)


def settlement_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit per arrival and transaction of a one-arrival-at-a-time settlement."""
    t = _tables(spark, tables_dir)
    rows = storage.write_and_read(priced(spark, tables_dir), f"{run_folder(spark, 'settlement-trace')}/priced")
    return L.settlement_trace(rows, t.txn_merchant, t.txn_status, NOW)


def settle_incoming_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: settle all arrivals as one batch into a new store."""
    t = _tables(spark, tables_dir)
    store = SettlementStore(spark, run_folder(spark, "settlement"), t)
    store.settle_batch(1, t.installment_in)
    return store.lots()


def arrival_batches(arrivals: DataFrame, batches: int) -> DataFrame:
    """Arrival rows tagged with ``batch`` 1..``batches``: consecutive arrival_seq ranges of near-equal count.

    Only the first arrival of each batch reaches the driver, and the rows are tagged where they lie.
    """
    distinct = arrivals.select("arrival_seq").distinct()
    numbered = with_positions(distinct, "arrival_seq", "_pos")
    total = numbered.count()
    batch = (F.floor((F.col("_pos") - 1) * batches / F.greatest(F.lit(total), F.lit(1))) + 1).cast("int")
    starts = sorted(numbered.groupBy(batch.alias("batch")).agg(F.min("arrival_seq").alias("first")).collect())
    if not starts:
        return arrivals.withColumn("batch", F.lit(None).cast("int"))
    begun = F.size(F.filter(F.array(*[F.lit(s["first"]) for s in starts]), lambda first: first <= F.col("arrival_seq")))
    return arrivals.withColumn("batch", F.element_at(F.array(*[F.lit(s["batch"]) for s in starts]), begun))


def settle_in_batches(spark: SparkSession, tables: Tables, folder: str, batches: int = 10) -> DataFrame:
    """Settle the arrivals in ``batches`` ordered batches, each against the lots the previous left.

    All arrivals are priced once, before the split; only those with a priced row count for it, so that
    batches are equally large. The split is persisted and committed first; each batch then commits its
    own outputs, so a restart resumes after the last finished batch.
    """
    split = storage.commits(spark, folder).get("split")
    if split is None:
        attempt = storage.new_attempt()
        t, rates = tables, P.Rates.from_tables(tables)
        found = assessed_installments(t.installment_in, t.card_txn, t.txn_merchant, t.txn_status, rates)
        rows = storage.write_and_read(found, f"{folder}/assessed/attempt={attempt}")
        arrival_batches(rows, batches).write.partitionBy("batch").option("compression", "zstd").parquet(f"{folder}/arrival_batches/attempt={attempt}")
        storage.commit(spark, folder, "split", attempt)
    else:
        attempt = split["attempt"]
    rows = spark.read.parquet(f"{folder}/arrival_batches/attempt={attempt}")
    store = SettlementStore(spark, f"{folder}/state", tables)
    for b in range(1, batches + 1):
        store.settle_batch(b, rows.where(F.col("batch") == b).drop("batch"), assessed=True)
    return store.lots()


def settle_in_arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: settle the arrivals in ten ordered, restartable batches."""
    return settle_in_batches(spark, _tables(spark, tables_dir), run_folder(spark, "batch-settlement"), 10)


def merchant_payout_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and payday: counts, gross, fee, net and running net."""
    return R.merchant_payout_calendar(eligible(spark, tables_dir))


def acquirer_receivables_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquirer and acquirer payday: rows, gross, fee and receivable."""
    t = _tables(spark, tables_dir)
    detail = P.priced_detail(t.installment_in, t.card_txn, t.txn_merchant, P.Rates.from_tables(t))
    return R.acquirer_receivables_schedule(detail, t.txn_status)


def fund_lots(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Store which acquirer payout funds which merchant lot as ``payout_lots`` in ``folder``."""
    t = _tables(spark, tables_dir)
    detail = P.priced_detail(t.installment_in, t.card_txn, t.txn_merchant, P.Rates.from_tables(t))
    rows = L.eligible_installments(detail.select(*P.PRICED_COLUMNS, "acquirer_id").distinct(), t.txn_merchant, t.txn_status)
    rows = storage.write_and_read(rows, f"{run_folder(spark, 'lot-funding')}/rows")
    lots = L.settle_installments(rows.drop("acquirer_id").distinct(), None, NOW)
    return spark.read.parquet(storage.publish(R.payout_lot_funding(R.lot_funding(rows), lots), folder, "payout_lots"))


def payout_lot_funding(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: each acquirer payout with every merchant lot it funds, and how far ahead the merchant is paid."""
    return fund_lots(spark, tables_dir, folder or run_folder(spark, "payouts"))


def acquirer_payout_calendar(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per acquirer and payout date: installments paid, amount and merchant lots funded, from the stored ``payout_lots``."""
    return R.acquirer_payout_calendar(fund_lots(spark, tables_dir, folder or run_folder(spark, "payouts")))


def settlement_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: authorized installments that settlement passed over, and the age of the oldest."""
    t = _tables(spark, tables_dir)
    return R.settlement_backlog_age(eligible(spark, tables_dir), t.arrival_log, t.card_txn, NOW)


def correct_lots(spark: SparkSession, tables: Tables, folder: str, correction: str) -> dict[str, DataFrame]:
    """Bring lots and links in line with the current statuses and store them under ``folder``.

    Returns the stored tables: ``amounts`` per merchant and payday (settled, added, withdrawn, corrected),
    ``lots`` (new ones for dates that had none), ``changes`` (every installment with its lot: kept, added
    or withdrawn) and ``links`` as they stand afterwards. A committed ``correction`` is not applied again.
    """
    done = storage.commits(spark, folder).get(correction)
    attempt = done["attempt"] if done else storage.new_attempt()

    def at(name: str) -> str:
        return f"{folder}/{name}/correction={correction}/attempt={attempt}"

    if not done:
        rates = P.Rates.from_tables(tables)
        prices = P.price_installments(tables.installment_in, tables.card_txn, tables.txn_merchant, rates)
        found = L.settled_and_due(prices, tables.txn_merchant, tables.txn_status, tables.arrival_log)
        rows = storage.write_and_read(found, at("rows"))
        storage.write(L.corrected_lots(rows), at("amounts"))
        lots = storage.write_and_read(C.numbered_lots(rows, NOW), at("lots"))
        changes = storage.write_and_read(C.corrected_links(rows, lots), at("changes"))
        linked = changes.where("change <> 'withdrawn'").select("company_lote_id", "transaction_installment_id", ntz(NOW).alias("created_at"))
        storage.write(linked, at("links"))
        storage.commit(spark, folder, correction, attempt)
    return {name: spark.read.parquet(at(name)) for name in ("amounts", "lots", "changes", "links")}


def correct_settled_lots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: per merchant and payday, the settled amount, late additions, withdrawals and the corrected amount."""
    return correct_lots(spark, _tables(spark, tables_dir), folder or run_folder(spark, "lot-corrections"), "first")["amounts"]


def correct_lot_links(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: every settled or due installment with its lot, and whether the lot keeps, gains or loses it."""
    return correct_lots(spark, _tables(spark, tables_dir), folder or run_folder(spark, "lot-corrections"), "first")["changes"]


def carry_corrections_forward(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: payouts from the run day on, after corrections of lots that were paid before.

    ``payouts`` and each merchant's open ``debts``, which the next run takes up, are left in ``folder``.
    """
    folder = folder or run_folder(spark, "carried-corrections")
    amounts = correct_lots(spark, _tables(spark, tables_dir), f"{folder}/corrections", "first")["amounts"]
    payouts = spark.read.parquet(storage.publish(C.carry_forward(amounts, NOW.date()), folder, "payouts"))
    last = payouts.groupBy("company_id").agg(F.max_by("carried_out", "payday").alias("carried_out"))
    storage.publish(last.where("carried_out < 0"), folder, "debts")
    return payouts


def publish_settlement(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: settle everything into ``folder`` and list its tables with their rows and totals.

    The tables are ``installments``, ``lots``, ``links``, ``rejects`` and ``transactions``. A folder
    takes one settlement: running again completes what is missing and changes nothing that is there.
    """
    folder = (folder or run_folder(spark, "published-settlement")).rstrip("/")
    t = _tables(spark, tables_dir)
    paths: dict[str, str] = {}

    def publish(name: str, rows: DataFrame) -> DataFrame:
        paths[name] = storage.publish(rows, folder, name)
        return spark.read.parquet(paths[name])

    # Everything is looked up once; ids, which take more room than the rows they name, are added where a table needs them.
    found = assessed_installments(t.installment_in, t.card_txn, t.txn_merchant, t.txn_status, P.Rates.from_tables(t))
    rows = storage.write_and_read(found, f"{run_folder(spark, 'published')}/assessed")
    classified = rows.where("authorized")
    settled = classified.where(F.col("reject_reason").isNull())
    installments = publish("installments", P.store_priced_installments(None, rows.select(*P.PRICED_COLUMNS)))
    lots = publish("lots", L.settle_installments(settled, None, NOW))
    links = publish("links", L.link_installments(settled.withColumn("transaction_installment_id", P.installment_id()), lots, NOW))
    rejects = publish("rejects", L.rejected(classified))
    transactions = publish("transactions", P.update_transaction_rates(t.card_txn, P.known_write_back(rows)))
    # Ids are hexadecimal; as bytes they take half the room on their way to the join.
    key = F.unhex("transaction_installment_id").alias("id")
    linked = links.select(key).join(installments.select(key, "net_amount"), "id")

    totals = [("installments", installments, "net_amount"), ("lots", lots, "amount"), ("links", linked, "net_amount"),
              ("rejects", rejects, "net_amount"), ("transactions", transactions, "amount")]
    listed = None
    for name, rows, amount in totals:
        line = rows.agg(
            F.lit(name).alias("table_name"), F.lit(paths[name]).alias("path"), F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(amount), F.lit(0)).cast(money.WIDE_MONEY).alias("total"),
        )
        listed = line if listed is None else listed.unionByName(line)
    return listed


def repeated_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installments paid by lots more than once, and the excess."""
    return R.repeated_payouts(eligible(spark, tables_dir))


def merchant_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: monthly account statement of every merchant."""
    t = _tables(spark, tables_dir)
    detail = P.priced_detail(t.installment_in, t.card_txn, t.txn_merchant, P.Rates.from_tables(t))
    rows = detail.select(*P.PRICED_COLUMNS, "txn_day").repartition("transaction_id").distinct()
    return R.merchant_account_statement(L.eligible_installments(rows, t.txn_merchant, t.txn_status))


def charged_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: rates charged on authorized transactions against the rates the change feed logged."""
    t = _tables(spark, tables_dir)
    rates = P.Rates.from_tables(t)
    terms = P.merchant_terms(t.card_txn, t.txn_merchant, rates)
    return R.charged_rate_audit(terms, t.card_txn, t.txn_status, rate_periods(t.db_change), rates.hot_merchants)


def compare_rate_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: fees of each merchant's authorized sales under every plan, against the fees charged now."""
    t = _tables(spark, tables_dir)
    rows = storage.write_and_read(priced(spark, tables_dir).select("transaction_id", "tax"), f"{run_folder(spark, 'plan-comparison')}/rates")
    charged = rows.groupBy("transaction_id").agg(F.min("tax").alias("tax"))
    return offers.compare_rate_plans(charged, t.card_txn, t.txn_merchant, t.txn_status, t.merchant_fee, t.fee_plan)


def prepay_future_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: future payout lots that merchants can have today, less the prepayment rate of their mirror plan."""
    lots = settle_installments(spark, tables_dir)
    return offers.prepay_future_lots(lots, _tables(spark, tables_dir).db_change, NOW.date())


def check_installment_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with missing, repeated or unexpected parcels or amounts that don't add up."""
    t = _tables(spark, tables_dir)
    return checks.check_installment_deliveries(t.installment_in, t.card_txn)


def merchant_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: authorized sales and those that lost their authorization."""
    t = _tables(spark, tables_dir)
    return checks.merchant_reversals(t.card_txn, t.txn_merchant, t.txn_status)


def settlement_cash_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: acquirer receipts, lot payouts, net and cumulative balance."""
    rows = eligible(spark, tables_dir)
    return R.settlement_cash_gap(rows, L.settle_installments(rows, None, NOW))


def fee_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction day: gross, merchant fees, acquirer fees and margin."""
    t = _tables(spark, tables_dir)
    detail = P.priced_detail(t.installment_in, t.card_txn, t.txn_merchant, P.Rates.from_tables(t))
    return R.fee_revenue_daily(detail, t.txn_status)


def merchant_fee_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: gross, fees, margin and margin rate."""
    return R.merchant_fee_margin(authorized_installments(spark, tables_dir))


def settlement_outputs(store: SettlementStore) -> dict[str, DataFrame | None]:
    """Everything a settlement store holds, for inspection."""
    return {
        "installments": store.installments(),
        "lots": store.lots(),
        "links": store.links(),
        "rejects": store.rejects(),
        "transactions": store.transactions(),
    }


def lot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot of a one-pass settlement: its amount against the installments linked to it.

    Goes through the stored ids and the links, as an auditor would, rather than re-deriving the
    lot keys; ``difference`` is zero when every lot is fully backed by its links.
    """
    rows = eligible(spark, tables_dir).withColumn("transaction_installment_id", P.installment_id())
    lots = L.settle_installments(rows, None, NOW)
    links = L.link_installments(rows, lots, NOW)
    linked = (
        links.join(rows.select("transaction_installment_id", "net_amount").distinct(), "transaction_installment_id")
        .groupBy("company_lote_id")
        .agg(F.count(F.lit(1)).alias("installments"), F.sum("net_amount").cast("decimal(38,6)").alias("linked_net"))
    )
    return lots.join(linked, "company_lote_id", "left").select(
        "company_lote_id",
        "company_id",
        "schedule_date",
        "amount",
        F.coalesce("installments", F.lit(0)).alias("installments"),
        "linked_net",
        (F.col("amount") - F.col("linked_net")).cast("decimal(38,6)").alias("difference"),
    )


def lot_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant after a one-pass settlement: highest lot number and number of lots."""
    return L.lot_counters(L.settle_installments(eligible(spark, tables_dir), None, NOW))
