"""Transaction export: one flattened row per acquirer response."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions.skew import frequent_values, salt_count, salted_join

EXPORT_COLUMNS = [
    "response_id",
    "serial_number",
    "pos_id",
    "sak",
    "transaction_id",
    "document_number",
    "acquirer_transaction_key",
    "transaction_type_id",
    "payment_term_id",
    "card_number",
    "amount",
    "number_installments",
    "card_model_id",
    "card_brands_id",
    "currency_codes_id",
    "tax",
    "date",
    "created_at",
    "acquirer_code",
]


def _greatest(*fields: str):
    """The greatest row of ``fields`` compared field by field with NULL lowest (explicit order key)."""
    key = F.struct(*[x for f in fields for x in (F.col(f).isNotNull(), F.col(f))])
    return F.max_by(F.struct(*fields), key)


def terminal_lookup(pos: DataFrame) -> DataFrame:
    """One row per terminal: the greatest (serial_number, sak)."""
    return pos.groupBy("pos_id").agg(_greatest("serial_number", "sak").alias("_pos"))


def external_lookup(external: DataFrame) -> DataFrame:
    """One row per transaction: the greatest (key, document number, acquirer code)."""
    return external.groupBy("transaction_id").agg(
        _greatest("acquirer_transaction_key", "document_number", "acquirer_code").alias("_ext")
    )


def export_detail(
    responses: DataFrame, txns: DataFrame, pos: DataFrame, external: DataFrame, hot_terminals: list | None = None
) -> DataFrame:
    """Export rows plus flags telling whether the terminal and acquirer-side lookups were found.

    Responses, transactions and acquirer identifiers are joined on transaction_id; the terminal
    lookup (one row per terminal) is joined last on pos_id.
    """
    txn_cols = [c for c in EXPORT_COLUMNS if c in txns.columns]
    rows = (
        responses.select("response_id", "transaction_id")
        .join(txns.select(*txn_cols), "transaction_id")
        .join(external_lookup(external), "transaction_id", "left")
    )
    # A virtual terminal can carry a large share of all transactions: salt its lookup join.
    hot_terminals = frequent_values(txns, "pos_id") if hot_terminals is None else hot_terminals
    rows = salted_join(
        rows, terminal_lookup(pos), ["pos_id"], "pos_id", hot_terminals, F.xxhash64("response_id"), salt_count(rows), "left"
    )
    return rows.select(
        "response_id",
        F.col("_pos.serial_number").alias("serial_number"),
        "pos_id",
        F.col("_pos.sak").alias("sak"),
        "transaction_id",
        F.col("_ext.document_number").alias("document_number"),
        F.col("_ext.acquirer_transaction_key").alias("acquirer_transaction_key"),
        *[c for c in EXPORT_COLUMNS[7:18]],
        F.col("_ext.acquirer_code").alias("acquirer_code"),
        F.col("_pos").isNotNull().alias("has_terminal"),
        F.col("_ext").isNotNull().alias("has_external"),
    )


def export_transactions(
    responses: DataFrame, txns: DataFrame, pos: DataFrame, external: DataFrame, hot_terminals: list | None = None
) -> DataFrame:
    """One row per response whose transaction exists; text copied as stored, issuer not exported."""
    return export_detail(responses, txns, pos, external, hot_terminals).select(*EXPORT_COLUMNS)


def export_lookup_gaps(detail: DataFrame) -> DataFrame:
    """Exported responses missing a terminal or acquirer-side lookup, per gap kind and acquirer code."""
    gaps = detail.select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~F.col("has_terminal"), F.lit("no_terminal")),
                    F.when(~F.col("has_external"), F.lit("no_external")),
                )
            )
        ).alias("gap"),
        "acquirer_code",
    )
    return gaps.groupBy("gap", "acquirer_code").agg(F.count(F.lit(1)).alias("responses"))
