"""Declared schemas of the settlement and trade tables, and a reader that enforces them.

Every table is read with its declared column list and types; extra columns in the files are
pruned at the scan, and missing or retyped columns fail before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

MONEY = T.DecimalType(21, 6)
RATE = T.DecimalType(9, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MERCHANT_TIER = T.ArrayType(_schema(("installments", T.IntegerType()), ("percentage", RATE)))
_PLAN_TIER = T.ArrayType(
    _schema(
        ("installments", T.IntegerType()),
        ("percentage", RATE),
        ("percentage_minimum", RATE),
        ("percentage_maximum", RATE),
    )
)

# One image of any row of the rate tables or the user table, as carried by the change feed.
CHANGE_IMAGE = _schema(
    ("company_id", T.LongType()),
    ("tax_id", T.IntegerType()),
    ("installments", T.IntegerType()),
    ("percentage", RATE),
    ("percentage_minimum", RATE),
    ("percentage_maximum", RATE),
    ("custom", T.BooleanType()),
    ("name", T.StringType()),
    ("percentage_default", RATE),
    ("payment_term_id", T.IntegerType()),
    ("transaction_type_id", T.LongType()),
    ("tax_type_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("value_debit_instal", RATE),
    ("value_credit_cash_instal", RATE),
    ("value_2to6_instal", RATE),
    ("value_7to12_instal", RATE),
    ("days_debit", T.IntegerType()),
    ("days_credit_cash", T.IntegerType()),
    ("days_credit_2to6", T.IntegerType()),
    ("anticipated", RATE),
    ("enabled_debit", T.BooleanType()),
    ("enabled_credit_cash", T.BooleanType()),
    ("enabled_credit_2to6", T.BooleanType()),
    ("enabled_credit_7to12", T.BooleanType()),
    ("enabled_anticipated", T.BooleanType()),
    ("group_permissions_users_id", T.LongType()),
    ("password", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "card_txn": _schema(
        ("transaction_id", T.LongType()),
        ("transaction_type_id", T.LongType()),
        ("amount", MONEY),
        ("card_number", T.StringType()),
        ("date", TS),
        ("tax", RATE),
        ("created_at", TS),
        ("pos_id", T.LongType()),
        ("number_installments", T.IntegerType()),
        ("payment_term_id", T.IntegerType()),
        ("card_model_id", T.IntegerType()),
        ("card_brands_id", T.IntegerType()),
        ("currency_codes_id", T.IntegerType()),
        ("issuer_id", T.IntegerType()),
    ),
    "txn_merchant": _schema(("transaction_id", T.LongType()), ("company_id", T.LongType())),
    "txn_status": _schema(
        ("transaction_status_id", T.LongType()),
        ("transaction_id", T.LongType()),
        ("status_id", T.IntegerType()),
    ),
    "installment_in": _schema(
        ("arrival_seq", T.LongType()),
        ("transaction_id", T.LongType()),
        ("parcel_number", T.IntegerType()),
        ("amount", MONEY),
        ("changed", T.ShortType()),
        ("movement_date", TS),
    ),
    "arrival_log": _schema(
        ("arrival_seq", T.LongType()),
        ("received_at", TS),
        ("status_id", T.IntegerType()),
    ),
    "merchant_fee": _schema(
        ("company_id", T.LongType()),
        ("tax_id", T.IntegerType()),
        ("percentage", RATE),
        ("custom", T.BooleanType()),
        ("tiers", _MERCHANT_TIER),
    ),
    "fee_plan": _schema(
        ("tax_id", T.IntegerType()),
        ("name", T.StringType()),
        ("transaction_type_id", T.LongType()),
        ("tax_type_id", T.IntegerType()),
        ("category_id", T.IntegerType()),
        ("payment_term_id", T.IntegerType()),
        ("number_days", T.IntegerType()),
        ("percentage_default", RATE),
        ("percentage_minimum", RATE),
        ("percentage_maximum", RATE),
        ("tiers", _PLAN_TIER),
    ),
    "acquirer_fee": _schema(
        ("tax_acquirer_id", T.IntegerType()),
        ("acquirer_id", T.IntegerType()),
        ("transaction_type_id", T.LongType()),
        ("number_days", T.IntegerType()),
        ("percentage", RATE),
        ("tiers", _MERCHANT_TIER),
    ),
    "txn_response": _schema(
        ("response_id", T.LongType()),
        ("transaction_id", T.LongType()),
        ("received_at", TS),
    ),
    "pos_terminal": _schema(
        ("pos_id", T.LongType()),
        ("serial_number", T.StringType()),
        ("sak", T.StringType()),
    ),
    "txn_external": _schema(
        ("transaction_id", T.LongType()),
        ("acquirer_transaction_key", T.StringType()),
        ("document_number", T.StringType()),
        ("acquirer_code", T.StringType()),
    ),
    "db_change": _schema(
        ("change_seq", T.LongType()),
        ("source_table", T.StringType()),
        ("op", T.StringType()),
        ("changed_at", TS),
        ("before", CHANGE_IMAGE),
        ("after", CHANGE_IMAGE),
    ),
    "trade_entry": _schema(
        ("trade_seq", T.LongType()),
        ("source", T.StringType()),
        ("data", T.StringType()),
        ("quantidade", T.StringType()),
        ("valor", T.StringType()),
    ),
}



def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` from folder ``root`` with its declared schema.

    The files' own schema (from the Parquet footer, no data is read) must hold every declared
    column with its declared type; a missing or retyped column fails here rather than turning
    into NULLs. The scan then reads only the declared columns.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path}: columns missing or of another type: {', '.join(wrong)}")
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


class Tables:
    """Lazy bundle of the domain tables found in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a streaming source (every file in its folder is an arriving batch)."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob naming the table's file(s) works both for a single Parquet file and for a folder
        # that new files keep arriving in.
        return reader.parquet(f"{self.root.rstrip('/')}/{{{name}.parquet}}")
