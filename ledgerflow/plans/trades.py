"""Trade ledger jobs and queries over a tables folder.

The entries table holds trades as typed or received: ``form`` entries are the ledger, ``server``
rows the served trades of the import, ``post`` rows the posted bodies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.operators import trades as TR
from ledgerflow.plans import storage
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import Tables
from ledgerflow.sources import trades_json as wire

AS_OF = datetime(2024, 6, 24)


def entries(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Raw trade entries, optionally of one source."""
    df = Tables(spark, tables_dir).trade_entry
    return df if source is None else df.where(F.col("source") == source)


def typed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of every source."""
    return TR.typed_trades(entries(spark, tables_dir))


def typed_from(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Typed trades of one entry source (form, post or server)."""
    return TR.typed_trades(entries(spark, tables_dir, source))


def stored_trades(spark: SparkSession, tables_dir: str, *sources: str) -> DataFrame:
    """Typed trades with their ``source``, stored once: numbering them reads them more than once."""
    rows = entries(spark, tables_dir).where(F.col("source").isin(*sources)) if sources else entries(spark, tables_dir)
    return storage.write_and_read(TR.typed_trades(rows, "source"), f"{run_folder(spark, 'typed-trades')}/trades")


def validate_trades(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Reasons per entry. The new ``folder`` gets all entries (``checked``) and those with a reason (``quarantine``)."""
    folder = folder or run_folder(spark, "validation")
    checked = storage.write_and_read(TR.validate_trades(entries(spark, tables_dir), "data", "quantidade", "valor"), f"{folder}/checked")
    storage.write(checked.where(F.size("reject_reasons") > 0), f"{folder}/quarantine")
    return checked.select("trade_seq", "source", "reject_reasons")


def normalize_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form dates typed leniently and strictly, with a flag."""
    return TR.normalize_trade_dates(entries(spark, tables_dir, "form"))


def ingest_posted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted trade bodies as trades at midnight of their date."""
    return TR.ingest_posted_trades(entries(spark, tables_dir, "post"))


def trade_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with volume = quantity x price, exact."""
    return TR.trade_volume(typed_trades(spark, tables_dir))


def total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade count and total volume, zero when empty."""
    return TR.total_volume(typed_trades(spark, tables_dir))


def trades_current_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades after the anchor minus seven days, with no upper bound."""
    return TR.trades_current_week(typed_trades(spark, tables_dir), AS_OF)


def trades_previous_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades strictly between the anchor minus fourteen days and the anchor."""
    return TR.trades_previous_week(typed_trades(spark, tables_dir), AS_OF)


def trades_older_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades before the anchor minus seven days, with no lower bound."""
    return TR.trades_older_weeks(typed_trades(spark, tables_dir), AS_OF)


def week_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and volume of the current, previous and older weeks."""
    return TR.week_volumes(typed_trades(spark, tables_dir), AS_OF)


def trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger report lines in trade order, then the total line."""
    return TR.trade_report(stored_trades(spark, tables_dir))


def append_to_ledger(spark: SparkSession, folder: str, new: DataFrame) -> DataFrame:
    """Append ``new`` after the ledger stored in ``folder`` (none yet: an empty one) and return the ledger.

    Each commit records the next free trade_seq, so appending does not read the trades already there.
    """
    last, mark = storage.newest(spark, folder, "append") or (0, {"next_seq": 0})
    base = mark["next_seq"]
    attempt = storage.new_attempt()
    rows = storage.write_and_read(TR.shifted(new, base), f"{folder}/trades/append={last + 1}/attempt={attempt}")
    storage.commit(spark, folder, f"append-{last + 1}", attempt, next_seq=max(base, TR.next_seq(rows)))
    done = storage.numbered(storage.commits(spark, folder), "append")
    return storage.committed_parts(spark, f"{folder}/trades", list(done.values())).select(*TR.TRADE_COLUMNS)


def append_trades(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ledger of form trades in ``folder``, then the posted trades appended after it, duplicates kept."""
    folder = folder or run_folder(spark, "ledger")
    append_to_ledger(spark, folder, typed_from(spark, tables_dir, "form"))
    return append_to_ledger(spark, folder, typed_from(spark, tables_dir, "post"))


def clear_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a stored ledger with no rows; the schema stays."""
    ledger_path = f"{run_folder(spark, 'ledger')}/ledger"
    storage.write(typed_trades(spark, tables_dir), ledger_path)
    schema = spark.read.parquet(ledger_path).schema
    # The ledger was written by this run; clearing it replaces its rows with none.
    storage.write(spark.createDataFrame([], schema), ledger_path, mode="overwrite")
    return spark.read.parquet(ledger_path)


def import_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form ledger with the served trades' three relative weeks appended in order."""
    trades = stored_trades(spark, tables_dir, "form", "server")
    ledger, served = (trades.where(F.col("source") == source).drop("source") for source in ("form", "server"))
    return TR.import_trades(ledger, served, AS_OF)


def import_and_report(spark: SparkSession, ledger: DataFrame, source: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Import three weeks of ``source`` into ``ledger``, write the new ledger and its report.

    The import is one write of one plan, so either all three windows are appended or none.
    """
    new_ledger = storage.write_and_read(TR.import_trades(ledger, source, as_of), f"{folder}/ledger")
    return storage.write_and_read(TR.trade_report(new_ledger), f"{folder}/report")


def enter_trades_job(spark: SparkSession, form_entries: DataFrame, folder: str) -> DataFrame:
    """Validate entered trades: quarantine rejects with reasons, append accepted ones to the ledger."""
    accepted, rejected = TR.accepted_form_entries(form_entries)
    storage.write(rejected, f"{folder}/quarantine")
    ledger = spark.createDataFrame([], TR.TRADE_SCHEMA)
    storage.write(TR.append_trades(ledger, accepted), f"{folder}/ledger", mode="append")
    return spark.read.parquet(f"{folder}/ledger")


def enter_trades(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whole job: validate form entries, quarantine rejects, build the ledger, both in the new ``folder``."""
    return enter_trades_job(spark, entries(spark, tables_dir, "form"), folder or run_folder(spark, "entered-trades"))


def write_trades_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all typed trades as a JSON Lines folder and return the written objects."""
    path = f"{run_folder(spark, 'wire')}/trades"
    wire.write_trades_json(typed_trades(spark, tables_dir), path)
    return wire.read_wire_rows(spark, path)
