"""Trade ledger: validation, typing, relative weeks, import, volumes and the ledger report.

A trade is (trade_seq, trade_ts, quantity, price); ``trade_seq`` is the ledger order, since a
distributed table has no row order of its own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions import dates, numerals
from ledgerflow.functions.ordering import with_positions

TRADE_COLUMNS = ["trade_seq", "trade_ts", "quantity", "price"]
TRADE_SCHEMA = "trade_seq bigint, trade_ts timestamp_ntz, quantity bigint, price decimal(15,2)"
VOLUME = "decimal(36,2)"
TOTAL = "decimal(38,2)"
WINDOWS = ("current", "previous", "older")


# ---------------------------------------------------------------- validation and typing


def _read_once(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with the named ``values``, worked out once per row.

    Filters on a plain projection are moved below it and work out its columns again; those on a
    generated row stay above.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def parsed_entries(entries: DataFrame, **also: Column) -> DataFrame:
    """Raw entries with their numerals read (``_quantity``, ``_price``), blank flags and the values ``also`` asked for."""
    return _read_once(
        entries,
        _no_data=numerals.is_blank(F.col("data")),
        _no_quantity=numerals.is_blank(F.col("quantidade")),
        _no_price=numerals.is_blank(F.col("valor")),
        _quantity=numerals.numeral(F.col("quantidade")),
        _price=numerals.numeral(F.col("valor")),
        **also,
    )


def _good(number: str, places: int) -> Column:
    """A positive number with at most so many decimal places."""
    return F.coalesce(F.col(f"{number}.positive") & (F.col(f"{number}.places") <= places), F.lit(False))


def _valid() -> Column:
    """Whether a parsed entry passes all checks of ``reject_reasons``; a blank number is no good one."""
    return ~F.col("_no_data") & _good("_quantity", 0) & _good("_price", 2)


def reject_reasons() -> Column:
    """Failed checks of a parsed entry in fixed order; a missing field is not also reported as bad.

    A good quantity is a positive whole number, a good price a positive number of cents.
    """
    checks = [
        F.when(F.col("_no_data"), F.lit("missing_data")),
        F.when(F.col("_no_quantity"), F.lit("missing_quantity")),
        F.when(F.col("_no_price"), F.lit("missing_price")),
        F.when(~F.col("_no_quantity") & ~_good("_quantity", 0), F.lit("bad_quantity")),
        F.when(~F.col("_no_price") & ~_good("_price", 2), F.lit("bad_price")),
    ]
    return F.array_compact(F.array(*checks))


def validate_trades(entries: DataFrame, *also: str) -> DataFrame:
    """Per raw entry: trade_seq, source and the list of failed checks (empty when valid), and the columns ``also`` named."""
    return parsed_entries(entries).select("trade_seq", "source", reject_reasons().alias("reject_reasons"), *also)


def normalize_trade_dates(entries: DataFrame) -> DataFrame:
    """Form dates typed leniently (calendar rollover) and strictly; rows failing strictly are flagged."""
    read = _read_once(entries, lenient_date=dates.form_date_lenient(F.col("data")), strict_date=dates.form_date_strict(F.col("data")))
    return read.select("trade_seq", "data", "lenient_date", "strict_date", F.col("strict_date").isNull().alias("flagged"))


def ingest_posted_trades(entries: DataFrame) -> DataFrame:
    """Posted bodies to trades at midnight of their date; no range checks, unreadable numbers NULL."""
    read = parsed_entries(entries, _day=dates.posted_date(F.col("data")))
    return read.where(F.col("_day").isNotNull()).select("trade_seq", dates.at_midnight(F.col("_day")).alias("trade_ts"), *_typed_numbers())


def _typed_numbers() -> list[Column]:
    return [numerals.whole_of(F.col("_quantity")).alias("quantity"), numerals.cents_of(F.col("_price")).alias("price")]


def trade_instant(source: Column, text: Column) -> Column:
    """The instant of a raw date for its source: served ISO instant, form or posted date at 00:00."""
    return (
        F.when(source == "server", dates.served_instant(text))
        .when(source == "form", dates.at_midnight(dates.form_date_lenient(text)))
        .when(source == "post", dates.at_midnight(dates.posted_date(text)))
    )


def typed_trades(entries: DataFrame, *also: str) -> DataFrame:
    """Valid entries of every source as typed trades; rows whose date does not parse are left out.

    A valid number too large for its column is NULL. ``also`` names columns of ``entries`` to keep.
    """
    read = parsed_entries(entries, trade_ts=trade_instant(F.col("source"), F.col("data")))
    return read.where(_valid() & F.col("trade_ts").isNotNull()).select("trade_seq", "trade_ts", *_typed_numbers(), *also)


def accepted_form_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split form entries into (accepted trades at their strict date, quarantined rows with reasons)."""
    read = parsed_entries(entries.where(F.col("source") == "form"), _strict=dates.form_date_strict(F.col("data")))
    valid = _valid() & F.col("_strict").isNotNull()
    accepted = read.where(valid).select("trade_seq", dates.at_midnight(F.col("_strict")).alias("trade_ts"), *_typed_numbers())
    no_date = F.array_compact(F.array(F.when(F.col("_strict").isNull() & ~F.col("_no_data"), F.lit("bad_date"))))
    reasons = F.concat(reject_reasons(), no_date).alias("reject_reasons")
    rejected = read.where(~valid).select("trade_seq", "source", "data", "quantidade", "valor", reasons)
    return accepted, rejected


# ---------------------------------------------------------------- ledger operations


def next_seq(df: DataFrame) -> int:
    """Greatest trade_seq + 1, or 0 for an empty table (one aggregate row to the driver)."""
    top = df.agg(F.max("trade_seq")).first()[0]
    return 0 if top is None else int(top) + 1


def shifted(new: DataFrame, base: int) -> DataFrame:
    """Trades with ``base`` added to their trade_seq."""
    return new.select((F.lit(base).cast("bigint") + F.col("trade_seq")).alias("trade_seq"), "trade_ts", "quantity", "price")


def append_trades(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """Append ``new`` after the ledger, shifting its trade_seq past the ledger's; duplicates stay."""
    return ledger.select(*TRADE_COLUMNS).unionByName(shifted(new, next_seq(ledger)))


def clear_trades(ledger: DataFrame) -> DataFrame:
    """An empty ledger with the same columns and types."""
    return ledger.select(*TRADE_COLUMNS).limit(0)


def trade_volume(trades: DataFrame) -> DataFrame:
    """Trades with volume = quantity x price, exact."""
    return trades.withColumn("volume", (F.col("quantity") * F.col("price")).cast(VOLUME))


def total_volume(trades: DataFrame) -> DataFrame:
    """Exactly one row: trade count and total volume, 0 when there are no trades."""
    return trades.agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(TOTAL).alias("total_volume"),
    )


def _week_bounds(as_of: datetime) -> tuple[Column, Column, Column]:
    return dates.ntz(as_of), dates.ntz(as_of - timedelta(days=7)), dates.ntz(as_of - timedelta(days=14))


def week_predicates(as_of: datetime) -> dict[str, Column]:
    """The three overlapping relative weeks, with exact instant bounds."""
    now, week_ago, two_weeks_ago = _week_bounds(as_of)
    ts = F.col("trade_ts")
    return {
        "current": ts > week_ago,
        "previous": (ts > two_weeks_ago) & (ts < now),
        "older": ts < week_ago,
    }


def trades_current_week(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Trades after the anchor minus seven days, with no upper bound."""
    return trades.where(week_predicates(as_of)["current"])


def trades_previous_week(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Trades strictly between the anchor minus fourteen days and the anchor."""
    return trades.where(week_predicates(as_of)["previous"])


def trades_older_weeks(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Trades before the anchor minus seven days, with no lower bound."""
    return trades.where(week_predicates(as_of)["older"])


def week_volumes(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Count and volume per relative week in one scan; a trade in two weeks counts in both."""
    preds = week_predicates(as_of)
    tagged = trades.select(
        F.explode(F.array_compact(F.array(*[F.when(preds[w], F.lit(w)) for w in WINDOWS]))).alias("window"),
        (F.col("quantity") * F.col("price")).alias("_volume"),
    )
    sums = tagged.groupBy("window").agg(F.count(F.lit(1)).alias("trades"), F.sum("_volume").alias("_v"))
    every = trades.sparkSession.createDataFrame([(w,) for w in WINDOWS], "window string")
    return every.join(F.broadcast(sums), "window", "left").select(
        "window",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("_v", F.lit(0)).cast(TOTAL).alias("volume"),
    )


def import_trades(ledger: DataFrame, source: DataFrame, as_of: datetime) -> DataFrame:
    """Append the current, previous and older weeks of ``source`` in that order, duplicates kept.

    Window w (1..3) rows get trade_seq = base + (w - 1) * span + own seq, with base and span the
    greatest ledger and source seqs plus one. One scan of the source tags every window a row
    falls in; the result is a single plan, so a write of it appends all three windows or none.
    """
    base, span = next_seq(ledger), next_seq(source)
    preds = week_predicates(as_of)
    tagged = source.select(
        "*", F.explode(F.array_compact(F.array(*[F.when(preds[w], F.lit(i)) for i, w in enumerate(WINDOWS)]))).alias("_w")
    )
    shifted = tagged.select(
        (F.lit(base).cast("bigint") + F.col("_w").cast("bigint") * F.lit(span).cast("bigint") + F.col("trade_seq")).alias("trade_seq"), "trade_ts", "quantity", "price"
    )
    return ledger.select(*TRADE_COLUMNS).unionByName(shifted)


def trade_report(trades: DataFrame) -> DataFrame:
    """One line per trade in trade_seq order (day/month/year, quantity, price, volume), then a total line."""
    numbered = with_positions(trades.select(*TRADE_COLUMNS), "trade_seq", "line")
    lines = numbered.select(
        "line",
        dates.day_month_year(F.col("trade_ts")).alias("data"),
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).cast(TOTAL).alias("volume"),
        F.lit(False).alias("is_total"),
    )
    total = numbered.agg(
        (F.count(F.lit(1)) + 1).cast("bigint").alias("line"),
        F.lit(None).cast("string").alias("data"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("decimal(15,2)").alias("price"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(TOTAL).alias("volume"),
        F.lit(True).alias("is_total"),
    )
    return lines.unionByName(total)


def wire_rows(trades: DataFrame) -> DataFrame:
    """The three wire fields: ISO instant text in UTC with milliseconds, quantity and price."""
    return trades.select(
        F.date_format(F.col("trade_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("data"),
        F.col("quantity").alias("quantidade"),
        F.col("price").alias("valor"),
    )
