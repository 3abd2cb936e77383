"""Corrections after settlement: which lot gains or loses which installment, and who owes what.

Settlement looks at a delivery once. Transactions authorized later are still to be paid, and those
cancelled later were paid in excess. ``lots.settled_and_due`` marks the rows; lots keep their numbers.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.functions import money
from ledgerflow.operators import lots as L
from ledgerflow.operators.pricing import installment_id


def numbered_lots(rows: DataFrame, now: datetime) -> DataFrame:
    """Lot columns of all lots of ``settled`` rows, and of new ones for ``due`` rows on other dates.

    New lots get the numbers after the merchant's highest one. Amounts are those of ``due`` rows, 0
    where a correction empties a lot.
    """
    settled = L.settle_installments(rows.where("settled"), None, now)
    after = L.settle_installments(rows.where("due"), settled.withColumn("amount", F.lit(0).cast(money.MONEY)), now)
    return after.withColumn("amount", F.coalesce("amount", F.lit(0).cast(money.MONEY)))


def corrected_links(rows: DataFrame, lots: DataFrame) -> DataFrame:
    """Every ``settled`` or ``due`` row with its lot and the ``change``: kept, added or withdrawn.

    Rows without an id get it after the join: the columns behind it take less room on the way.
    """
    stored = "transaction_installment_id"
    identity = F.col(stored) if stored in rows.columns else installment_id().alias(stored)
    change = F.when(F.col("settled") & F.col("due"), "kept").when(F.col("due"), "added").otherwise("withdrawn")
    keys = lots.select("company_lote_id", "company_id", F.col("schedule_date").alias("payday"))
    return rows.join(keys, ["company_id", "payday"]).select(
        identity, "company_lote_id", change.alias("change"), "company_id", "payday",
        "arrival_seq", "transaction_id", "parcel_number", "net_amount",
    )


def carry_forward(corrected: DataFrame, run_day: date, debts: DataFrame | None = None) -> DataFrame:
    """What each merchant is paid from ``run_day`` on when corrections of paid lots are settled first.

    ``corrected`` are ``lots.corrected_lots``. Lots of earlier paydays are paid, so their corrections
    are carried into the run day; ``debts`` (``company_id``, ``carried_out``) from an earlier run are
    carried in as well. No payout is below 0: what a merchant owes beyond it is carried on. The balance
    after each payday follows from running sums and their highest value so far, with no step per payday.
    """
    wide, day = money.WIDE_MONEY, F.lit(run_day)
    zero, past = F.lit(0).cast(wide), F.col("payday") < day
    change = (F.col("corrected_amount") - F.col("settled_amount")).cast(wide)

    def entry(payday: Column, change: Column, due: Column) -> Column:
        return F.struct(payday.alias("payday"), change.alias("change"), due.alias("due"))

    own = F.when(past, entry(day, change, zero)).otherwise(entry(F.col("payday"), zero, F.col("corrected_amount").cast(wide)))
    moved = corrected.select("company_id", F.inline(F.array(own, entry(day, zero, zero))))
    if debts is not None:
        moved = moved.unionByName(debts.select("company_id", day.alias("payday"), F.col("carried_out").alias("change"), zero.alias("due")))
    days = moved.groupBy("company_id", "payday").agg(F.sum("change").alias("change"), F.sum("due").alias("due"))
    upto = Window.partitionBy("company_id").orderBy("payday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = days.withColumn("total", F.sum(F.col("change") + F.col("due")).over(upto))
    closed = total.withColumn("carried_out", F.col("total") - F.greatest(F.lit(0), F.max("total").over(upto)))
    before = F.lag("carried_out", 1).over(Window.partitionBy("company_id").orderBy("payday"))
    carried = closed.withColumn("carried_in", F.coalesce(before, F.lit(0)) + F.col("change"))
    paid = F.col("carried_in") + F.col("due") - F.col("carried_out")
    return carried.select(
        "company_id", "payday", F.col("carried_in").cast(wide).alias("carried_in"), F.col("due").cast(wide).alias("amount_due"),
        paid.cast(wide).alias("paid"), F.col("carried_out").cast(wide).alias("carried_out"),
    )
