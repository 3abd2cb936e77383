"""Hand-built cases with known answers: pricing, lots, statement rounding, history and trades."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import export as X
from ledgerflow.operators import history as H
from ledgerflow.operators import lots as L
from ledgerflow.operators import pricing as P
from ledgerflow.operators import trades as TR
from ledgerflow.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 7, 1)
DAY = dt.datetime(2024, 1, 10, 9, 30)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _tiers(fn):
    return [(n, fn(n)) for n in range(2, 13)]


@pytest.fixture(scope="module")
def book(spark):
    """Two merchants (0: per-installment payouts, 7: grouped) and six transactions on 2024-01-10."""
    plans = _df(
        spark,
        "fee_plan",
        [
            (1, "debit", 1, 1, 1, 1, 1, D("2"), D("1"), D("4"), None),
            (2, "credit", 2, 1, 2, 2, 30, D("2"), D("1"), D("4"), None),
            (3, "installments", 3, 1, 2, 2, 30, D("3"), D("1"), D("9"), [(n, D("3"), D("1"), D("9")) for n in range(2, 13)]),
            (4, "grouped", 3, 2, 2, 3, 2, D("3"), D("1"), D("9"), [(n, D("3"), D("1"), D("9")) for n in range(2, 13)]),
        ],
    )
    fees = []
    for c in (0, 7):
        fees.append((c, 1, D("2.0") + D("0.01") * (c % 7), False, None))
        fees.append((c, 2, D("2.5") + D("0.01") * (c % 7), False, None))
        plan = 3 + c % 2
        fees.append((c, plan, D("3"), False, _tiers(lambda n: D("3") + D("0.25") * n + D("0.01") * (c % 7))))
    acquirers = _df(
        spark,
        "acquirer_fee",
        [
            (1, 1, 1, 1, D("0.8"), None),
            (2, 1, 2, 31, D("1.2"), None),
            (3, 1, 3, 31, D("1.6"), _tiers(lambda n: D("1.5") + D("0.1") * n)),
        ],
    )
    txns = _df(
        spark,
        "card_txn",
        [(i, t, D(a), "4111 **** 1111", DAY, None, DAY, 100 + i, n, None, 1, 1, 986, 1)
         for i, t, a, n in [(1, 1, "100", 1), (2, 3, "99.999999", 3), (3, 2, "200", 1), (4, 3, "100", 2), (5, 1, "10", 1), (6, 3, "130", 13)]],
    )
    links = _df(spark, "txn_merchant", [(1, 0), (2, 0), (3, 0), (4, 7), (5, 0), (6, 0), (1, 0)])
    statuses = _df(spark, "txn_status", [(10 + i, i, 6) for i in range(1, 7)] + [(20, 5, 7)])
    arrivals = []
    for seq, (txn, parcels, amount) in enumerate([(1, 1, "100"), (2, 3, "33.333333"), (3, 1, "200"), (4, 2, "50"), (5, 1, "10"), (6, 13, "10")], 1):
        arrivals += [(seq, txn, p, D(amount), 0, DAY) for p in range(1, parcels + 1)]
    arrivals.append(arrivals[0])  # the same row twice in one batch
    return {
        "rates": P.Rates(_df(spark, "merchant_fee", fees), plans, acquirers),
        "txns": txns,
        "links": links,
        "statuses": statuses,
        "arrivals": _df(spark, "installment_in", arrivals),
    }


def _priced(book):
    return P.price_installments(book["arrivals"], book["txns"], book["links"], book["rates"])


def test_pricing_amounts_and_paydays(book):
    rows = {(r.transaction_id, r.parcel_number): r for r in _priced(book).collect()}
    assert len(rows) == 8  # transaction 6 has no 13-installment tier; the repeated row collapses
    r = rows[(2, 1)]
    assert (r.tax, r.net_amount, r.tax_acquirer, r.acquirer_net_amount) == (D("3.75"), D("32.083333"), D("1.8"), D("0.600000"))
    assert (r.payday, r.acquirer_payday) == (dt.date(2024, 2, 9), dt.date(2024, 2, 10))
    assert rows[(2, 3)].payday == dt.date(2024, 4, 9)
    assert rows[(4, 2)].payday == dt.date(2024, 1, 12)  # grouped: all parcels paid together
    assert rows[(4, 2)].acquirer_payday == dt.date(2024, 3, 12)
    assert rows[(3, 1)].net_amount == D("195.000000") and rows[(3, 1)].acquirer_net_amount == D("2.400000")


def test_lots_follow_arrival_order(book):
    priced = _priced(book)
    eligible = L.eligible_installments(priced, book["links"], book["statuses"])
    lots = {(r.company_id, r.number): (r.schedule_date, r.amount) for r in L.settle_installments(eligible, None, NOW).collect()}
    assert lots == {
        (0, 1): (dt.date(2024, 1, 11), D("98.000000")),
        (0, 2): (dt.date(2024, 2, 9), D("227.083333")),
        (0, 3): (dt.date(2024, 3, 10), D("32.083333")),
        (0, 4): (dt.date(2024, 4, 9), D("32.083333")),
        (7, 1): (dt.date(2024, 1, 12), D("96.500000")),
    }


def test_two_batches_give_the_same_lots_as_one(book):
    priced = _priced(book)
    eligible = L.eligible_installments(priced, book["links"], book["statuses"])
    one = sorted(L.settle_installments(eligible, None, NOW).collect())
    first = L.settle_installments(eligible.where("arrival_seq <= 2"), None, NOW)
    both = sorted(L.settle_installments(eligible.where("arrival_seq > 2"), first, NOW).collect())
    assert one == both


def test_mode_two_lots_get_distinct_numbers_and_null_dates_do_not_block(spark):
    schema = "arrival_seq bigint, transaction_id bigint, parcel_number int, net_amount decimal(21,6), payday date, tax_type_id int, company_id bigint"
    incoming = spark.createDataFrame(
        [(9, 1, 1, D("10"), dt.date(2024, 3, 1), 2, 5), (9, 1, 2, D("20"), dt.date(2024, 3, 2), 2, 5),
         (9, 2, 1, D("1"), dt.date(2024, 5, 5), 1, 6)],
        schema,
    )
    existing = spark.createDataFrame(
        [("5:7", 7, 5, NOW, D("100"), dt.date(2024, 2, 1)), ("6:1", 1, 6, NOW, D("3"), None)], L.LOT_SCHEMA
    )
    new = {(r.company_id, r.number): r.schedule_date for r in L.next_lots(incoming, existing, 2, NOW).collect()}
    assert new == {(5, 8): dt.date(2024, 3, 1), (5, 9): dt.date(2024, 3, 2)}
    new_one = {(r.company_id, r.number) for r in L.next_lots(incoming, existing, 1, NOW).collect()}
    assert new_one == {(6, 2)}


def test_top_up_adds_only_what_is_due_on_the_date(spark):
    schema = "arrival_seq bigint, transaction_id bigint, parcel_number int, net_amount decimal(21,6), payday date, tax_type_id int, company_id bigint"
    incoming = spark.createDataFrame(
        [(9, 1, 1, D("10"), dt.date(2024, 3, 1), 2, 5), (9, 1, 2, D("20"), dt.date(2024, 3, 2), 2, 5)], schema
    )
    existing = spark.createDataFrame(
        [("5:1", 1, 5, NOW, D("100"), dt.date(2024, 3, 1)), ("5:2", 2, 5, NOW, D("100"), dt.date(2024, 3, 2))], L.LOT_SCHEMA
    )
    got = {r.number: r.amount for r in L.top_up_lots(incoming, existing, 2, NOW).collect()}
    assert got == {1: D("110"), 2: D("120")}


def _change(spark, rows):
    """Change-feed rows (made up for the test): (seq, table, op, before dict, after dict)."""
    fields = SCHEMAS["db_change"]["before"].dataType.fieldNames()

    def image(d):
        return None if d is None else tuple(d.get(f) for f in fields)

    return spark.createDataFrame(
        [(seq, table, op, DAY + dt.timedelta(minutes=seq), image(b), image(a)) for seq, table, op, b, a in rows],
        SCHEMAS["db_change"],
    )


def test_rate_history_logs_old_images(spark):
    def rate(p):
        return {"company_id": 1, "tax_id": 2, "percentage": D(p), "custom": False}

    feed = _change(
        spark,
        [
            (1, "company_tax", "insert", None, rate("2.0")),
            (2, "company_tax", "update", rate("2.0"), rate("2.5")),
            (2, "company_tax", "update", rate("2.0"), rate("2.5")),  # delivered twice
            (3, "company_tax", "update", rate("2.5"), rate("3.0")),
            (4, "company_tax", "update", rate("3.0"), rate("3.0")),
            (5, "company_tax", "delete", rate("3.0"), None),
        ],
    )
    logged = sorted((r.change_seq, r.percentage) for r in H.history_rows(feed, "company_tax", "insert").unionByName(H.history_rows(feed, "company_tax", "update")).collect())
    assert [p for _, p in logged] == [D("2.0"), D("2.0"), D("2.5"), D("3.0")]
    assert H.apply_rate_changes(spark.createDataFrame([], SCHEMAS["merchant_fee"]), feed).count() == 0
    at_3 = H.rate_as_of(feed, DAY + dt.timedelta(minutes=3)).collect()
    assert [(r.percentage, r.change_seq) for r in at_3] == [(D("3.0"), 3)]


def test_password_changes_and_retention(spark):
    def user(pw):
        return {"group_permissions_users_id": 1, "password": pw}

    feed = _change(
        spark,
        [
            (1, "group_permissions_users", "update", user("a"), user("b")),
            (2, "group_permissions_users", "update", user("b"), user("b")),
            (3, "group_permissions_users", "update", user("b"), user(None)),
            (4, "group_permissions_users", "update", user(None), user("c")),
            (5, "group_permissions_users", "update", user("c"), user("C")),
        ],
    )
    assert sorted(r.password for r in H.credential_changes(feed).collect()) == ["C", "b"]
    schema = "password_history_id bigint, group_permissions_users_id bigint, password string"
    six = spark.createDataFrame([(i, 1, f"p{i}") for i in range(1, 7)], schema)
    assert sorted(r[0] for r in H.retain_recent_credentials(None, six).collect()) == [3, 4, 5, 6]
    seven = spark.createDataFrame([(7, 1, "p7")], schema)
    assert sorted(r[0] for r in H.retain_recent_credentials(six, seven).collect()) == [2, 3, 4, 5, 6, 7]


def test_seed_trades_import_and_volume(spark):
    as_of = dt.datetime(2024, 6, 24)
    seeds = [(0, 1, "150"), (0, 2, "250"), (0, 3, "350"), (7, 1, "450"), (7, 2, "550"), (7, 3, "650"), (14, 1, "750"), (14, 2, "950"), (14, 3, "950")]
    source = spark.createDataFrame(
        [(i, as_of - dt.timedelta(days=d), q, D(p)) for i, (d, q, p) in enumerate(seeds)], TR.TRADE_SCHEMA
    )
    empty = spark.createDataFrame([], TR.TRADE_SCHEMA)
    once = TR.import_trades(empty, source, as_of)
    assert once.count() == 9
    assert TR.total_volume(once).first().total_volume == D("10700")
    twice = TR.import_trades(once, source, as_of)
    assert twice.count() == 18 and TR.total_volume(twice).first().total_volume == D("21400")
    assert TR.total_volume(TR.clear_trades(twice)).first().asDict() == {"trades": 0, "total_volume": D("0")}
    near = spark.createDataFrame([(0, as_of - dt.timedelta(days=3), 1, D("1")), (1, as_of - dt.timedelta(days=10), 1, D("1"))], TR.TRADE_SCHEMA)
    windows = {r.window: r.trades for r in TR.week_volumes(near, as_of).collect()}
    assert windows == {"current": 1, "previous": 2, "older": 1}


def test_entry_validation_and_dates(spark):
    schema = SCHEMAS["trade_entry"]
    entries = spark.createDataFrame(
        [
            (1, "form", "2023-02-30", "1", "1.00"),
            (2, "form", "2024-00-00", "1", "1"),
            (3, "form", "2024-3-5", "0", "0.0"),
            (4, "form", "2024-03-05", "1.5", "1.005"),
            (5, "post", "2024-3-5", "2", "12,50"),
            (6, "server", "2024-03-05T10:11:12.345z", " 3 ", "2.50"),
            (7, "form", "", None, " "),
            (8, "form", "2024-03-05", "３", "abc"),  # full-width digit, made up for the test
        ],
        schema,
    )
    reasons = {r.trade_seq: r.reject_reasons for r in TR.validate_trades(entries).collect()}
    assert reasons[1] == [] and reasons[3] == ["bad_quantity", "bad_price"] and reasons[4] == ["bad_quantity", "bad_price"]
    assert reasons[7] == ["missing_data", "missing_quantity", "missing_price"] and reasons[8] == ["bad_quantity", "bad_price"]
    dates = {r.trade_seq: (r.lenient_date, r.flagged) for r in TR.normalize_trade_dates(entries.where("source = 'form'")).collect()}
    assert dates[1] == (dt.date(2023, 3, 2), True) and dates[2] == (dt.date(2023, 11, 30), True) and dates[3] == (None, True)
    posted = TR.ingest_posted_trades(entries.where("source = 'post'")).first()
    assert (posted.trade_ts, posted.quantity, posted.price) == (dt.datetime(2024, 3, 5), 2, None)
    typed = {r.trade_seq: r for r in TR.typed_trades(entries).collect()}
    assert set(typed) == {1, 2, 6}
    assert typed[6].trade_ts == dt.datetime(2024, 3, 5, 10, 11, 12, 345000) and typed[6].quantity == 3
    report = TR.trade_report(spark.createDataFrame([(5, dt.datetime(2024, 3, 5), 2, D("1.50"))], TR.TRADE_SCHEMA)).collect()
    assert [(r.line, r.data, r.volume, r.is_total) for r in report] == [(1, "5/3/2024", D("3.00"), False), (2, None, D("3.00"), True)]


def test_no_cartesian_or_python_udf_in_settlement_plan(book):
    priced = _priced(book)
    eligible = L.eligible_installments(priced, book["links"], book["statuses"])
    plan = L.settle_installments(eligible, None, NOW)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_salting_hot_merchants_changes_nothing(spark, book):
    plain = _priced(book)
    r = book["rates"]
    hot = P.Rates(r.merchant_fee, r.fee_plan, r.acquirer_fee, hot_merchants=[0, 7])
    salted = P.price_installments(book["arrivals"], book["txns"], book["links"], hot)
    assert sorted(salted.collect()) == sorted(plain.collect())
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_duplicate_existing_lots_fail(spark):
    schema = "arrival_seq bigint, transaction_id bigint, parcel_number int, net_amount decimal(21,6), payday date, tax_type_id int, company_id bigint"
    incoming = spark.createDataFrame([(9, 1, 1, D("10"), dt.date(2024, 3, 1), 1, 5)], schema)
    twice = spark.createDataFrame(
        [("5:1", 1, 5, NOW, D("1"), dt.date(2024, 3, 1)), ("5:2", 2, 5, NOW, D("1"), dt.date(2024, 3, 1))], L.LOT_SCHEMA
    )
    with pytest.raises(Exception, match="two lots"):
        L.settle_installments(incoming, twice, NOW).collect()
    fine = twice.where("number = 1")
    assert L.settle_installments(incoming, fine, NOW).count() == 1


def test_reject_reasons_and_unauthorized_rows(spark):
    schema = (
        "arrival_seq bigint, transaction_id bigint, parcel_number int, amount decimal(21,6), net_amount decimal(21,6), "
        "acquirer_net_amount decimal(21,6), tax decimal(9,6), tax_acquirer decimal(9,6), payday date, "
        "acquirer_payday date, tax_type_id int, changed smallint, movement_date timestamp_ntz"
    )
    pay = dt.date(2024, 2, 1)
    priced = spark.createDataFrame(
        [
            (1, 1, 1, D("10"), D("9"), D("1"), D("1"), D("1"), pay, pay, 1, 0, DAY),  # no merchant
            (2, 2, 1, D("10"), D("9"), D("1"), D("1"), D("1"), pay, pay, 1, 0, DAY),  # two merchants
            (3, 3, 1, D("10"), D("9"), D("1"), D("1"), D("1"), None, pay, 1, 0, DAY),  # no payday
            (4, 4, 1, D("10"), D("9"), D("1"), D("1"), D("1"), pay, pay, 3, 0, DAY),  # unknown payout mode
            (5, 5, 1, D("10"), D("9"), D("1"), D("1"), D("1"), pay, pay, 2, 0, DAY),  # settles
            (6, 6, 1, D("10"), D("9"), D("1"), D("1"), D("1"), pay, pay, 1, 0, DAY),  # cancelled later
        ],
        schema,
    )
    links = _df(spark, "txn_merchant", [(2, 20), (2, 21), (3, 30), (4, 40), (5, 50), (5, 50), (6, 60)])
    statuses = _df(spark, "txn_status", [(i, i, 6) for i in range(1, 7)] + [(99, 6, 7)])
    reasons = {r.transaction_id: r.reason for r in L.settlement_rejects(priced, links, statuses).collect()}
    assert reasons == {1: "no_merchant", 2: "many_merchants", 3: "null_payday", 4: "unknown_mode"}
    eligible = L.eligible_installments(priced, links, statuses)
    assert [(r.transaction_id, r.company_id) for r in eligible.collect()] == [(5, 50)]


def test_export_lookups_and_retries(spark):
    txns = _df(
        spark,
        "card_txn",
        [(1, 1, D("10"), "4111 **** 1111 ", DAY, None, DAY, 7, 1, None, 1, 1, 986, 3),
         (2, 2, D("20"), None, DAY, D("1.5"), DAY, None, 1, 2, 1, 1, 986, 4)],
    )
    responses = _df(spark, "txn_response", [(100, 1, DAY), (101, 1, DAY), (102, 2, DAY), (103, 9, DAY), (104, None, DAY)])
    pos = _df(spark, "pos_terminal", [(7, "sn-a", None), (7, "sn-a", "k1"), (7, None, "zz")])
    external = _df(spark, "txn_external", [(1, "key1", " 123 ", "ACQ"), (1, "key1", None, "acq")])
    rows = {r.response_id: r for r in X.export_transactions(responses, txns, pos, external).collect()}
    assert set(rows) == {100, 101, 102}
    assert (rows[100].serial_number, rows[100].sak) == ("sn-a", "k1")
    assert (rows[100].document_number, rows[100].acquirer_code) == (" 123 ", "ACQ")
    assert rows[100].card_number == "4111 **** 1111 "
    r = rows[102]
    assert (r.serial_number, r.sak, r.document_number, r.acquirer_transaction_key, r.acquirer_code) == (None,) * 5
    assert "issuer_id" not in X.EXPORT_COLUMNS
