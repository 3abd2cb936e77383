"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a self-contained query over the tables registered as views under their own
names. They are written independently of the Spark plans and in a different shape (grouped
joins and correlated counts where the Spark plans use windows), so that a shared mistake is
unlikely; the tests run both and compare the rows.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2024-07-01 00:00:00'"
AS_OF = "TIMESTAMP '2024-06-24 00:00:00'"
RATES_AT = "TIMESTAMP '2024-04-01 00:00:00'"

PRICED_COLS = (
    "arrival_seq, transaction_id, parcel_number, amount, net_amount, acquirer_net_amount, tax, tax_acquirer, "
    "payday, acquirer_payday, tax_type_id, changed, movement_date"
)

# Merchant terms (single and tiered), acquirer terms, priced detail and priced rows.
_PRICING = """
links AS (SELECT DISTINCT transaction_id, company_id FROM txn_merchant),
plans AS (
  SELECT mf.company_id, mf.tax_id, mf.percentage, mf.tiers, fp.transaction_type_id, fp.tax_type_id,
         fp.number_days, fp.payment_term_id
  FROM merchant_fee mf JOIN fee_plan fp ON fp.tax_id = mf.tax_id),
plan_tiers AS (
  SELECT DISTINCT company_id, tax_id, transaction_type_id, number_days, tax_type_id,
         tier.installments AS installments, tier.percentage AS tax
  FROM (SELECT *, unnest(tiers) AS tier FROM plans WHERE transaction_type_id = 3)),
mterms AS (
  SELECT t.transaction_id, l.company_id, t.transaction_type_id, p.tax_id, p.percentage AS tax, p.number_days,
         p.tax_type_id, CAST(t.date AS DATE) AS day, CAST(NULL AS INTEGER) AS installments
  FROM card_txn t JOIN links l ON l.transaction_id = t.transaction_id
  JOIN plans p ON p.company_id = l.company_id AND p.transaction_type_id = t.transaction_type_id
  WHERE t.transaction_type_id IN (1, 2)
  UNION ALL
  SELECT t.transaction_id, l.company_id, t.transaction_type_id, q.tax_id, q.tax, q.number_days, q.tax_type_id,
         CAST(t.date AS DATE), q.installments
  FROM card_txn t JOIN links l ON l.transaction_id = t.transaction_id
  JOIN plan_tiers q ON q.company_id = l.company_id AND q.installments = t.number_installments
  WHERE t.transaction_type_id = 3),
acq_tiers AS (
  SELECT h.acquirer_id, h.number_days AS acquirer_days, x.tax_acquirer_id, x.tier.installments AS installments,
         x.tier.percentage AS tax_acquirer
  FROM (SELECT acquirer_id, number_days FROM acquirer_fee WHERE transaction_type_id = 3) h
  JOIN (SELECT acquirer_id, tax_acquirer_id, unnest(tiers) AS tier FROM acquirer_fee) x ON x.acquirer_id = h.acquirer_id),
aterms AS (
  SELECT m.*, a.acquirer_id, a.tax_acquirer_id, a.percentage AS tax_acquirer, a.number_days AS acquirer_days
  FROM mterms m JOIN acquirer_fee a ON a.transaction_type_id = m.transaction_type_id
  WHERE m.transaction_type_id IN (1, 2)
  UNION ALL
  SELECT m.*, a.acquirer_id, a.tax_acquirer_id, a.tax_acquirer, a.acquirer_days
  FROM mterms m JOIN acq_tiers a ON a.installments = m.installments
  WHERE m.transaction_type_id = 3),
detail AS (
  SELECT i.arrival_seq, i.transaction_id, i.parcel_number, i.amount, i.changed, i.movement_date,
         a.company_id, a.tax_id, a.acquirer_id, a.tax_acquirer_id, a.transaction_type_id, a.day,
         CAST(round(i.amount - i.amount * a.tax * 0.01, 6) AS DECIMAL(21,6)) AS net_amount,
         CAST(round(i.amount * a.tax_acquirer * 0.01, 6) AS DECIMAL(21,6)) AS acquirer_net_amount,
         a.tax, a.tax_acquirer,
         CASE WHEN a.transaction_type_id IN (1, 2) THEN a.day + a.number_days
              WHEN a.transaction_type_id = 3 THEN
                CASE a.tax_type_id WHEN 1 THEN a.day + a.number_days * i.parcel_number
                                   WHEN 2 THEN a.day + a.number_days END END AS payday,
         CASE WHEN a.transaction_type_id IN (1, 2) THEN a.day + a.acquirer_days
              WHEN a.transaction_type_id = 3 THEN a.day + a.acquirer_days * i.parcel_number END AS acquirer_payday,
         a.tax_type_id
  FROM installment_in i JOIN aterms a ON a.transaction_id = i.transaction_id),
priced AS (SELECT DISTINCT """ + PRICED_COLS + """ FROM detail)"""

# Current status, merchants per transaction, authorized and eligible priced rows.
_SETTLE = _PRICING + """,
status AS (SELECT transaction_id, arg_max(status_id, transaction_status_id) AS status_id FROM txn_status GROUP BY transaction_id),
merchants AS (
  SELECT transaction_id, count(DISTINCT company_id) AS merchants, min(company_id) AS only_company
  FROM txn_merchant GROUP BY transaction_id),
authorized AS (
  SELECT p.*, CASE WHEN m.merchants = 1 THEN m.only_company END AS company_id, m.merchants
  FROM priced p JOIN status s ON s.transaction_id = p.transaction_id AND s.status_id = 6
  LEFT JOIN merchants m ON m.transaction_id = p.transaction_id),
eligible AS (SELECT * FROM authorized WHERE merchants = 1 AND payday IS NOT NULL AND tax_type_id IN (1, 2))"""


def _lots_from(rows: str, name: str, offsets: str | None = None) -> str:
    """CTEs numbering the (company, payday) lots of ``rows`` per merchant by a correlated count.

    ``offsets`` names a relation (company_id, last_number) added to the numbers.
    """
    base = f"coalesce((SELECT o.last_number FROM {offsets} o WHERE o.company_id = a.company_id), 0)" if offsets else "0"
    return f"""
{name}_keys AS (
  SELECT company_id, payday, sum(net_amount) AS amount, min(arrival_seq) AS first_arrival,
         bool_or(tax_type_id = 1) AS mode1, bool_or(tax_type_id = 2) AS mode2
  FROM {rows} GROUP BY company_id, payday),
{name}_first AS (
  SELECT k.*, (SELECT min(coalesce(CAST(e.parcel_number AS BIGINT), -2147483649)) FROM {rows} e
               WHERE e.company_id = k.company_id AND e.payday = k.payday AND e.arrival_seq = k.first_arrival) AS first_parcel
  FROM {name}_keys k),
{name} AS (
  SELECT a.company_id, a.payday AS schedule_date, a.amount, a.mode1, a.mode2,
         CAST({base} + (SELECT count(*) FROM {name}_first b WHERE b.company_id = a.company_id AND (
             b.first_arrival < a.first_arrival OR (b.first_arrival = a.first_arrival AND (
             b.first_parcel < a.first_parcel OR (b.first_parcel = a.first_parcel AND b.payday <= a.payday))))) AS INTEGER) AS number
  FROM {name}_first a)"""


_LOT_SELECT = """CAST(company_id AS VARCHAR) || ':' || CAST(number AS VARCHAR) AS company_lote_id, number, company_id,
  """ + NOW + """ AS created_at, CAST(amount AS DECIMAL(21,6)) AS amount, schedule_date"""

MERCHANT_TERMS_SINGLE = "WITH " + _PRICING + """
SELECT transaction_id, company_id, transaction_type_id, tax_id, tax, number_days, tax_type_id
FROM mterms WHERE transaction_type_id IN (1, 2)"""

MERCHANT_TERMS_TIERED = "WITH " + _PRICING + """
SELECT transaction_id, company_id, transaction_type_id, tax_id, tax, number_days, tax_type_id
FROM mterms WHERE transaction_type_id = 3"""

ACQUIRER_TERMS_SINGLE = "WITH " + _PRICING + """
SELECT transaction_id, company_id, tax_id, acquirer_id, tax_acquirer_id, tax_acquirer, acquirer_days
FROM aterms WHERE transaction_type_id IN (1, 2)"""

ACQUIRER_TERMS_TIERED = "WITH " + _PRICING + """
SELECT transaction_id, company_id, tax_id, acquirer_id, tax_acquirer_id, tax_acquirer, acquirer_days
FROM aterms WHERE transaction_type_id = 3"""

INSTALLMENT_AMOUNTS = "WITH " + _PRICING + """
SELECT arrival_seq, transaction_id, parcel_number, amount, tax, tax_acquirer, net_amount, acquirer_net_amount FROM detail"""

MERCHANT_PAYDAYS = "WITH " + _PRICING + """
SELECT i.arrival_seq, i.transaction_id, i.parcel_number, m.tax_id, m.tax_type_id,
       CASE WHEN m.transaction_type_id IN (1, 2) THEN m.day + m.number_days
            WHEN m.tax_type_id = 1 THEN m.day + m.number_days * i.parcel_number
            WHEN m.tax_type_id = 2 THEN m.day + m.number_days END AS payday
FROM installment_in i JOIN mterms m ON m.transaction_id = i.transaction_id"""

ACQUIRER_PAYDAYS = "WITH " + _PRICING + """
SELECT arrival_seq, transaction_id, parcel_number, tax_acquirer_id, acquirer_payday FROM detail"""

PRICE_INSTALLMENTS = "WITH " + _PRICING + "\nSELECT * FROM priced"

UNPRICED_INSTALLMENTS = "WITH " + _PRICING + """
SELECT DISTINCT i.arrival_seq, i.transaction_id, i.parcel_number, i.amount, i.changed, i.movement_date
FROM installment_in i
WHERE NOT EXISTS (SELECT 1 FROM priced p WHERE p.arrival_seq IS NOT DISTINCT FROM i.arrival_seq
  AND p.transaction_id = i.transaction_id AND p.parcel_number IS NOT DISTINCT FROM i.parcel_number
  AND p.amount IS NOT DISTINCT FROM i.amount AND p.changed IS NOT DISTINCT FROM i.changed
  AND p.movement_date IS NOT DISTINCT FROM i.movement_date)"""

UPDATE_TRANSACTION_RATES = "WITH " + _PRICING + """,
cand AS (
  SELECT t.transaction_id, p.tax_id, p.payment_term_id
  FROM card_txn t JOIN links l ON l.transaction_id = t.transaction_id
  JOIN plans p ON p.company_id = l.company_id AND p.transaction_type_id = t.transaction_type_id
  WHERE t.transaction_id IN (SELECT transaction_id FROM priced)),
best_plan AS (
  SELECT c.transaction_id, min(c.payment_term_id) AS payment_term_id FROM cand c
  WHERE c.tax_id = (SELECT min(c2.tax_id) FROM cand c2 WHERE c2.transaction_id = c.transaction_id)
  GROUP BY c.transaction_id),
best_tax AS (SELECT transaction_id, min(tax) AS tax FROM priced GROUP BY transaction_id)
SELECT t.transaction_id, t.transaction_type_id, t.amount, t.card_number, t.date,
       CASE WHEN b.transaction_id IS NOT NULL THEN bt.tax ELSE t.tax END AS tax,
       t.created_at, t.pos_id, t.number_installments,
       CASE WHEN b.transaction_id IS NOT NULL THEN b.payment_term_id ELSE t.payment_term_id END AS payment_term_id,
       t.card_model_id, t.card_brands_id, t.currency_codes_id, t.issuer_id
FROM card_txn t LEFT JOIN best_plan b ON b.transaction_id = t.transaction_id
LEFT JOIN best_tax bt ON bt.transaction_id = t.transaction_id"""

LATEST_STATUS = """
SELECT s.transaction_id, s.status_id FROM txn_status s
WHERE s.transaction_status_id = (SELECT max(x.transaction_status_id) FROM txn_status x WHERE x.transaction_id = s.transaction_id)"""

AUTHORIZED_INSTALLMENTS = "WITH " + _SETTLE + "\nSELECT " + PRICED_COLS + ", company_id FROM authorized"

SETTLEMENT_REJECTS = "WITH " + _SETTLE + """
SELECT transaction_id, arrival_seq, parcel_number, net_amount, payday, tax_type_id,
       CASE WHEN merchants IS NULL THEN 'no_merchant' WHEN merchants > 1 THEN 'many_merchants'
            WHEN payday IS NULL THEN 'null_payday' ELSE 'unknown_mode' END AS reason
FROM authorized
WHERE NOT coalesce(merchants = 1 AND payday IS NOT NULL AND tax_type_id IN (1, 2), false)"""

SETTLE_INSTALLMENTS = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + "\nSELECT " + _LOT_SELECT + " FROM lots"

MERCHANT_PAYOUT_CALENDAR = "WITH " + _SETTLE + """,
daily AS (
  SELECT company_id, payday, count(*) AS installments, count(DISTINCT transaction_id) AS transactions,
         CAST(sum(amount) AS DECIMAL(38,6)) AS gross, CAST(sum(amount - net_amount) AS DECIMAL(38,6)) AS merchant_fee,
         CAST(sum(net_amount) AS DECIMAL(38,6)) AS net
  FROM eligible GROUP BY company_id, payday)
SELECT d.*, CAST((SELECT sum(x.net) FROM daily x WHERE x.company_id = d.company_id AND x.payday <= d.payday) AS DECIMAL(38,6)) AS running_net
FROM daily d"""

ACQUIRER_RECEIVABLES_SCHEDULE = "WITH " + _SETTLE + """,
rows AS (SELECT DISTINCT """ + PRICED_COLS + """, acquirer_id FROM detail
         WHERE transaction_id IN (SELECT transaction_id FROM status WHERE status_id = 6))
SELECT acquirer_id, acquirer_payday, count(*) AS installments, CAST(sum(amount) AS DECIMAL(38,6)) AS gross,
       CAST(sum(acquirer_net_amount) AS DECIMAL(38,6)) AS acquirer_fee,
       CAST(sum(amount) - sum(acquirer_net_amount) AS DECIMAL(38,6)) AS receivable
FROM rows GROUP BY acquirer_id, acquirer_payday"""

_PAYOUTS = "WITH " + _SETTLE + """,
terms AS (SELECT DISTINCT """ + PRICED_COLS + """, acquirer_id FROM detail),
rows AS (SELECT e.*, t.acquirer_id FROM eligible e JOIN terms t ON e.transaction_id = t.transaction_id
         AND row(e.arrival_seq, e.parcel_number, e.amount, e.net_amount, e.acquirer_net_amount, e.tax, e.tax_acquirer,
                 e.payday, e.acquirer_payday, e.tax_type_id, e.changed, e.movement_date)
         IS NOT DISTINCT FROM
             row(t.arrival_seq, t.parcel_number, t.amount, t.net_amount, t.acquirer_net_amount, t.tax, t.tax_acquirer,
                 t.payday, t.acquirer_payday, t.tax_type_id, t.changed, t.movement_date))"""
ACQUIRER_PAYOUT_CALENDAR = _PAYOUTS + """
SELECT acquirer_id, acquirer_payday, count(*) AS installments,
       CAST(coalesce(sum(amount - acquirer_net_amount), 0) AS DECIMAL(38,6)) AS payout,
       count(DISTINCT (company_id, payday)) AS lots, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,6)) AS lots_net
FROM rows GROUP BY acquirer_id, acquirer_payday"""

PAYOUT_LOT_FUNDING = _PAYOUTS + "," + _lots_from("eligible", "lots") + """
SELECT r.acquirer_id, r.acquirer_payday, CAST(l.company_id AS VARCHAR) || ':' || CAST(l.number AS VARCHAR) AS company_lote_id,
       l.company_id, l.schedule_date, count(*) AS installments,
       CAST(coalesce(sum(r.amount - r.acquirer_net_amount), 0) AS DECIMAL(38,6)) AS payout,
       CAST(coalesce(sum(r.net_amount), 0) AS DECIMAL(38,6)) AS lot_net,
       CAST(r.acquirer_payday - l.schedule_date AS INTEGER) AS days_ahead
FROM rows r JOIN lots l ON l.company_id = r.company_id AND l.schedule_date = r.payday
GROUP BY r.acquirer_id, r.acquirer_payday, l.company_id, l.number, l.schedule_date"""

SETTLEMENT_BACKLOG_AGE = "WITH " + _SETTLE + """
SELECT company_id, count(*) AS installments, count(DISTINCT e.transaction_id) AS transactions,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,6)) AS net_amount, min(c.date) AS oldest_at,
       CAST(date_diff('day', CAST(min(c.date) AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days
FROM eligible e LEFT JOIN (SELECT transaction_id, min(date) AS date FROM card_txn GROUP BY 1) c USING (transaction_id)
WHERE arrival_seq NOT IN (SELECT arrival_seq FROM arrival_log WHERE status_id = 6 AND arrival_seq IS NOT NULL)
GROUP BY company_id"""

SETTLEMENT_CASH_GAP = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + """,
inflow AS (SELECT acquirer_payday AS day, sum(amount - acquirer_net_amount) AS v FROM eligible
           WHERE acquirer_payday IS NOT NULL GROUP BY 1),
outflow AS (SELECT schedule_date AS day, sum(amount) AS v FROM lots GROUP BY 1),
days AS (
  SELECT coalesce(i.day, o.day) AS day, CAST(coalesce(i.v, 0) AS DECIMAL(38,6)) AS inflow,
         CAST(coalesce(o.v, 0) AS DECIMAL(38,6)) AS outflow
  FROM inflow i FULL OUTER JOIN outflow o ON o.day = i.day)
SELECT d.day, d.inflow, d.outflow, CAST(d.inflow - d.outflow AS DECIMAL(38,6)) AS net,
       CAST((SELECT sum(x.inflow - x.outflow) FROM days x WHERE x.day <= d.day) AS DECIMAL(38,6)) AS balance
FROM days d"""

FEE_REVENUE_DAILY = "WITH " + _SETTLE + """,
rows AS (SELECT DISTINCT """ + PRICED_COLS + """, day FROM detail
         WHERE transaction_id IN (SELECT transaction_id FROM status WHERE status_id = 6))
SELECT day, count(DISTINCT transaction_id) AS transactions, CAST(sum(amount) AS DECIMAL(38,6)) AS gross,
       CAST(sum(amount - net_amount) AS DECIMAL(38,6)) AS merchant_fees,
       CAST(sum(acquirer_net_amount) AS DECIMAL(38,6)) AS acquirer_fees,
       CAST(sum(amount - net_amount) - sum(acquirer_net_amount) AS DECIMAL(38,6)) AS margin
FROM rows GROUP BY day"""

MERCHANT_FEE_MARGIN = "WITH " + _SETTLE + """,
per AS (
  SELECT company_id, CAST(sum(amount) AS DECIMAL(38,6)) AS gross, CAST(sum(amount - net_amount) AS DECIMAL(38,6)) AS merchant_fees,
         CAST(sum(acquirer_net_amount) AS DECIMAL(38,6)) AS acquirer_fees
  FROM authorized WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT company_id, gross, merchant_fees, acquirer_fees, CAST(merchant_fees - acquirer_fees AS DECIMAL(38,6)) AS margin,
       CASE WHEN gross <> 0 THEN CAST(merchant_fees - acquirer_fees AS DOUBLE) / CAST(gross AS DOUBLE) END AS margin_rate
FROM per"""

_STATEMENT = "WITH " + _PRICING + """,
per_txn AS (
  SELECT transaction_id, max(parcel_number) AS top,
         sum(net_amount) AS s_net, sum(net_amount - net_amount % 0.01) AS t_net, max(net_amount) AS m_net,
         sum(acquirer_net_amount) AS s_acq, sum(acquirer_net_amount - acquirer_net_amount % 0.01) AS t_acq,
         max(acquirer_net_amount) AS m_acq
  FROM priced GROUP BY transaction_id),
statement AS (
  SELECT p.arrival_seq, p.transaction_id, p.parcel_number, p.amount,
    CAST(CASE WHEN p.parcel_number = 1 THEN
           CASE WHEN g.top = 1 THEN round(g.m_net, 2) ELSE round(g.s_net - g.t_net + (g.m_net - g.m_net % 0.01), 2) END
         ELSE p.net_amount - p.net_amount % 0.01 END AS DECIMAL(21,2)) AS net_amount,
    CAST(CASE WHEN p.parcel_number = 1 THEN
           CASE WHEN g.top = 1 THEN round(g.m_acq, 2) ELSE round(g.s_acq - g.t_acq + (g.m_acq - g.m_acq % 0.01), 2) END
         ELSE p.acquirer_net_amount - p.acquirer_net_amount % 0.01 END AS DECIMAL(21,2)) AS acquirer_net_amount,
    p.tax, p.tax_acquirer, p.payday, p.acquirer_payday, p.tax_type_id, p.changed, p.movement_date
  FROM priced p JOIN per_txn g ON g.transaction_id = p.transaction_id
  WHERE p.parcel_number >= 1)"""

INSTALLMENT_STATEMENT = _STATEMENT + "\nSELECT * FROM statement"
FIRST_PARCEL_AMOUNTS = _STATEMENT + "\nSELECT * FROM statement WHERE parcel_number = 1"
LATER_PARCEL_AMOUNTS = _STATEMENT + "\nSELECT * FROM statement WHERE parcel_number > 1"
STATEMENT_RESIDUE_CHECK = _STATEMENT + """,
sums AS (
  SELECT p.transaction_id, CAST(round(sum(p.net_amount), 2) AS DECIMAL(38,2)) AS priced_net,
         bool_or(p.parcel_number = 1) AS has_first
  FROM priced p GROUP BY p.transaction_id),
shown AS (SELECT transaction_id, sum(net_amount) AS v FROM statement GROUP BY transaction_id)
SELECT s.transaction_id, s.priced_net, CAST(coalesce(w.v, 0) AS DECIMAL(38,2)) AS statement_net,
       CAST(coalesce(w.v, 0) - s.priced_net AS DECIMAL(38,2)) AS difference, coalesce(s.has_first, false) AS has_first_parcel
FROM sums s LEFT JOIN shown w ON w.transaction_id = s.transaction_id
WHERE s.priced_net IS DISTINCT FROM CAST(coalesce(w.v, 0) AS DECIMAL(38,2))"""

_EXPORT = """WITH
pos AS (
  SELECT pos_id, arg_max({'serial_number': serial_number, 'sak': sak},
                         {'a': serial_number IS NOT NULL, 'b': serial_number, 'c': sak IS NOT NULL, 'd': sak}) AS v
  FROM pos_terminal GROUP BY pos_id),
ext AS (
  SELECT transaction_id,
         arg_max({'k': acquirer_transaction_key, 'd': document_number, 'c': acquirer_code},
                 {'a': acquirer_transaction_key IS NOT NULL, 'b': acquirer_transaction_key,
                  'c': document_number IS NOT NULL, 'd': document_number,
                  'e': acquirer_code IS NOT NULL, 'f': acquirer_code}) AS v
  FROM txn_external GROUP BY transaction_id),
export AS (
  SELECT r.response_id, p.v.serial_number AS serial_number, t.pos_id, p.v.sak AS sak, t.transaction_id,
         e.v.d AS document_number, e.v.k AS acquirer_transaction_key, t.transaction_type_id, t.payment_term_id,
         t.card_number, t.amount, t.number_installments, t.card_model_id, t.card_brands_id, t.currency_codes_id,
         t.tax, t.date, t.created_at, e.v.c AS acquirer_code,
         p.pos_id IS NOT NULL AS has_terminal, e.transaction_id IS NOT NULL AS has_external
  FROM txn_response r JOIN card_txn t ON t.transaction_id = r.transaction_id
  LEFT JOIN pos p ON p.pos_id = t.pos_id LEFT JOIN ext e ON e.transaction_id = t.transaction_id)"""

EXPORT_TRANSACTIONS = _EXPORT + """
SELECT response_id, serial_number, pos_id, sak, transaction_id, document_number, acquirer_transaction_key,
       transaction_type_id, payment_term_id, card_number, amount, number_installments, card_model_id, card_brands_id,
       currency_codes_id, tax, date, created_at, acquirer_code FROM export"""

EXPORT_LOOKUP_GAPS = _EXPORT + """
SELECT gap, acquirer_code, count(*) AS responses FROM (
  SELECT 'no_terminal' AS gap, acquirer_code FROM export WHERE NOT has_terminal
  UNION ALL
  SELECT 'no_external' AS gap, acquirer_code FROM export WHERE NOT has_external)
GROUP BY gap, acquirer_code"""

TOP_TERMINALS_BY_VOLUME = """
WITH status AS (SELECT transaction_id, arg_max(status_id, transaction_status_id) AS status_id FROM txn_status GROUP BY 1),
per AS (
  SELECT t.pos_id, CAST(sum(t.amount) AS DECIMAL(38,6)) AS volume, count(*) AS transactions
  FROM card_txn t JOIN status s ON s.transaction_id = t.transaction_id AND s.status_id = 6
  WHERE t.pos_id IS NOT NULL AND t.amount IS NOT NULL GROUP BY t.pos_id)
SELECT CAST(rank AS INTEGER) AS rank, pos_id, volume, transactions FROM (
  SELECT row_number() OVER (ORDER BY volume DESC, pos_id) AS rank, * FROM per) WHERE rank <= 100"""

DISTINCT_CARDS_PER_MERCHANT = """
SELECT l.company_id, count(DISTINCT translate(regexp_replace(t.card_number, '\\s+', '', 'g'), 'X•', '**')) AS cards
FROM card_txn t JOIN (SELECT DISTINCT transaction_id, company_id FROM txn_merchant) l ON l.transaction_id = t.transaction_id
WHERE t.card_number IS NOT NULL GROUP BY l.company_id"""

RATE_LIMIT_VIOLATIONS = """
WITH rates AS (
  SELECT m.company_id, m.tax_id, CAST(NULL AS INTEGER) AS installments, m.percentage, p.percentage_minimum, p.percentage_maximum
  FROM merchant_fee m JOIN fee_plan p ON p.tax_id = m.tax_id
  UNION ALL
  SELECT mt.company_id, mt.tax_id, mt.tier.installments, mt.tier.percentage, pt.tier.percentage_minimum, pt.tier.percentage_maximum
  FROM (SELECT company_id, tax_id, unnest(tiers) AS tier FROM merchant_fee) mt
  JOIN (SELECT tax_id, unnest(tiers) AS tier FROM fee_plan) pt ON pt.tax_id = mt.tax_id AND pt.tier.installments = mt.tier.installments)
SELECT *, CASE WHEN percentage < percentage_minimum THEN 'below' ELSE 'above' END AS kind
FROM rates WHERE percentage < percentage_minimum OR percentage > percentage_maximum"""

_HISTORY_COLUMNS = {
    "company_tax_installment": "tax_id, installments, company_id, percentage",
    "tax": "tax_id, name, percentage_default, payment_term_id, transaction_type_id, tax_type_id, category_id, "
    "percentage_minimum, percentage_maximum",
    "tax_installment": "tax_id, installments, percentage, percentage_minimum, percentage_maximum",
    "company_tax": "company_id, tax_id, percentage, custom",
    "company_mirror_plan": "company_id, value_debit_instal, value_credit_cash_instal, value_2to6_instal, "
    "value_7to12_instal, days_debit, days_credit_cash, days_credit_2to6, anticipated, name, enabled_debit, "
    "enabled_credit_cash, enabled_credit_2to6, enabled_credit_7to12, enabled_anticipated",
}


def _history(table: str, op: str) -> str:
    image = "after" if op == "insert" else "before"
    cols = ", ".join(f"{image}.{c.strip()} AS {c.strip()}" for c in _HISTORY_COLUMNS[table].split(","))
    return f"""
SELECT change_seq, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY change_seq) AS copy FROM db_change
  WHERE source_table = '{table}' AND op = '{op}') WHERE copy = 1"""


MERCHANT_TIER_INSERTS = _history("company_tax_installment", "insert")
MERCHANT_TIER_UPDATES = _history("company_tax_installment", "update")
PLAN_INSERTS = _history("tax", "insert")
PLAN_UPDATES = _history("tax", "update")
PLAN_TIER_INSERTS = _history("tax_installment", "insert")
PLAN_TIER_UPDATES = _history("tax_installment", "update")
MERCHANT_RATE_INSERTS = _history("company_tax", "insert")
MERCHANT_RATE_UPDATES = _history("company_tax", "update")
MIRROR_PLAN_INSERTS = _history("company_mirror_plan", "insert")
MIRROR_PLAN_UPDATES = _history("company_mirror_plan", "update")

RATE_HISTORY_LOG = """
SELECT DISTINCT source_table || '_history' AS history_table, change_seq, op AS source_op FROM db_change
WHERE source_table IN ('company_tax_installment', 'tax', 'tax_installment', 'company_tax', 'company_mirror_plan')
  AND op IN ('insert', 'update')"""

_PASSWORDS = """WITH updates AS (
  SELECT DISTINCT change_seq, changed_at, coalesce(after.group_permissions_users_id, before.group_permissions_users_id) AS user_id,
         before.password AS old_password, after.password AS new_password
  FROM db_change WHERE source_table = 'group_permissions_users' AND op = 'update'),
logged AS (
  SELECT change_seq AS password_history_id, user_id AS group_permissions_users_id, new_password AS password
  FROM updates WHERE old_password IS NOT NULL AND new_password IS NOT NULL AND old_password <> new_password)"""

CREDENTIAL_CHANGES = _PASSWORDS + "\nSELECT * FROM logged"

CREDENTIAL_HISTORY = _PASSWORDS + """
SELECT l.* FROM logged l
WHERE (SELECT count(*) FROM logged n WHERE n.group_permissions_users_id = l.group_permissions_users_id
       AND n.password_history_id > l.password_history_id) < 4"""

PASSWORD_CHANGE_ACTIVITY = _PASSWORDS + """
SELECT user_id AS group_permissions_users_id,
       count(*) FILTER (WHERE old_password IS NOT NULL AND new_password IS NOT NULL AND old_password <> new_password) AS logged,
       count(*) FILTER (WHERE NOT (old_password IS NOT NULL AND new_password IS NOT NULL AND old_password <> new_password)) AS ignored,
       min(changed_at) FILTER (WHERE old_password IS NOT NULL AND new_password IS NOT NULL AND old_password <> new_password) AS first_change,
       max(changed_at) FILTER (WHERE old_password IS NOT NULL AND new_password IS NOT NULL AND old_password <> new_password) AS last_change
FROM updates GROUP BY user_id"""


def _rate_replay(where: str) -> str:
    return f"""
events AS (SELECT DISTINCT change_seq, op, before, after FROM db_change WHERE source_table = 'company_tax' {where}),
effects AS (
  SELECT before.company_id AS company_id, before.tax_id AS tax_id, change_seq, 0 AS step, NULL::DECIMAL(9,6) AS percentage,
         NULL::BOOLEAN AS custom FROM events WHERE op IN ('update', 'delete')
  UNION ALL
  SELECT after.company_id, after.tax_id, change_seq, 1, after.percentage, after.custom FROM events WHERE op IN ('insert', 'update')),
last_effect AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, tax_id ORDER BY change_seq DESC, step DESC) AS r FROM effects)
  WHERE r = 1)"""


APPLY_RATE_CHANGES = "WITH" + _rate_replay("") + """,
start AS (
  SELECT company_id, tax_id, arg_max(percentage, {'a': percentage IS NOT NULL, 'p': percentage}) AS percentage,
         arg_max(custom, {'a': percentage IS NOT NULL, 'p': percentage, 'c': custom}) AS custom
  FROM merchant_fee GROUP BY company_id, tax_id)
SELECT s.company_id, s.tax_id, s.percentage, s.custom FROM start s
WHERE NOT EXISTS (SELECT 1 FROM last_effect e WHERE e.company_id IS NOT DISTINCT FROM s.company_id
                  AND e.tax_id IS NOT DISTINCT FROM s.tax_id)
UNION ALL
SELECT company_id, tax_id, percentage, custom FROM last_effect WHERE step = 1"""

RATE_AS_OF = "WITH" + _rate_replay("AND changed_at <= " + RATES_AT) + """
SELECT company_id, tax_id, percentage, custom, change_seq FROM last_effect WHERE step = 1"""

# ---------------------------------------------------------------- trades

_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ENTRIES = f"""parsed AS (
  SELECT *,
    data IS NULL OR trim(data) = '' AS no_data,
    quantidade IS NULL OR trim(quantidade) = '' AS no_quantity,
    valor IS NULL OR trim(valor) = '' AS no_price,
    CASE WHEN regexp_matches(trim(quantidade), '{_NUMERAL}') THEN try_cast(trim(quantidade) AS DECIMAL(38,18)) END AS qv,
    CASE WHEN regexp_matches(trim(valor), '{_NUMERAL}') THEN try_cast(trim(valor) AS DECIMAL(38,18)) END AS pv
  FROM trade_entry),
typed_values AS (
  SELECT *,
    CASE WHEN qv % 1 = 0 AND abs(qv) <= 9223372036854775807 THEN CAST(qv AS BIGINT) END AS quantity,
    CASE WHEN pv % 0.01 = 0 AND abs(pv) < 10000000000000 THEN CAST(pv AS DECIMAL(15,2)) END AS price
  FROM parsed),
checked AS (
  SELECT *, list_filter([
    CASE WHEN no_data THEN 'missing_data' END,
    CASE WHEN no_quantity THEN 'missing_quantity' END,
    CASE WHEN no_price THEN 'missing_price' END,
    CASE WHEN NOT no_quantity AND (quantity IS NULL OR quantity < 1) THEN 'bad_quantity' END,
    CASE WHEN NOT no_price AND (price IS NULL OR price < 0.01) THEN 'bad_price' END], lambda x: x IS NOT NULL) AS reject_reasons
  FROM typed_values),
dated AS (
  SELECT *, trim(data) AS d,
    regexp_matches(trim(data), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS form_ok,
    regexp_matches(trim(data), '^[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}$') AS post_ok,
    regexp_matches(upper(trim(data)), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z$') AS server_ok
  FROM checked),
parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(d, '^([0-9]{{4}})', 1) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(d, '^[0-9]{{4}}[-/]([0-9]{{1,2}})', 1) AS INTEGER) AS m,
    TRY_CAST(regexp_extract(d, '^[0-9]{{4}}[-/][0-9]{{1,2}}[-/]([0-9]{{1,2}})', 1) AS INTEGER) AS dd
  FROM dated),
days AS (
  SELECT *,
    CASE WHEN form_ok THEN CAST(make_date(y, 1, 1) + to_months(m - 1) + to_days(dd - 1) AS DATE) END AS lenient_date,
    CASE WHEN (form_ok OR post_ok) AND m BETWEEN 1 AND 12 AND dd >= 1
              AND month(make_date(y, m, 1) + to_days(dd - 1)) = m THEN make_date(y, m, dd) END AS real_date
  FROM parts),
typed AS (
  SELECT trade_seq,
    CASE source WHEN 'server' THEN CASE WHEN server_ok THEN try_strptime(upper(d), '%Y-%m-%dT%H:%M:%S.%gZ') END
                WHEN 'form' THEN CAST(lenient_date AS TIMESTAMP)
                WHEN 'post' THEN CASE WHEN post_ok THEN CAST(real_date AS TIMESTAMP) END END AS trade_ts,
    quantity, price
  FROM days WHERE len(reject_reasons) = 0)"""

_TYPED = "WITH " + _ENTRIES + ",\ntrades AS (SELECT * FROM typed WHERE trade_ts IS NOT NULL)"

VALIDATE_TRADES = "WITH " + _ENTRIES + "\nSELECT trade_seq, source, reject_reasons FROM checked"

NORMALIZE_TRADE_DATES = "WITH " + _ENTRIES + """
SELECT trade_seq, data, lenient_date, CASE WHEN form_ok THEN real_date END AS strict_date,
       (CASE WHEN form_ok THEN real_date END) IS NULL AS flagged
FROM days WHERE source = 'form'"""

INGEST_POSTED_TRADES = "WITH " + _ENTRIES + """
SELECT trade_seq, CAST(real_date AS TIMESTAMP) AS trade_ts, quantity, price FROM days
WHERE source = 'post' AND post_ok AND real_date IS NOT NULL"""

TYPED_TRADES = _TYPED + "\nSELECT * FROM trades"
TRADE_VOLUME = _TYPED + "\nSELECT *, CAST(quantity * price AS DECIMAL(36,2)) AS volume FROM trades"
TOTAL_VOLUME = _TYPED + "\nSELECT count(*) AS trades, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS total_volume FROM trades"
TRADES_CURRENT_WEEK = _TYPED + f"\nSELECT * FROM trades WHERE trade_ts > {AS_OF} - INTERVAL 7 DAY"
TRADES_PREVIOUS_WEEK = _TYPED + f"\nSELECT * FROM trades WHERE trade_ts > {AS_OF} - INTERVAL 14 DAY AND trade_ts < {AS_OF}"
TRADES_OLDER_WEEKS = _TYPED + f"\nSELECT * FROM trades WHERE trade_ts < {AS_OF} - INTERVAL 7 DAY"

WEEK_VOLUMES = _TYPED + f""",
w AS (SELECT * FROM (VALUES ('current', 1), ('previous', 2), ('older', 3)) v(name, pos))
SELECT w.name AS "window", count(t.trade_seq) AS trades, CAST(coalesce(sum(t.quantity * t.price), 0) AS DECIMAL(38,2)) AS volume
FROM w LEFT JOIN trades t ON
  (w.name = 'current' AND t.trade_ts > {AS_OF} - INTERVAL 7 DAY) OR
  (w.name = 'previous' AND t.trade_ts > {AS_OF} - INTERVAL 14 DAY AND t.trade_ts < {AS_OF}) OR
  (w.name = 'older' AND t.trade_ts < {AS_OF} - INTERVAL 7 DAY)
GROUP BY w.name"""

_IMPORT = _TYPED + f""",
ledger AS (SELECT t.* FROM trades t JOIN trade_entry e USING (trade_seq) WHERE e.source = 'form'),
source AS (SELECT t.* FROM trades t JOIN trade_entry e USING (trade_seq) WHERE e.source = 'server'),
k AS (SELECT (SELECT coalesce(max(trade_seq) + 1, 0) FROM ledger) AS base, (SELECT coalesce(max(trade_seq) + 1, 0) FROM source) AS span),
imported AS (
  SELECT * FROM ledger
  UNION ALL SELECT k.base + s.trade_seq, s.trade_ts, s.quantity, s.price FROM source s, k WHERE s.trade_ts > {AS_OF} - INTERVAL 7 DAY
  UNION ALL SELECT k.base + k.span + s.trade_seq, s.trade_ts, s.quantity, s.price FROM source s, k
            WHERE s.trade_ts > {AS_OF} - INTERVAL 14 DAY AND s.trade_ts < {AS_OF}
  UNION ALL SELECT k.base + 2 * k.span + s.trade_seq, s.trade_ts, s.quantity, s.price FROM source s, k
            WHERE s.trade_ts < {AS_OF} - INTERVAL 7 DAY)"""

IMPORT_TRADES = _IMPORT + "\nSELECT * FROM imported"


def _report(rel: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY trade_seq) AS line, strftime(trade_ts, '%-d/%-m/%Y') AS data, quantity, price,
       CAST(quantity * price AS DECIMAL(38,2)) AS volume, false AS is_total FROM {rel}
UNION ALL
SELECT count(*) + 1, NULL, NULL, NULL, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)), true FROM {rel}"""


TRADE_REPORT = _TYPED + _report("trades")
IMPORT_TRADES_REPORT = _IMPORT + _report("imported")

ENTER_TRADES = "WITH " + _ENTRIES + """
SELECT trade_seq, CAST(real_date AS TIMESTAMP) AS trade_ts, quantity, price FROM days
WHERE source = 'form' AND len(reject_reasons) = 0 AND form_ok AND real_date IS NOT NULL"""

APPEND_TRADES = _TYPED + """,
ledger AS (SELECT t.* FROM trades t JOIN trade_entry e USING (trade_seq) WHERE e.source = 'form'),
posted AS (SELECT t.* FROM trades t JOIN trade_entry e USING (trade_seq) WHERE e.source = 'post')
SELECT * FROM ledger
UNION ALL
SELECT (SELECT coalesce(max(trade_seq) + 1, 0) FROM ledger) + trade_seq, trade_ts, quantity, price FROM posted"""

CLEAR_TRADES = _TYPED + "\nSELECT * FROM trades WHERE false"

WRITE_TRADES_JSON = _TYPED + """
SELECT strftime(trade_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS data, quantity AS quantidade, price AS valor FROM trades"""

READ_TRADES_JSON = _TYPED + """
SELECT t.* FROM trades t JOIN trade_entry e USING (trade_seq) WHERE e.source = 'server'"""

SETTLEMENT_TRACE = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + """,
numbered AS (
  SELECT l.company_id, l.schedule_date, l.number, f.first_arrival
  FROM lots l JOIN lots_first f ON f.company_id = l.company_id AND f.payday = l.schedule_date),
per_arrival AS (
  SELECT arrival_seq, transaction_id, list_sort(list_distinct(list(parcel_number))) AS parcels
  FROM priced GROUP BY arrival_seq, transaction_id),
touched AS (
  SELECT e.arrival_seq, e.transaction_id,
         list_sort(list_distinct(list(CASE WHEN n.first_arrival < e.arrival_seq THEN n.number END))) AS matched,
         list_sort(list_distinct(list(CASE WHEN n.first_arrival = e.arrival_seq THEN n.number END))) AS created
  FROM eligible e JOIN numbered n ON n.company_id = e.company_id AND n.schedule_date = e.payday
  GROUP BY e.arrival_seq, e.transaction_id),
base AS (
  SELECT a.*, CASE WHEN m.merchants = 1 THEN m.only_company END AS company_id, s.status_id
  FROM per_arrival a LEFT JOIN status s ON s.transaction_id = a.transaction_id
  LEFT JOIN merchants m ON m.transaction_id = a.transaction_id)
SELECT b.arrival_seq, b.transaction_id, b.company_id, b.status_id,
       array_to_string(b.parcels, ' ') AS parcels,
       coalesce(array_to_string(t.matched, ' '), '') AS matched_lots,
       coalesce(array_to_string(t.created, ' '), '') AS new_lots,
       CAST((SELECT count(*) FROM numbered n WHERE n.company_id = b.company_id AND n.first_arrival < b.arrival_seq) AS INTEGER)
         AS last_number_before,
       CAST((SELECT count(*) FROM numbered n WHERE n.company_id = b.company_id AND n.first_arrival < b.arrival_seq) AS INTEGER)
         AS lot_count_before
FROM base b LEFT JOIN touched t ON t.arrival_seq = b.arrival_seq AND t.transaction_id = b.transaction_id"""

LOT_RECONCILIATION = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + """,
backing AS (
  SELECT company_id, payday, count(*) AS installments, sum(net_amount) AS linked_net FROM eligible GROUP BY 1, 2)
SELECT CAST(l.company_id AS VARCHAR) || ':' || CAST(l.number AS VARCHAR) AS company_lote_id, l.company_id, l.schedule_date,
       CAST(l.amount AS DECIMAL(21,6)) AS amount, b.installments, CAST(b.linked_net AS DECIMAL(38,6)) AS linked_net,
       CAST(l.amount - b.linked_net AS DECIMAL(38,6)) AS difference
FROM lots l JOIN backing b ON b.company_id = l.company_id AND b.payday = l.schedule_date"""

TIER_RATE_AS_OF = """
WITH events AS (
  SELECT DISTINCT change_seq, op, before, after FROM db_change
  WHERE source_table = 'company_tax_installment' AND changed_at <= """ + RATES_AT + """),
effects AS (
  SELECT before.company_id AS company_id, before.tax_id AS tax_id, before.installments AS installments, change_seq,
         0 AS step, NULL::DECIMAL(9,6) AS percentage FROM events WHERE op IN ('update', 'delete')
  UNION ALL
  SELECT after.company_id, after.tax_id, after.installments, change_seq, 1, after.percentage
  FROM events WHERE op IN ('insert', 'update'))
SELECT company_id, tax_id, installments, percentage, change_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id, tax_id, installments ORDER BY change_seq DESC, step DESC) AS r
  FROM effects) WHERE r = 1 AND step = 1"""

LOT_COUNTERS = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + """
SELECT company_id, max(number) AS last_number, CAST(count(*) AS INTEGER) AS lot_count FROM lots GROUP BY company_id"""

# Rows that lots pay or should pay, marked as settled (taken up as authorized) and due (authorized now).
_CORRECTED = _SETTLE + """,
marked AS (
  SELECT p.*, m.only_company AS company_id, coalesce(p.net_amount, 0) AS net,
         p.arrival_seq IN (SELECT arrival_seq FROM arrival_log WHERE status_id = 6) AS settled,
         p.transaction_id IN (SELECT transaction_id FROM status WHERE status_id = 6) AS due
  FROM priced p JOIN merchants m ON m.transaction_id = p.transaction_id AND m.merchants = 1
  WHERE p.payday IS NOT NULL AND p.tax_type_id IN (1, 2)),
corrected AS (
SELECT company_id, payday,
       CAST(sum(CASE WHEN settled THEN net ELSE 0 END) AS DECIMAL(38,6)) AS settled_amount,
       CAST(sum(CASE WHEN due AND NOT settled THEN net ELSE 0 END) AS DECIMAL(38,6)) AS added_amount,
       CAST(sum(CASE WHEN settled AND NOT due THEN net ELSE 0 END) AS DECIMAL(38,6)) AS withdrawn_amount,
       CAST(sum(CASE WHEN due THEN net ELSE 0 END) AS DECIMAL(38,6)) AS corrected_amount
FROM marked WHERE settled OR due GROUP BY company_id, payday)"""
CORRECT_SETTLED_LOTS = "WITH " + _CORRECTED + "\nSELECT * FROM corrected"

# Without the stored installment's id.
CORRECT_LOT_LINKS = "WITH " + _CORRECTED + """,
settled_rows AS (SELECT * FROM marked WHERE settled),
late_rows AS (SELECT * FROM marked m WHERE due AND NOT EXISTS (
  SELECT 1 FROM settled_rows s WHERE s.company_id = m.company_id AND s.payday = m.payday)),""" + _lots_from("settled_rows", "before") + """,
counters AS (SELECT company_id, max(number) AS last_number FROM before GROUP BY company_id),""" + _lots_from("late_rows", "late", "counters") + """,
numbers AS (SELECT company_id, schedule_date, number FROM before UNION ALL SELECT company_id, schedule_date, number FROM late)
SELECT CAST(m.company_id AS VARCHAR) || ':' || CAST(n.number AS VARCHAR) AS company_lote_id,
       CASE WHEN settled AND due THEN 'kept' WHEN due THEN 'added' ELSE 'withdrawn' END AS change,
       m.company_id, m.payday, m.arrival_seq, m.transaction_id, m.parcel_number, m.net_amount
FROM marked m JOIN numbers n ON n.company_id = m.company_id AND n.schedule_date = m.payday WHERE settled OR due"""

CARRY_CORRECTIONS_FORWARD = "WITH RECURSIVE " + _CORRECTED + """,
days AS (
  SELECT company_id, payday, sum(due) AS due, row_number() OVER (PARTITION BY company_id ORDER BY payday) AS n FROM (
    SELECT company_id, payday, corrected_amount AS due FROM corrected WHERE payday >= DATE '2024-07-01'
    UNION ALL SELECT DISTINCT company_id, DATE '2024-07-01', 0 FROM corrected)
  GROUP BY company_id, payday),
old AS (SELECT company_id, sum(CASE WHEN payday < DATE '2024-07-01' THEN corrected_amount - settled_amount ELSE 0 END) AS debt
        FROM corrected GROUP BY company_id),
walk AS (
  SELECT d.company_id, d.payday, d.n, CAST(o.debt AS DECIMAL(38,6)) AS carried_in, CAST(d.due AS DECIMAL(38,6)) AS due
  FROM days d JOIN old o ON o.company_id = d.company_id WHERE d.n = 1
  UNION ALL
  SELECT d.company_id, d.payday, d.n, CAST(least(w.carried_in + w.due, 0) AS DECIMAL(38,6)), CAST(d.due AS DECIMAL(38,6))
  FROM walk w JOIN days d ON d.company_id = w.company_id AND d.n = w.n + 1)
SELECT company_id, payday, carried_in, due AS amount_due, CAST(greatest(carried_in + due, 0) AS DECIMAL(38,6)) AS paid,
       CAST(least(carried_in + due, 0) AS DECIMAL(38,6)) AS carried_out FROM walk"""

# Without the tables' paths.
PUBLISH_SETTLEMENT = "WITH " + _SETTLE + """,
parts AS (
  SELECT 'installments' AS table_name, count(*) AS rows, sum(net_amount) AS total FROM priced
  UNION ALL SELECT 'lots', count(DISTINCT (company_id, payday)), sum(net_amount) FROM eligible
  UNION ALL SELECT 'links', count(*), sum(net_amount) FROM eligible
  UNION ALL SELECT 'rejects', count(*), sum(net_amount) FROM authorized
            WHERE NOT coalesce(merchants = 1 AND payday IS NOT NULL AND tax_type_id IN (1, 2), false)
  UNION ALL SELECT 'transactions', count(*), sum(amount) FROM card_txn)
SELECT table_name, rows, CAST(coalesce(total, 0) AS DECIMAL(38,6)) AS total FROM parts"""

REPEATED_PAYOUTS = "WITH " + _SETTLE + """
SELECT transaction_id, parcel_number, any_value(company_id) AS company_id, count(*) AS payouts,
       count(DISTINCT arrival_seq) AS deliveries, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,6)) AS paid,
       CAST(coalesce(sum(net_amount) - max(net_amount), 0) AS DECIMAL(38,6)) AS excess
FROM eligible GROUP BY transaction_id, parcel_number HAVING count(*) >= 2"""

MERCHANT_ACCOUNT_STATEMENT = "WITH " + _SETTLE + """,
rows AS (SELECT e.*, CAST(date_trunc('month', t.date) AS DATE) AS sold_in, CAST(date_trunc('month', e.payday) AS DATE) AS paid_in
         FROM eligible e JOIN card_txn t USING (transaction_id) WHERE e.net_amount IS NOT NULL),
sold AS (SELECT company_id, sold_in AS month, sum(amount) AS gross, sum(amount - net_amount) AS fees FROM rows GROUP BY ALL),
paid AS (SELECT company_id, paid_in AS month, sum(net_amount) AS paid FROM rows GROUP BY ALL),
months AS (SELECT company_id, month, coalesce(gross, 0) AS gross, coalesce(fees, 0) AS fees, coalesce(paid, 0) AS paid
           FROM sold FULL JOIN paid USING (company_id, month)),
balance AS (SELECT m.*, (SELECT sum(x.gross - x.fees - x.paid) FROM months x
                         WHERE x.company_id = m.company_id AND x.month <= m.month) AS closing FROM months m)
SELECT company_id, month, CAST(closing - gross + fees + paid AS DECIMAL(38,6)) AS opening, CAST(gross AS DECIMAL(38,6)) AS gross,
       CAST(fees AS DECIMAL(38,6)) AS fees, CAST(paid AS DECIMAL(38,6)) AS paid, CAST(closing AS DECIMAL(38,6)) AS closing
FROM balance"""

CHARGED_RATE_AUDIT = "WITH " + _SETTLE + """,
terms AS (
  SELECT DISTINCT m.transaction_id, m.company_id, m.tax_id, m.tax, m.installments, t.date, t.amount
  FROM mterms m JOIN card_txn t ON t.transaction_id = m.transaction_id
  WHERE m.transaction_id IN (SELECT transaction_id FROM status WHERE status_id = 6)),
matches AS (
  SELECT t.*, c.change_seq,
         coalesce(c.after.company_id = t.company_id AND c.after.tax_id = t.tax_id
                  AND (t.installments IS NULL OR c.after.installments = t.installments), false) AS sets,
         c.after.percentage AS logged
  FROM terms t JOIN db_change c ON c.changed_at <= t.date
   AND c.source_table = CASE WHEN t.installments IS NULL THEN 'company_tax' ELSE 'company_tax_installment' END
   AND t.company_id IN (c.before.company_id, c.after.company_id)
  WHERE (c.after.company_id = t.company_id AND c.after.tax_id = t.tax_id AND (t.installments IS NULL OR c.after.installments = t.installments))
     OR (c.before.company_id = t.company_id AND c.before.tax_id = t.tax_id AND (t.installments IS NULL OR c.before.installments = t.installments))),
decided AS (
  SELECT DISTINCT transaction_id, company_id, tax_id, tax, amount, sets, logged FROM matches
  QUALIFY rank() OVER (PARTITION BY transaction_id, company_id, tax_id, tax ORDER BY change_seq DESC) = 1)
SELECT transaction_id, company_id, tax_id, tax AS charged_rate, logged AS logged_rate,
       CAST(round(amount * (tax - logged) * 0.01, 6) AS DECIMAL(38,6)) AS fee_difference
FROM decided WHERE sets AND tax IS DISTINCT FROM logged"""

CHECK_INSTALLMENT_DELIVERIES = """WITH rows AS (SELECT DISTINCT * FROM installment_in),
counted AS (
  SELECT r.arrival_seq, r.transaction_id, t.number_installments AS n, t.amount AS total,
         count(DISTINCT CASE WHEN r.parcel_number BETWEEN 1 AND t.number_installments THEN r.parcel_number END) AS held,
         count(*) FILTER (WHERE coalesce(r.parcel_number BETWEEN 1 AND t.number_installments, false)) AS fitting,
         count(*) AS all_rows, CASE WHEN count(r.amount) = count(*) THEN sum(r.amount) END AS delivered
  FROM rows r JOIN card_txn t ON t.transaction_id = r.transaction_id GROUP BY 1, 2, 3, 4),
faults AS (
  SELECT arrival_seq, transaction_id, CASE WHEN n IS NOT NULL THEN CAST(greatest(n, 0) - held AS BIGINT) END AS missing,
         CASE WHEN n IS NOT NULL THEN fitting - held END AS repeated,
         CASE WHEN n IS NOT NULL THEN all_rows - fitting END AS unexpected,
         CAST(round(delivered, 2) - round(total, 2) AS DECIMAL(38,2)) AS difference FROM counted)
SELECT * FROM faults WHERE missing <> 0 OR repeated <> 0 OR unexpected <> 0 OR difference <> 0"""

MERCHANT_REVERSALS = "WITH " + _SETTLE + """,
sales AS (
  SELECT m.only_company AS company_id, CAST(date_trunc('month', t.date) AS DATE) AS month, t.amount, s.status_id IS DISTINCT FROM 6 AS gone
  FROM card_txn t JOIN merchants m ON m.transaction_id = t.transaction_id AND m.merchants = 1
  JOIN status s ON s.transaction_id = t.transaction_id
  WHERE t.transaction_id IN (SELECT transaction_id FROM txn_status WHERE status_id = 6))
SELECT company_id, month, count(*) AS authorized, count(*) FILTER (WHERE gone) AS reversed,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS authorized_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE gone), 0) AS DECIMAL(38,6)) AS reversed_amount,
       count(*) FILTER (WHERE gone) / count(*) AS reversed_share
FROM sales GROUP BY company_id, month"""

COMPARE_RATE_PLANS = "WITH " + _SETTLE + """,
charged AS (SELECT transaction_id, min(tax) AS tax FROM priced GROUP BY transaction_id HAVING min(tax) IS NOT NULL),
tiers AS (SELECT tax_id, UNNEST(tiers, recursive := true) FROM fee_plan WHERE transaction_type_id = 3),
pairs AS (
  SELECT m.only_company AS company_id, f.tax_id, t.amount, c.tax,
         CASE WHEN f.transaction_type_id = 3 THEN (SELECT min(x.percentage) FROM tiers x WHERE x.tax_id = f.tax_id AND x.installments = t.number_installments)
              ELSE f.percentage_default END AS rate
  FROM card_txn t JOIN charged c ON c.transaction_id = t.transaction_id
  JOIN merchants m ON m.transaction_id = t.transaction_id AND m.merchants = 1
  JOIN status s ON s.transaction_id = t.transaction_id AND s.status_id = 6
  JOIN fee_plan f ON f.transaction_type_id = t.transaction_type_id WHERE t.amount IS NOT NULL)
SELECT company_id, tax_id, EXISTS (SELECT 1 FROM merchant_fee h WHERE h.company_id = p.company_id AND h.tax_id = p.tax_id) AS has_plan,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,6)) AS volume,
       CAST(sum(round(amount * tax * 0.01, 6)) AS DECIMAL(38,6)) AS charged_fees, CAST(sum(round(amount * rate * 0.01, 6)) AS DECIMAL(38,6)) AS plan_fees,
       CAST(sum(round(amount * tax * 0.01, 6)) - sum(round(amount * rate * 0.01, 6)) AS DECIMAL(38,6)) AS saving
FROM pairs p WHERE rate IS NOT NULL GROUP BY company_id, tax_id"""

PREPAY_FUTURE_LOTS = "WITH " + _SETTLE + "," + _lots_from("eligible", "lots") + """,
mirror AS (SELECT DISTINCT change_seq, before, after FROM db_change WHERE source_table = 'company_mirror_plan'),
merchants_named AS (SELECT before.company_id AS company_id, * FROM mirror UNION SELECT after.company_id, * FROM mirror),
terms AS (
  SELECT company_id, after.anticipated AS rate FROM merchants_named m
  WHERE change_seq = (SELECT max(x.change_seq) FROM merchants_named x WHERE x.company_id = m.company_id)
    AND after.company_id = company_id AND after.enabled_anticipated AND after.anticipated IS NOT NULL)
SELECT CAST(l.company_id AS VARCHAR) || ':' || CAST(l.number AS VARCHAR) AS company_lote_id, l.company_id, l.schedule_date,
       CAST(l.amount AS DECIMAL(21,6)) AS amount, t.rate, CAST(round(CAST(l.amount AS DECIMAL(21,6)) * t.rate * 0.01, 6) AS DECIMAL(21,6)) AS discount,
       CAST(l.amount - round(CAST(l.amount AS DECIMAL(21,6)) * t.rate * 0.01, 6) AS DECIMAL(21,6)) AS payable_now
FROM lots l JOIN terms t ON t.company_id = l.company_id WHERE l.schedule_date > DATE '2024-07-01'"""

MERCHANT_RATE_PERIODS = """WITH events AS (
  SELECT DISTINCT change_seq, changed_at, op, source_table, before, after FROM db_change WHERE source_table IN ('company_tax', 'company_tax_installment')),
named AS (
  SELECT source_table, change_seq, changed_at, false AS sets, before.company_id AS company_id, before.tax_id AS tax_id,
         CASE WHEN source_table = 'company_tax_installment' THEN before.installments END AS installments, before.percentage AS percentage
  FROM events WHERE op IN ('update', 'delete')
  UNION ALL
  SELECT source_table, change_seq, changed_at, true, after.company_id, after.tax_id,
         CASE WHEN source_table = 'company_tax_installment' THEN after.installments END, after.percentage
  FROM events WHERE op IN ('insert', 'update')),
keyed AS (SELECT *, company_id || '/' || tax_id || '/' || CASE WHEN source_table = 'company_tax' THEN 0 ELSE installments END || source_table AS k FROM named),
ended AS (SELECT a.*, (SELECT min(b.changed_at) FROM keyed b WHERE b.k = a.k AND b.change_seq > a.change_seq) AS valid_to
          FROM keyed a WHERE a.sets AND a.k IS NOT NULL)
SELECT change_seq, company_id, tax_id, installments, percentage, changed_at AS valid_from, valid_to
FROM ended WHERE valid_to IS NULL OR valid_to > changed_at"""
