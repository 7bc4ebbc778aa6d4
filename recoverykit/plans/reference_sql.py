"""DuckDB statements of what the queries return, used as independent tests.

Each constant is one SQL statement over the source tables, registered as
views under their own names.  They restate the rules from scratch in SQL
(window ``row_number`` for keep-first, the summaries grouped straight from
the per-line detail), so a test comparing a Spark job with its statement
checks both.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_MONEY_RE = r"-?[0-9]+(\.[0-9]{0,2})?"
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _money(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_MONEY_RE}') THEN TRY_CAST({x} AS DECIMAL(18,2)) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_DATE_RE}') "
            f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def _missing(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{_SPACE}*'))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_CARRIERS = [
    ("depr", "Deprisa"), ("servien", "Servientrega"), ("rotterdan|roterdan", "Rotterdan"),
    ("linio", "Linio"), ("tcc", "Tcc"), ("aldia", "Aldia"), ("logysto|vueltap", "Logysto"),
    ("empresari", "Empresariales"), ("teclogi", "Teclogi"), ("agil cargo|a.cargo", "Agil cargo"),
    ("mensajer", "Mensajeros"), ("exxe", "Exxe"), ("integra", "Integra"), ("corona", "Corona"),
]


def _carrier(x: str) -> str:
    arms = " ".join(f"WHEN regexp_matches(lower({x}), '{p}') THEN '{label}'"
                    for p, label in reversed(_CARRIERS))
    return f"(CASE {arms} END)"


_STORES = ("5, 6, 13, 18, 19, 25, 30, 35, 36, 37, 38, 43, 45, 50, 53, 56, 60, 72, 82, 85, 93, 96, "
           "98, 101, 108, 123, 131, 138, 139, 141, 142, 143, 183, 322")
_CENTRES = "2000, 2001, 2002, 3000, 3002, 9901, 9903, 9905, 9921, 9951, 9961, 9970"


def _quoted(codes: str) -> str:
    return ", ".join(f"'{c.strip()}'" for c in codes.split(","))


def _loc_class(x: str) -> str:
    return (f"(CASE WHEN {x} IN ({_quoted(_STORES)}) THEN 'TIENDA' "
            f"WHEN {x} IN ({_quoted(_CENTRES)}) THEN 'CD' ELSE 'OTROS' END)")


def _millions(x: str) -> str:
    return f"format('{{:,}}', CAST(round_even(CAST({x} AS DOUBLE) / 1000000, 0) AS BIGINT))"


_RECOVERED = ("'FELE encontrada en SAP', 'NC encontrada en SAP', 'REXO encontrado en SAP', "
              "'CXC encontrado en SAP', 'NC encontrada en SAP + Registro SAP anterior a F4'")
_WAITING = ("'No presentes en base de CD + F4 con fecha reserva mayor a 60 días', "
            "'REXO no encontrado en SAP + F4 con fecha reserva mayor a 60 días', "
            "'NC no encontrada en SAP + F4 con fecha reserva mayor a 60 días', "
            "'FELE no encontrada en SAP + F4 con fecha reserva mayor a 60 días', "
            "'NC encontrada en SAP + Registro SAP anterior a F4', "
            "'F4 realizados después de fecha de corte'")

ELIGIBLE_LINES_CTE = f"""
eligible AS (
  SELECT writeoff_id, upc, {_date('reserved_on')} AS reserved_on, {_money('cost')} AS cost,
         {_carrier('destination')} AS carrier, loc_id || ' - ' || loc_name AS loc_label,
         loc_id, destination
  FROM writeoff_lines
  WHERE type_code = '4' AND state_code = '2' AND cause = 'Recobro a transportadora'
    AND {_date('reserved_on')} >= DATE '2022-01-01'
)"""

ITEMS_CTE = """
items AS (
  SELECT src_file, src_row, customer_no AS party_no, debtor_name AS party_name, erp_ref, posted_on,
         amount, entry_type, clearing_doc, created_by, erp_carrier, entered_at
  FROM receivable_items
  UNION ALL
  SELECT src_file, src_row, supplier_no, supplier_name, erp_ref, posted_on,
         amount, entry_type, clearing_doc, created_by, erp_carrier, entered_at
  FROM payable_items
),
items_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT replace(erp_ref, '-', '') AS ref, *,
           row_number() OVER (PARTITION BY replace(erp_ref, '-', '') ORDER BY src_file, src_row) AS rn
    FROM items) WHERE rn = 1
)"""

LEDGER_FIRST_CTE = """
ledger_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY writeoff_id ORDER BY src_row) AS rn
    FROM recovery_ledger) WHERE rn = 1
)"""

DETAIL_CTE = f"""
{ELIGIBLE_LINES_CTE},
{ITEMS_CTE},
{LEDGER_FIRST_CTE},
lookup AS (
  SELECT l.writeoff_id, l.case_no, l.doc_type, l.ledger_status, replace(l.erp_ref, '-', '') AS erp_ref,
         {_date('i.posted_on')} AS posted_on, {_money('i.amount')} AS amount,
         i.entry_type, i.clearing_doc, i.created_by, i.erp_carrier
  FROM ledger_first l LEFT JOIN items_first i ON replace(l.erp_ref, '-', '') = i.ref
),
closed AS (
  SELECT DISTINCT writeoff_id FROM case_closures WHERE final_status = 'Cierre x F4 cobrado a terceros'
),
detail AS (
  SELECT e.writeoff_id, e.upc, e.reserved_on, CAST(coalesce(e.cost, 0) AS DECIMAL(18,2)) AS cost,
         e.carrier,
         CASE WHEN c.writeoff_id IS NOT NULL THEN 'P-CF11' ELSE 'N-CF11' END AS closure_flag,
         CASE WHEN k.case_no IS NOT NULL THEN 'yf4-ycd' ELSE 'yf4-ncd' END AS match,
         k.case_no, k.doc_type, k.ledger_status, k.erp_ref, k.posted_on,
         CAST(coalesce(k.amount, 0) AS DECIMAL(18,2)) AS amount,
         CASE WHEN k.amount IS NOT NULL THEN 'Encontrado en SAP' ELSE 'No encontrado en SAP' END AS found,
         e.loc_label, k.clearing_doc, k.created_by, k.erp_carrier, k.entry_type
  FROM eligible e
  LEFT JOIN closed c ON e.writeoff_id = c.writeoff_id
  LEFT JOIN lookup k ON e.writeoff_id IS NOT DISTINCT FROM k.writeoff_id
  UNION ALL
  SELECT k.writeoff_id, NULL, NULL, CAST(0 AS DECIMAL(18,2)), NULL, NULL, 'nf4-ycd',
         k.case_no, k.doc_type, k.ledger_status, k.erp_ref, k.posted_on,
         CAST(coalesce(k.amount, 0) AS DECIMAL(18,2)),
         CASE WHEN k.amount IS NOT NULL THEN 'Encontrado en SAP' ELSE 'No encontrado en SAP' END,
         NULL, k.clearing_doc, k.created_by, k.erp_carrier, k.entry_type
  FROM lookup k
  WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.writeoff_id IS NOT DISTINCT FROM k.writeoff_id)
)"""

WRITEOFF_SUMMARY_CTE = f"""
{DETAIL_CTE},
wsum AS (
  SELECT loc_label, reserved_on, writeoff_id, case_no, carrier, doc_type, erp_ref, ledger_status,
         posted_on, clearing_doc, created_by, erp_carrier, entry_type, found, amount,
         CAST(sum(cost) AS DECIMAL(38,2)) AS cost
  FROM detail GROUP BY ALL
)"""

HEADERS_CTE = f"""
headers AS (
  SELECT case_no, created_on, case_owner, case_state, service, case_group,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS case_cost, count(*) AS n_lines
  FROM (SELECT case_no, {_date('created_on')} AS created_on, case_owner, case_state, service,
               case_group, {_money('cost')} AS cost FROM case_lines)
  WHERE case_no IS NOT NULL AND created_on IS NOT NULL AND case_owner IS NOT NULL
    AND case_state IS NOT NULL AND service IS NOT NULL AND case_group IS NOT NULL
  GROUP BY ALL
)"""

AUDIT_CTE = f"""
{WRITEOFF_SUMMARY_CTE},
{HEADERS_CTE},
wstrip AS (
  SELECT * REPLACE ({_strip('doc_type')} AS doc_type, {_strip('ledger_status')} AS ledger_status)
  FROM wsum
),
wcanon AS (
  SELECT * REPLACE (CASE WHEN doc_type = 'NOTA CREDITO' THEN 'NC'
                         WHEN doc_type IN ('REXO', 'RECIBO DE EXONERACIÓN') THEN 'RECIBO DE EXONERACION'
                         ELSE doc_type END AS doc_type)
  FROM wstrip
),
aj AS (
  SELECT w.*, h.created_on AS case_created_on, h.case_owner, h.case_state, h.case_cost
  FROM wcanon w LEFT JOIN headers h ON w.case_no = h.case_no
),
rules1 AS (
  SELECT *,
    CASE WHEN case_created_on IS NULL AND ledger_status IS NULL AND reserved_on > DATE '2022-11-04'
           THEN 'F4 realizados después de fecha de corte'
         WHEN case_created_on IS NULL AND ledger_status IS NULL AND reserved_on <= DATE '2022-11-04'
           THEN 'No presentes en base de CD'
         WHEN doc_type IN ('RECIBO DE EXONERACION', 'CXC')
           THEN (CASE WHEN doc_type = 'CXC' THEN 'CXC' ELSE 'REXO' END)
                || (CASE WHEN found = 'Encontrado en SAP' THEN ' encontrado en SAP' ELSE ' no encontrado en SAP' END)
         WHEN doc_type IN ('FELE', 'NC')
           THEN doc_type
                || (CASE WHEN found = 'Encontrado en SAP' THEN ' encontrada en SAP' ELSE ' no encontrada en SAP' END)
    END AS c1,
    coalesce(reserved_on <= DATE '2022-03-31' AND found <> 'Encontrado en SAP', false) AS is_aged,
    coalesce(posted_on < reserved_on - 30, false) AS is_early
  FROM aj
),
audit AS (
  SELECT loc_label, reserved_on, writeoff_id, case_no, carrier, doc_type, erp_ref, ledger_status,
         posted_on, entry_type, found, amount, cost, case_created_on, case_owner, case_state, case_cost,
         CASE WHEN ledger_status = 'PENDIENTE' THEN 'Docuemento contable pendiente'
              ELSE c1 || (CASE WHEN is_aged THEN ' + F4 con fecha reserva mayor a 60 días' ELSE '' END)
                      || (CASE WHEN is_early THEN ' + Registro SAP anterior a F4' ELSE '' END)
         END AS comment,
         CASE WHEN is_early THEN 'y' END AS early
  FROM rules1
)"""

RECOVERY_MONTHS_CTE = f"""
{AUDIT_CTE},
months AS (
  SELECT * FROM (
    SELECT strftime(reserved_on, '%b') AS reserved_month,
           CASE WHEN comment IN ({_RECOVERED}) THEN strftime(posted_on, '%b-%y')
                ELSE 'Pendiente recobro' END AS posted_month,
           cost, entry_type
    FROM audit) WHERE reserved_month IS NOT NULL AND posted_month IS NOT NULL
),
matrix AS (
  SELECT CASE WHEN grouping(reserved_month) = 1 THEN 'Total' ELSE reserved_month END AS reserved_month,
         CASE WHEN grouping(posted_month) = 1 THEN 'Total' ELSE posted_month END AS posted_month,
         CAST(sum(cost) AS DECIMAL(38,2)) AS cost
  FROM months GROUP BY CUBE (reserved_month, posted_month)
)"""

# ---------------------------------------------------------------- statements

ELIGIBLE_WRITEOFFS_SQL = f"""
WITH {ELIGIBLE_LINES_CTE}
SELECT writeoff_id, upc, reserved_on, cost, carrier, loc_label FROM eligible"""

CARRIER_FROM_DESTINATION_SQL = f"""
SELECT destination, {_carrier('destination')} AS carrier, count(*) AS lines
FROM writeoff_lines GROUP BY destination"""

ELIGIBILITY_FUNNEL_SQL = f"""
WITH f AS (
  SELECT writeoff_id, coalesce({_money('cost')}, 0) AS cost,
         type_code = '4' AS s1,
         type_code = '4' AND state_code = '2' AS s2,
         type_code = '4' AND state_code = '2'
           AND coalesce({_date('reserved_on')} >= DATE '2022-01-01', false) AS s3,
         type_code = '4' AND state_code = '2'
           AND coalesce({_date('reserved_on')} >= DATE '2022-01-01', false)
           AND cause = 'Recobro a transportadora' AS s4
  FROM writeoff_lines
)
SELECT 0::BIGINT AS step, 'all' AS filter, count(*)::BIGINT AS lines,
       count(DISTINCT writeoff_id)::BIGINT AS writeoffs, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost FROM f
UNION ALL SELECT 1, 'type', count(*), count(DISTINCT writeoff_id), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM f WHERE s1
UNION ALL SELECT 2, 'state', count(*), count(DISTINCT writeoff_id), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM f WHERE s2
UNION ALL SELECT 3, 'since', count(*), count(DISTINCT writeoff_id), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM f WHERE s3
UNION ALL SELECT 4, 'cause', count(*), count(DISTINCT writeoff_id), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM f WHERE s4"""

TOP_WRITEOFFS_BY_COST_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
per AS (
  SELECT writeoff_id, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost, count(*) AS lines,
         min(carrier) AS carrier
  FROM eligible GROUP BY writeoff_id
)
SELECT row_number() OVER (ORDER BY cost DESC, writeoff_id ASC)::BIGINT AS rank, writeoff_id, cost, lines, carrier
FROM per ORDER BY cost DESC, writeoff_id ASC LIMIT 20"""

WRITEOFFS_WITHOUT_CARRIER_SQL = f"""
WITH {ELIGIBLE_LINES_CTE}
SELECT destination, count(*) AS lines, count(DISTINCT writeoff_id) AS writeoffs,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM eligible WHERE carrier IS NULL GROUP BY destination"""

MONTHLY_ELIGIBLE_COST_SQL = f"""
WITH {ELIGIBLE_LINES_CTE}
SELECT strftime(reserved_on, '%Y-%m') AS month, carrier, count(*) AS lines,
       count(DISTINCT writeoff_id) AS writeoffs, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM eligible GROUP BY ALL"""

LOCATION_COST_SUMMARY_SQL = f"""
WITH {ELIGIBLE_LINES_CTE}
SELECT {_loc_class('loc_id')} AS loc_class, loc_id, count(*) AS lines,
       count(DISTINCT writeoff_id) AS writeoffs, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM eligible GROUP BY ALL"""

CLOSURE_FLAGS_SQL = f"""
WITH {ELIGIBLE_LINES_CTE}
SELECT e.writeoff_id, e.upc, e.cost,
       CASE WHEN EXISTS (SELECT 1 FROM case_closures c WHERE c.writeoff_id = e.writeoff_id
                         AND c.final_status = 'Cierre x F4 cobrado a terceros')
            THEN 'P-CF11' ELSE 'N-CF11' END AS closure_flag
FROM eligible e"""

CLOSURE_GAPS_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
closed AS (SELECT * FROM case_closures WHERE final_status = 'Cierre x F4 cobrado a terceros')
SELECT 'yf4_ncf11' AS side, e.writeoff_id, e.cost, CAST(NULL AS VARCHAR) AS closure_no
FROM eligible e WHERE NOT EXISTS (SELECT 1 FROM closed c WHERE c.writeoff_id IS NOT DISTINCT FROM e.writeoff_id)
UNION ALL
SELECT 'nf4_ycf11', c.writeoff_id, CAST(NULL AS DECIMAL(18,2)), c.closure_no
FROM closed c WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.writeoff_id IS NOT DISTINCT FROM c.writeoff_id)"""

INGEST_RECOVERY_LEDGER_SQL = f"""
WITH {LEDGER_FIRST_CTE},
n AS (SELECT writeoff_id, count(*) AS n_rows FROM recovery_ledger GROUP BY writeoff_id)
SELECT l.writeoff_id, l.src_row, l.case_no, l.doc_type, replace(l.erp_ref, '-', '') AS erp_ref,
       l.ledger_status, {_money('l.cost_total')} AS cost_total, {_date('l.received_on')} AS received_on,
       n.n_rows
FROM ledger_first l JOIN n ON l.writeoff_id IS NOT DISTINCT FROM n.writeoff_id"""

LEDGER_DUPLICATES_SQL = """
SELECT src_row, writeoff_id, case_no, doc_type, erp_ref, ledger_status, copies, position FROM (
  SELECT *, count(*) OVER (PARTITION BY writeoff_id) AS copies,
         row_number() OVER (PARTITION BY writeoff_id ORDER BY src_row) AS position
  FROM recovery_ledger WHERE writeoff_id IS NOT NULL)
WHERE copies >= 2"""

DOC_TYPE_CANONICAL_SQL = f"""
SELECT doc_type,
       CASE WHEN {_strip('doc_type')} = 'NOTA CREDITO' THEN 'NC'
            WHEN {_strip('doc_type')} IN ('REXO', 'RECIBO DE EXONERACIÓN') THEN 'RECIBO DE EXONERACION'
            ELSE {_strip('doc_type')} END AS canonical,
       count(*) AS rows
FROM recovery_ledger GROUP BY doc_type"""

CONFORM_POSTING_LAYOUTS_SQL = """
SELECT src_file, src_row, customer_no AS party_no, clearing_status, posted_on, doc_no, entry_type, amount,
       clearing_doc, created_by, discount_base, tax_base, erp_carrier, ref_key1, cleared_on, tax_code,
       billed_revenue, debtor_name AS party_name, account_no, city, erp_ref, invoice_ref, payment_ref, item_text
FROM receivable_items
UNION ALL
SELECT src_file, src_row, supplier_no, clearing_status, posted_on, doc_no, entry_type, amount,
       clearing_doc, created_by, discount_base, tax_base, erp_carrier, ref_key1, cleared_on, tax_code,
       NULL, supplier_name, account_no, city, erp_ref, invoice_ref, payment_ref, item_text
FROM payable_items"""

INGEST_ERP_ITEMS_SQL = f"""
WITH {ITEMS_CTE}
SELECT ref, src_file, src_row, party_no, party_name, {_date('posted_on')} AS posted_on,
       {_money('amount')} AS amount, entry_type, clearing_doc, created_by, erp_carrier, entered_at
FROM items_first"""

POSTING_DUPLICATES_SQL = f"""
WITH {ITEMS_CTE}
SELECT src_file, src_row, ref, {_money('amount')} AS amount, copies, position FROM (
  SELECT *, replace(erp_ref, '-', '') AS ref,
         count(*) OVER (PARTITION BY replace(erp_ref, '-', '')) AS copies,
         row_number() OVER (PARTITION BY replace(erp_ref, '-', '') ORDER BY src_file, src_row) AS position
  FROM items WHERE erp_ref IS NOT NULL)
WHERE copies >= 2"""

LATE_KEYED_ITEMS_SQL = f"""
WITH {ITEMS_CTE}
SELECT src_file, src_row, erp_ref, p AS posted_on, entered_at,
       CAST(CAST(entered_at AS DATE) - p AS INTEGER) AS days_late
FROM (SELECT *, {_date('posted_on')} AS p FROM items)
WHERE p IS NOT NULL AND CAST(entered_at AS DATE) - p > 3"""

UNMATCHED_POSTINGS_SQL = f"""
WITH {ITEMS_CTE}
SELECT ref, src_file, src_row, {_date('posted_on')} AS posted_on, {_money('amount')} AS amount
FROM items_first
WHERE ref IS NOT NULL
  AND ref NOT IN (SELECT replace(erp_ref, '-', '') FROM recovery_ledger WHERE erp_ref IS NOT NULL)"""

REFERENCE_FORMAT_VARIANTS_SQL = """
WITH refs AS (
  SELECT erp_ref, 1 AS in_ledger FROM recovery_ledger WHERE erp_ref IS NOT NULL
  UNION ALL SELECT erp_ref, 0 FROM receivable_items WHERE erp_ref IS NOT NULL
  UNION ALL SELECT erp_ref, 0 FROM payable_items WHERE erp_ref IS NOT NULL
)
SELECT replace(erp_ref, '-', '') AS ref, count(DISTINCT erp_ref) AS forms,
       CAST(sum(in_ledger) AS BIGINT) AS ledger_rows, CAST(sum(1 - in_ledger) AS BIGINT) AS item_rows
FROM refs GROUP BY 1 HAVING count(DISTINCT erp_ref) >= 2"""

RECONCILE_RECOVERIES_SQL = f"""
WITH {DETAIL_CTE}
SELECT writeoff_id, upc, reserved_on, cost, carrier, closure_flag, match, case_no, doc_type,
       ledger_status, erp_ref, posted_on, amount, found
FROM detail"""

WRITEOFF_RECOVERY_SUMMARY_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE}
SELECT * FROM wsum"""

DOCUMENT_RECOVERY_SUMMARY_SQL = f"""
WITH {DETAIL_CTE}
SELECT doc_type, erp_ref, ledger_status, posted_on, clearing_doc, created_by, erp_carrier, entry_type,
       found, amount, CAST(sum(cost) AS DECIMAL(38,2)) AS cost
FROM detail GROUP BY ALL"""

CARRIER_RECOVERY_SUMMARY_SQL = f"""
WITH {DETAIL_CTE}
SELECT carrier, match, found, count(*) AS lines, count(DISTINCT writeoff_id) AS writeoffs,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM detail WHERE match <> 'nf4-ycd' GROUP BY ALL"""

SHARED_POSTINGS_SQL = f"""
WITH {DETAIL_CTE}
SELECT erp_ref, count(DISTINCT writeoff_id) AS writeoffs, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost,
       max(amount) AS amount, max(found) AS found
FROM detail WHERE erp_ref IS NOT NULL GROUP BY erp_ref HAVING count(DISTINCT writeoff_id) >= 2"""

RECOVERY_LAG_BY_CARRIER_SQL = f"""
WITH {DETAIL_CTE}
SELECT carrier, count(*) AS rows, CAST(min(posted_on - reserved_on) AS INTEGER) AS min_lag,
       CAST(max(posted_on - reserved_on) AS INTEGER) AS max_lag,
       avg(posted_on - reserved_on)::DOUBLE AS avg_lag
FROM detail
WHERE found = 'Encontrado en SAP' AND reserved_on IS NOT NULL AND posted_on IS NOT NULL
GROUP BY carrier"""

RECOVERY_STATE_BY_STATUS_SQL = f"""
WITH {DETAIL_CTE},
s AS (
  SELECT cost, CASE
    WHEN st IS NULL OR st = '0' THEN 'Diferencia entre SRX y CD'
    WHEN st IN ('PENDIENTE GENERAR NC', 'PENDIENTE GENERAR OC', 'PENDIENTE SOLICTUD BONIFICACION CONTABILIDAD')
      THEN 'Pendiente gestión CD'
    WHEN st = 'OK ENVIADO A CONTABILIDAD' THEN 'Gestión CD finalizada'
    WHEN st = 'CD cambia motivo de F4 de recobro a merma' THEN st END AS state
  FROM (SELECT cost, {_strip('ledger_status')} AS st FROM detail)
),
g AS (SELECT state, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
      FROM s WHERE state IS NOT NULL GROUP BY state)
SELECT state, rows, cost, row_number() OVER (ORDER BY cost DESC, state ASC)::BIGINT AS rank FROM g"""

DETAIL_WITH_SENTINELS_SQL = f"""
WITH {DETAIL_CTE}
SELECT coalesce(writeoff_id, 'nan') AS writeoff_id, coalesce(upc, 'nan') AS upc,
       coalesce(reserved_on, DATE '2000-01-01') AS reserved_on, coalesce(cost, 0) AS cost,
       coalesce(carrier, 'nan') AS carrier, coalesce(closure_flag, 'nan') AS closure_flag,
       coalesce(match, 'nan') AS match, coalesce(case_no, 'nan') AS case_no,
       coalesce(doc_type, 'nan') AS doc_type, coalesce(ledger_status, 'nan') AS ledger_status,
       coalesce(erp_ref, 'nan') AS erp_ref, coalesce(posted_on, DATE '2000-01-01') AS posted_on,
       coalesce(amount, 0) AS amount, coalesce(found, 'nan') AS found
FROM detail"""

WRITEOFF_MATCH_STATUS_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
{LEDGER_FIRST_CTE},
per AS (SELECT writeoff_id, count(*) AS lines, coalesce(sum(cost), 0) AS cost FROM eligible GROUP BY writeoff_id)
SELECT CASE WHEN p.lines IS NOT NULL THEN p.writeoff_id ELSE l.writeoff_id END AS writeoff_id,
       CASE WHEN p.lines IS NULL THEN 'nf4-ycd' WHEN l.case_no IS NOT NULL THEN 'yf4-ycd' ELSE 'yf4-ncd' END AS match,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines, CAST(coalesce(p.cost, 0) AS DECIMAL(38,2)) AS cost,
       l.case_no
FROM per p FULL OUTER JOIN ledger_first l ON p.writeoff_id IS NOT DISTINCT FROM l.writeoff_id"""

LEDGER_ONLY_WRITEOFFS_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
{LEDGER_FIRST_CTE},
n AS (SELECT writeoff_id, count(*) AS extract_lines FROM writeoff_lines GROUP BY writeoff_id)
SELECT l.writeoff_id, l.case_no, l.doc_type, l.erp_ref, l.ledger_status,
       CAST(coalesce(n.extract_lines, 0) AS BIGINT) AS extract_lines,
       CASE WHEN coalesce(n.extract_lines, 0) = 0 THEN 'absent' ELSE 'ineligible' END AS reason
FROM ledger_first l LEFT JOIN n ON l.writeoff_id IS NOT DISTINCT FROM n.writeoff_id
WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.writeoff_id IS NOT DISTINCT FROM l.writeoff_id)"""

CASE_HEADERS_SQL = f"""
WITH {HEADERS_CTE}
SELECT * FROM headers"""

DUPLICATE_CASE_HEADERS_SQL = f"""
WITH {HEADERS_CTE}
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY case_no) AS headers FROM headers) WHERE headers > 1"""

AUDIT_RECOVERIES_SQL = f"""
WITH {AUDIT_CTE}
SELECT * FROM audit"""

COST_BY_COMMENT_SQL = f"""
WITH {AUDIT_CTE},
g AS (SELECT comment, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost, count(*) AS rows
      FROM audit WHERE comment IS NOT NULL GROUP BY comment)
SELECT comment, cost, rows, row_number() OVER (ORDER BY cost DESC, comment ASC)::BIGINT AS rank FROM g"""

UNCLASSIFIED_STATUSES_SQL = f"""
WITH {AUDIT_CTE}
SELECT ledger_status, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM audit WHERE comment IS NULL GROUP BY ledger_status"""

PENDING_DOCUMENTS_SQL = f"""
WITH {AUDIT_CTE}
SELECT writeoff_id, doc_type, erp_ref, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM audit WHERE comment = 'Docuemento contable pendiente' GROUP BY ALL"""

STALE_PENDING_DOCUMENTS_SQL = f"""
WITH {AUDIT_CTE}
SELECT writeoff_id, doc_type, erp_ref, min(reserved_on) AS reserved_on, count(*) AS rows,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(DATE '2022-11-04' - min(reserved_on) AS INTEGER) AS days_pending
FROM audit WHERE comment = 'Docuemento contable pendiente'
GROUP BY writeoff_id, doc_type, erp_ref
HAVING DATE '2022-11-04' - min(reserved_on) > 60"""

DOCUMENT_BALANCE_SQL = f"""
WITH {AUDIT_CTE}
SELECT erp_ref, amount, count(entry_type) AS entries, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(amount - coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS saldo
FROM audit WHERE erp_ref IS NOT NULL GROUP BY erp_ref, amount"""

POSTED_AMOUNT_BY_MONTH_SQL = f"""
WITH {AUDIT_CTE},
d AS (SELECT DISTINCT erp_ref, amount, strftime(posted_on, '%b-%y') AS posted_month
      FROM audit WHERE erp_ref IS NOT NULL AND posted_on IS NOT NULL)
SELECT posted_month, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS refs FROM d GROUP BY posted_month"""

MONTH_BY_MONTH_COUNTS_SQL = f"""
WITH {RECOVERY_MONTHS_CTE}
SELECT posted_month, reserved_month, count(entry_type) AS entries,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM months GROUP BY posted_month, reserved_month"""

RECOVERY_MONTH_MATRIX_SQL = f"""
WITH {RECOVERY_MONTHS_CTE}
SELECT m.reserved_month, m.posted_month, m.cost,
       CASE WHEN m.reserved_month = 'Total' THEN 'Total'
            ELSE m.reserved_month || ' $' || {_millions('t.cost')} || 'M' END AS row_label
FROM matrix m JOIN matrix t ON t.reserved_month = m.reserved_month AND t.posted_month = 'Total'"""

RECOVERY_MATRIX_FORMATTED_SQL = f"""
WITH {RECOVERY_MONTHS_CTE}
SELECT reserved_month, posted_month, '$ ' || {_millions('cost')} || 'M' AS cell FROM matrix"""

WAITING_MONTH_MATRIX_SQL = f"""
WITH {AUDIT_CTE},
w AS (
  SELECT strftime(reserved_on, '%b') AS reserved_month,
         CASE WHEN posted_on IS NULL OR coalesce(comment IN ({_WAITING}), false) THEN 'En espera'
              ELSE strftime(posted_on, '%b') END AS posted_month, cost
  FROM audit WHERE reserved_on IS NOT NULL
)
SELECT CASE WHEN grouping(reserved_month) = 1 THEN 'Total' ELSE reserved_month END AS reserved_month,
       CASE WHEN grouping(posted_month) = 1 THEN 'Total' ELSE posted_month END AS posted_month,
       CAST(sum(cost) AS DECIMAL(38,2)) AS cost
FROM w GROUP BY CUBE (reserved_month, posted_month)"""

AGED_UNRECOVERED_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE}
SELECT writeoff_id, min(reserved_on) AS reserved_on, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(DATE '2022-11-04' - min(reserved_on) AS INTEGER) AS days_open
FROM wsum WHERE found = 'No encontrado en SAP' AND reserved_on <= DATE '2022-03-31'
GROUP BY writeoff_id"""

EARLY_POSTINGS_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE}
SELECT writeoff_id, erp_ref, reserved_on, posted_on, CAST(reserved_on - posted_on AS INTEGER) AS days_early,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM wsum WHERE posted_on < reserved_on - 30
GROUP BY writeoff_id, erp_ref, reserved_on, posted_on"""

CASE_VS_WRITEOFF_COST_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
{LEDGER_FIRST_CTE},
linked AS (
  SELECT l.case_no, count(DISTINCT e.writeoff_id) AS writeoffs,
         CAST(coalesce(sum(e.cost), 0) AS DECIMAL(38,2)) AS writeoff_cost
  FROM eligible e JOIN ledger_first l ON e.writeoff_id = l.writeoff_id
  WHERE l.case_no IS NOT NULL GROUP BY l.case_no
),
cc AS (SELECT case_no, coalesce(sum({_money('cost')}), 0) AS case_cost FROM case_lines GROUP BY case_no)
SELECT k.case_no, k.writeoffs, k.writeoff_cost, CAST(coalesce(cc.case_cost, 0) AS DECIMAL(38,2)) AS case_cost,
       CAST(coalesce(cc.case_cost, 0) - k.writeoff_cost AS DECIMAL(38,2)) AS gap
FROM linked k LEFT JOIN cc ON k.case_no = cc.case_no"""

_FLAGGED_RETURNS = f"""
flagged AS (
  SELECT r.*, {_loc_class('r.loc_id')} AS loc_class FROM return_lines r
  WHERE r.return_no IN (SELECT return_no FROM unsupported_returns)
)"""

UNSUPPORTED_RETURN_LINES_SQL = f"""
WITH {_FLAGGED_RETURNS}
SELECT return_no, loc_id, upc, qty, cost, returned_on, reason, loc_class FROM flagged"""

UNSUPPORTED_RETURNS_BY_LOCATION_SQL = f"""
WITH {_FLAGGED_RETURNS}
SELECT loc_class, count(return_no) AS return_no, count(loc_id) AS loc_id, count(upc) AS upc, count(qty) AS qty,
       count(cost) AS cost, count(state_code) AS state_code, count(type_code) AS type_code,
       count(returned_on) AS returned_on, count(reason) AS reason
FROM flagged GROUP BY loc_class"""

UNSUPPORTED_RETURN_COST_SQL = f"""
WITH {_FLAGGED_RETURNS},
t AS (SELECT loc_class, {_money('cost')} AS cost FROM flagged)
SELECT loc_class, count(*) AS lines, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost,
       count(*) FILTER (WHERE cost IS NULL) AS unparsed FROM t GROUP BY loc_class
UNION ALL
SELECT 'Total', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)), count(*) FILTER (WHERE cost IS NULL) FROM t"""

LOCATION_CLASS_SQL = f"""
WITH codes AS (
  SELECT loc_id, 1 AS w, 0 AS r FROM writeoff_lines UNION ALL SELECT loc_id, 0, 1 FROM return_lines
)
SELECT loc_id, {_loc_class('loc_id')} AS loc_class, CAST(sum(w) AS BIGINT) AS writeoff_rows,
       CAST(sum(r) AS BIGINT) AS return_rows
FROM codes GROUP BY loc_id"""

WRITEOFF_LINE_COLUMNS = (
    "writeoff_id", "type_code", "state_code", "cause", "destination", "reserved_on", "registered_on",
    "cost", "upc", "product_name", "qty_shipped", "loc_id", "loc_name", "notes", "operator_code",
    "form_no", "margin_flag", "state_desc", "sent_by", "sent_on", "voided_by", "voided_on",
    "type_desc", "cost_center", "product_level", "category_id", "category_desc", "loc_group",
    "unit_cost", "brand_id", "registered_by", "reserved_by", "legacy_code",
)

EMPTY_COLUMN_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {_missing(c)}) AS non_null, "
    f"count(*) FILTER (WHERE NOT {_missing(c)}) = 0 AS dropped FROM writeoff_lines"
    for c in WRITEOFF_LINE_COLUMNS)

PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS failures FROM {t} "
    f"WHERE NOT {_missing(c)} AND {_money(c) if k == 'money' else _date(c)} IS NULL GROUP BY {c}"
    for t, cols in (
        ("writeoff_lines", (("cost", "money"), ("unit_cost", "money"), ("reserved_on", "date"),
                            ("registered_on", "date"))),
        ("recovery_ledger", (("cost_total", "money"), ("received_on", "date"))),
        ("receivable_items", (("amount", "money"), ("posted_on", "date"))),
        ("payable_items", (("amount", "money"), ("posted_on", "date"))),
        ("case_lines", (("cost", "money"), ("created_on", "date"))),
    ) for c, k in cols)

DUPLICATE_WRITEOFF_LINES_SQL = f"""
SELECT writeoff_id, upc, reserved_on, {_money('cost')} AS cost, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY writeoff_id, upc) AS copies FROM writeoff_lines)
WHERE copies >= 2 AND state_code = '2' AND type_code = '4'"""

_EXTRACT_OK = " AND ".join(
    f"({_missing(c)} OR {_money(c) if k == 'money' else _date(c)} IS NOT NULL)"
    for c, k in (("cost", "money"), ("reserved_on", "date"), ("registered_on", "date")))

INGEST_WRITEOFF_EXTRACT_SQL = f"""
SELECT writeoff_id, type_code, state_code, cause, lower(destination) AS destination,
       {_date('reserved_on')} AS reserved_on, {_date('registered_on')} AS registered_on,
       {_money('cost')} AS cost, upc, product_name, qty_shipped, loc_id || ' - ' || loc_name AS loc_label, notes
FROM writeoff_lines WHERE {_EXTRACT_OK}"""

SNAPSHOT_WRITEOFF_TABLE_SQL = "SELECT * FROM writeoff_lines"

STREAM_ERP_ITEMS_FIRST_SQL = f"""
WITH {ITEMS_CTE}
SELECT ref, src_file, src_row, {_date('posted_on')} AS posted_on, {_money('amount')} AS amount, entered_at
FROM items_first"""

STREAM_KEYED_AMOUNT_BY_DAY_SQL = f"""
WITH {ITEMS_CTE}
SELECT CAST(entered_at AS DATE) AS entry_day, count(*) AS items,
       CAST(sum({_money('amount')}) AS DECIMAL(38,2)) AS amount,
       count(*) FILTER (WHERE CAST(entered_at AS DATE) - {_date('posted_on')} > 3) AS late_items
FROM items GROUP BY 1"""

STREAM_POSTING_LOOKUP_SQL = f"""
WITH {ITEMS_CTE},
{LEDGER_FIRST_CTE}
SELECT l.writeoff_id, replace(l.erp_ref, '-', '') AS erp_ref,
       CASE WHEN {_money('i.amount')} IS NOT NULL THEN 'Encontrado en SAP' ELSE 'No encontrado en SAP' END AS found,
       CAST(coalesce({_money('i.amount')}, 0) AS DECIMAL(18,2)) AS amount, {_date('i.posted_on')} AS posted_on
FROM ledger_first l LEFT JOIN items_first i ON replace(l.erp_ref, '-', '') = i.ref"""

EXCEPTION_SETS_SQL = f"""
WITH {DETAIL_CTE},
closed_rows AS (SELECT * FROM case_closures WHERE final_status = 'Cierre x F4 cobrado a terceros'),
sets AS (
  SELECT 'yf4_ncf11' AS set_name, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
  FROM eligible e WHERE NOT EXISTS (SELECT 1 FROM closed_rows c WHERE c.writeoff_id IS NOT DISTINCT FROM e.writeoff_id)
  UNION ALL
  SELECT 'nf4_ycf11', count(*), CAST(NULL AS DECIMAL(38,2))
  FROM closed_rows c WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.writeoff_id IS NOT DISTINCT FROM c.writeoff_id)
  UNION ALL
  SELECT 'yf4_ncd', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM detail WHERE match = 'yf4-ncd'
  UNION ALL
  SELECT 'nf4_ycd', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM detail WHERE match = 'nf4-ycd'
)
SELECT * FROM sets WHERE rows > 0"""

WRITE_CUTOFF_BUNDLE_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE},
dsum AS (SELECT doc_type, erp_ref, ledger_status, posted_on, clearing_doc, created_by, erp_carrier, entry_type,
                found, amount, sum(cost) AS cost FROM wsum GROUP BY ALL)
SELECT 'F4 Detalle' AS dataset, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost FROM detail
UNION ALL SELECT 'F4', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM wsum
UNION ALL SELECT 'DC', count(*), CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM dsum"""

CONTROL_TOTALS_SQL = f"""
WITH {AUDIT_CTE},
{LEDGER_FIRST_CTE.replace('ledger_first', 'ledger_current')},
dsum AS (SELECT doc_type, erp_ref, ledger_status, posted_on, clearing_doc, created_by, erp_carrier, entry_type,
                found, amount, sum(cost) AS cost FROM wsum GROUP BY ALL)
SELECT 'eligible_lines' AS measure, CAST(count(*) AS DECIMAL(38,2)) AS value FROM eligible
UNION ALL SELECT 'eligible_cost', CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM eligible
UNION ALL SELECT 'ledger_writeoffs', CAST(count(*) AS DECIMAL(38,2)) FROM ledger_current
UNION ALL SELECT 'erp_references', CAST(count(*) AS DECIMAL(38,2)) FROM items_first
UNION ALL SELECT 'detail_rows', CAST(count(*) AS DECIMAL(38,2)) FROM detail
UNION ALL SELECT 'detail_cost', CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM detail
UNION ALL SELECT 'writeoff_summary_rows', CAST(count(*) AS DECIMAL(38,2)) FROM wsum
UNION ALL SELECT 'writeoff_summary_cost', CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM wsum
UNION ALL SELECT 'document_summary_rows', CAST(count(*) AS DECIMAL(38,2)) FROM dsum
UNION ALL SELECT 'document_summary_cost', CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM dsum
UNION ALL SELECT 'case_lines', CAST(count(*) AS DECIMAL(38,2)) FROM case_lines
UNION ALL SELECT 'case_headers', CAST(count(*) AS DECIMAL(38,2)) FROM headers
UNION ALL SELECT 'audit_rows', CAST(count(*) AS DECIMAL(38,2)) FROM audit
UNION ALL SELECT 'audit_cost', CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) FROM audit"""

RECOVERY_RATE_BY_CARRIER_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE},
g AS (
  SELECT carrier, count(DISTINCT writeoff_id) AS writeoffs,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS charged_cost,
         CAST(coalesce(sum(cost) FILTER (WHERE found = 'Encontrado en SAP'), 0) AS DECIMAL(38,2)) AS recovered_cost
  FROM wsum WHERE reserved_on IS NOT NULL GROUP BY carrier
)
SELECT carrier, writeoffs, charged_cost, recovered_cost,
       CAST(charged_cost - recovered_cost AS DECIMAL(38,2)) AS unrecovered_cost,
       CASE WHEN charged_cost <> 0 THEN CAST(recovered_cost AS DOUBLE) / CAST(charged_cost AS DOUBLE) END
         AS recovery_rate
FROM g"""

UNRECOVERED_AGING_SQL = f"""
WITH {WRITEOFF_SUMMARY_CTE},
a AS (
  SELECT carrier, writeoff_id, cost, DATE '2022-11-04' - reserved_on AS age
  FROM wsum WHERE reserved_on IS NOT NULL AND found = 'No encontrado en SAP'
)
SELECT carrier,
       CASE WHEN age < 0 THEN 'after cut-off' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '>180' END AS age_bucket,
       count(DISTINCT writeoff_id) AS writeoffs, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS cost
FROM a GROUP BY ALL"""

# Query name -> statement.  Approximate, graph and free-form reports have

# ---------------------------------------------------------------- follow-up

CLOSED_BUT_UNPOSTED_SQL = f"""
WITH {DETAIL_CTE},
closings AS (
  SELECT writeoff_id, min({_date('closed_on')}) AS closed_on FROM case_closures
  WHERE final_status = 'Cierre x F4 cobrado a terceros' GROUP BY 1
)
SELECT d.writeoff_id, d.carrier, d.doc_type, d.erp_ref, d.ledger_status, count(*) AS lines,
       CAST(sum(d.cost) AS DECIMAL(38,2)) AS cost, c.closed_on,
       CAST(date_diff('day', c.closed_on, DATE '2022-11-04') AS INTEGER) AS days_closed
FROM detail d JOIN closings c ON c.writeoff_id = d.writeoff_id
WHERE d.closure_flag = 'P-CF11' AND d.found = 'No encontrado en SAP'
GROUP BY ALL"""


def _reference_core(x: str) -> str:
    return f"ltrim(lower(regexp_replace({x}, '[^A-Za-z0-9]', '', 'g')), '0')"


REPAIRABLE_REFERENCES_SQL = f"""
WITH {DETAIL_CTE},
item_refs AS (
  SELECT replace(erp_ref, '-', '') AS item_ref, count(*) AS items FROM items WHERE erp_ref IS NOT NULL GROUP BY 1
),
missing AS (
  SELECT erp_ref, count(DISTINCT writeoff_id) AS writeoffs, CAST(sum(cost) AS DECIMAL(38,2)) AS cost
  FROM detail
  WHERE match <> 'nf4-ycd' AND erp_ref IS NOT NULL AND erp_ref NOT IN (SELECT item_ref FROM item_refs)
  GROUP BY 1
)
SELECT m.erp_ref, r.item_ref, m.writeoffs, m.cost, r.items, {_money('f.amount')} AS amount
FROM missing m
JOIN item_refs r ON {_reference_core('m.erp_ref')} = {_reference_core('r.item_ref')}
JOIN items_first f ON f.ref = r.item_ref
WHERE {_reference_core('m.erp_ref')} <> ''"""

RECOVERY_BY_PAST_CUTOFF_SQL = f"""
WITH {ELIGIBLE_LINES_CTE},
{ITEMS_CTE},
{LEDGER_FIRST_CTE},
cutoffs AS (
  SELECT last_day(make_date(2022, CAST(m AS INTEGER), 1)) AS cutoff FROM range(1, 11) months(m)
  UNION ALL SELECT DATE '2022-11-04'
),
known AS (
  SELECT cutoff, replace(erp_ref, '-', '') AS ref, {_money('amount')} AS amount,
         row_number() OVER (PARTITION BY cutoff, replace(erp_ref, '-', '') ORDER BY src_file, src_row) AS rn
  FROM cutoffs JOIN items ON CAST(entered_at AS DATE) <= cutoff
)
SELECT c.cutoff, e.carrier, count(*) AS lines, CAST(coalesce(sum(e.cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(sum(e.cost) FILTER (k.amount IS NOT NULL), 0) AS DECIMAL(38,2)) AS posted_cost,
       CAST(coalesce(sum(e.cost) FILTER (k.amount IS NULL), 0) AS DECIMAL(38,2)) AS pending_cost
FROM cutoffs c
JOIN eligible e ON e.reserved_on <= c.cutoff
LEFT JOIN ledger_first l ON l.writeoff_id = e.writeoff_id
LEFT JOIN known k ON k.cutoff = c.cutoff AND k.rn = 1 AND k.ref = replace(l.erp_ref, '-', '')
GROUP BY ALL"""


def _export_date(x: str) -> str:
    arms = [("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
            ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"), ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y")]
    time = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return "(CASE " + " ".join(
        f"WHEN regexp_full_match({x}, '{day}{time}') THEN CAST(try_strptime(substr({x}, 1, 10), '{fmt}') AS DATE)"
        for day, fmt in arms) + " END)"


RELEASE_QUARANTINED_LINES_SQL = f"""
WITH held AS (
  SELECT * FROM writeoff_lines
  WHERE NOT (({_missing('cost')} OR {_money('cost')} IS NOT NULL)
             AND ({_missing('reserved_on')} OR {_date('reserved_on')} IS NOT NULL)
             AND ({_missing('registered_on')} OR {_date('registered_on')} IS NOT NULL))
),
reread AS (
  SELECT writeoff_id, upc, {_export_date('reserved_on')} AS reserved_on,
         {_export_date('registered_on')} AS registered_on, {_money('cost')} AS cost,
         nullif(concat_ws(',',
           CASE WHEN NOT {_missing('cost')} AND {_money('cost')} IS NULL THEN 'cost' END,
           CASE WHEN NOT {_missing('reserved_on')} AND {_export_date('reserved_on')} IS NULL THEN 'reserved_on' END,
           CASE WHEN NOT {_missing('registered_on')} AND {_export_date('registered_on')} IS NULL
                THEN 'registered_on' END), '') AS failing
  FROM held
)
SELECT *, failing IS NULL AS released FROM reread"""


# no exact statement and are tested against brute-force code instead.
ORACLE_SQL: dict[str, str] = {
    "eligible_writeoffs": ELIGIBLE_WRITEOFFS_SQL,
    "carrier_from_destination": CARRIER_FROM_DESTINATION_SQL,
    "eligibility_funnel": ELIGIBILITY_FUNNEL_SQL,
    "top_writeoffs_by_cost": TOP_WRITEOFFS_BY_COST_SQL,
    "writeoffs_without_carrier": WRITEOFFS_WITHOUT_CARRIER_SQL,
    "monthly_eligible_cost": MONTHLY_ELIGIBLE_COST_SQL,
    "location_cost_summary": LOCATION_COST_SUMMARY_SQL,
    "closure_flags": CLOSURE_FLAGS_SQL,
    "closure_gaps": CLOSURE_GAPS_SQL,
    "ingest_recovery_ledger": INGEST_RECOVERY_LEDGER_SQL,
    "ledger_duplicates": LEDGER_DUPLICATES_SQL,
    "doc_type_canonical": DOC_TYPE_CANONICAL_SQL,
    "conform_posting_layouts": CONFORM_POSTING_LAYOUTS_SQL,
    "ingest_erp_items": INGEST_ERP_ITEMS_SQL,
    "posting_duplicates": POSTING_DUPLICATES_SQL,
    "late_keyed_items": LATE_KEYED_ITEMS_SQL,
    "unmatched_postings": UNMATCHED_POSTINGS_SQL,
    "reference_format_variants": REFERENCE_FORMAT_VARIANTS_SQL,
    "reconcile_recoveries": RECONCILE_RECOVERIES_SQL,
    "writeoff_recovery_summary": WRITEOFF_RECOVERY_SUMMARY_SQL,
    "document_recovery_summary": DOCUMENT_RECOVERY_SUMMARY_SQL,
    "carrier_recovery_summary": CARRIER_RECOVERY_SUMMARY_SQL,
    "shared_postings": SHARED_POSTINGS_SQL,
    "recovery_lag_by_carrier": RECOVERY_LAG_BY_CARRIER_SQL,
    "recovery_state_by_status": RECOVERY_STATE_BY_STATUS_SQL,
    "detail_with_sentinels": DETAIL_WITH_SENTINELS_SQL,
    "writeoff_match_status": WRITEOFF_MATCH_STATUS_SQL,
    "ledger_only_writeoffs": LEDGER_ONLY_WRITEOFFS_SQL,
    "case_headers": CASE_HEADERS_SQL,
    "duplicate_case_headers": DUPLICATE_CASE_HEADERS_SQL,
    "audit_recoveries": AUDIT_RECOVERIES_SQL,
    "cost_by_comment": COST_BY_COMMENT_SQL,
    "unclassified_statuses": UNCLASSIFIED_STATUSES_SQL,
    "pending_documents": PENDING_DOCUMENTS_SQL,
    "stale_pending_documents": STALE_PENDING_DOCUMENTS_SQL,
    "document_balance": DOCUMENT_BALANCE_SQL,
    "posted_amount_by_month": POSTED_AMOUNT_BY_MONTH_SQL,
    "month_by_month_counts": MONTH_BY_MONTH_COUNTS_SQL,
    "recovery_month_matrix": RECOVERY_MONTH_MATRIX_SQL,
    "recovery_matrix_formatted": RECOVERY_MATRIX_FORMATTED_SQL,
    "waiting_month_matrix": WAITING_MONTH_MATRIX_SQL,
    "aged_unrecovered": AGED_UNRECOVERED_SQL,
    "early_postings": EARLY_POSTINGS_SQL,
    "case_vs_writeoff_cost": CASE_VS_WRITEOFF_COST_SQL,
    "unsupported_return_lines": UNSUPPORTED_RETURN_LINES_SQL,
    "unsupported_returns_by_location": UNSUPPORTED_RETURNS_BY_LOCATION_SQL,
    "unsupported_return_cost": UNSUPPORTED_RETURN_COST_SQL,
    "location_class": LOCATION_CLASS_SQL,
    "ingest_writeoff_extract": INGEST_WRITEOFF_EXTRACT_SQL,
    "snapshot_writeoff_table": SNAPSHOT_WRITEOFF_TABLE_SQL,
    "exception_sets": EXCEPTION_SETS_SQL,
    "write_cutoff_bundle": WRITE_CUTOFF_BUNDLE_SQL,
    "control_totals": CONTROL_TOTALS_SQL,
    "recovery_rate_by_carrier": RECOVERY_RATE_BY_CARRIER_SQL,
    "unrecovered_aging": UNRECOVERED_AGING_SQL,
    "closed_but_unposted": CLOSED_BUT_UNPOSTED_SQL,
    "repairable_references": REPAIRABLE_REFERENCES_SQL,
    "recovery_by_past_cutoff": RECOVERY_BY_PAST_CUTOFF_SQL,
    "release_quarantined_lines": RELEASE_QUARANTINED_LINES_SQL,
}
