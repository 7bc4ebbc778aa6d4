"""Business rule tables and the ordered-rule compiler.

Rules are applied as a sequence of masked assignments in the source
process, so when several rules match a row the *last* one wins.  Spark's
``when`` chain takes the *first* match, so the compiler walks the list
backwards.  Labels keep the spelling the downstream reports expect,
typos included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recoverykit.functions.columns import as_col

# Carrier patterns, in rule order (later matches override earlier ones).
# Each is an unanchored regular expression on the lower-cased destination.
CARRIER_RULES: tuple[tuple[str, str], ...] = (
    ("depr", "Deprisa"),
    ("servien", "Servientrega"),
    ("rotterdan|roterdan", "Rotterdan"),
    ("linio", "Linio"),
    ("tcc", "Tcc"),
    ("aldia", "Aldia"),
    ("logysto|vueltap", "Logysto"),
    ("empresari", "Empresariales"),
    ("teclogi", "Teclogi"),
    ("agil cargo|a.cargo", "Agil cargo"),
    ("mensajer", "Mensajeros"),
    ("exxe", "Exxe"),
    ("integra", "Integra"),
    ("corona", "Corona"),
)

# Location codes by class, compared as exact text.
STORE_CODES: tuple[str, ...] = (
    "5", "6", "13", "18", "19", "25", "30", "35", "36", "37", "38", "43", "45", "50", "53",
    "56", "60", "72", "82", "85", "93", "96", "98", "101", "108", "123", "131", "138", "139",
    "141", "142", "143", "183", "322",
)
CENTRE_CODES: tuple[str, ...] = (
    "2000", "2001", "2002", "3000", "3002", "9901", "9903", "9905", "9921", "9951", "9961", "9970",
)
STORE, CENTRE, OTHER = "TIENDA", "CD", "OTROS"

# Eligibility of a write-off line for the charge-back process.
ELIGIBLE_TYPE = "4"
ELIGIBLE_STATE = "2"
ELIGIBLE_CAUSE = "Recobro a transportadora"
THIRD_PARTY_CLOSURE = "Cierre x F4 cobrado a terceros"

# Accounting document types: synonyms and their canonical spelling.
DOC_TYPE_SYNONYMS: dict[str, str] = {
    "NOTA CREDITO": "NC",
    "REXO": "RECIBO DE EXONERACION",
    "RECIBO DE EXONERACIÓN": "RECIBO DE EXONERACION",
}
REXO = "RECIBO DE EXONERACION"

# Match-status labels.
BOTH, EXTRACT_ONLY, LEDGER_ONLY = "yf4-ycd", "yf4-ncd", "nf4-ycd"
FOUND, NOT_FOUND = "Encontrado en SAP", "No encontrado en SAP"
CLOSED_FLAG, OPEN_FLAG = "P-CF11", "N-CF11"

# Audit comment labels.
NOT_IN_LEDGER = "No presentes en base de CD"
AFTER_CUTOFF = "F4 realizados después de fecha de corte"
AGED_SUFFIX = " + F4 con fecha reserva mayor a 60 días"
EARLY_SUFFIX = " + Registro SAP anterior a F4"
PENDING_STATUS = "PENDIENTE"
PENDING_COMMENT = "Docuemento contable pendiente"
EARLY_FLAG = "y"

# Comments that count as recovered in the month matrix.
RECOVERED_COMMENTS: tuple[str, ...] = (
    "FELE encontrada en SAP",
    "NC encontrada en SAP",
    "REXO encontrado en SAP",
    "CXC encontrado en SAP",
    "NC encontrada en SAP + Registro SAP anterior a F4",
)
PENDING_MONTH = "Pendiente recobro"

# Comments that put a row in the waiting column of the product-line matrix.
WAITING_COMMENTS: tuple[str, ...] = (
    "No presentes en base de CD + F4 con fecha reserva mayor a 60 días",
    "REXO no encontrado en SAP + F4 con fecha reserva mayor a 60 días",
    "NC no encontrada en SAP + F4 con fecha reserva mayor a 60 días",
    "FELE no encontrada en SAP + F4 con fecha reserva mayor a 60 días",
    "NC encontrada en SAP + Registro SAP anterior a F4",
    "F4 realizados después de fecha de corte",
)
WAITING_MONTH = "En espera"
TOTAL_LABEL = "Total"

# Ledger status (outer spaces stripped) to recovery state.
RECOVERY_STATES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("PENDIENTE GENERAR NC", "PENDIENTE GENERAR OC",
      "PENDIENTE SOLICTUD BONIFICACION CONTABILIDAD"), "Pendiente gestión CD"),
    (("OK ENVIADO A CONTABILIDAD",), "Gestión CD finalizada"),
    (("0",), "Diferencia entre SRX y CD"),
    (("CD cambia motivo de F4 de recobro a merma",), "CD cambia motivo de F4 de recobro a merma"),
)
MISSING_STATUS_STATE = "Diferencia entre SRX y CD"


def last_match_wins(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Compiles ordered (condition, value) rules where a later match overrides."""
    out = None
    for cond, value in reversed(rules):
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if out is None:
        return F.lit(default)
    return out if default is None else out.otherwise(default)


def carrier_of(destination, rules: Sequence[tuple[str, str]] = CARRIER_RULES) -> Column:
    """Carrier named by free text; no match or null text gives null."""
    text = F.lower(as_col(destination))
    return last_match_wins([(text.rlike(p), label) for p, label in rules])


def location_class(loc_id) -> Column:
    c = as_col(loc_id)
    return (F.when(c.isin(*STORE_CODES), STORE)
            .when(c.isin(*CENTRE_CODES), CENTRE)
            .otherwise(OTHER))


def canonical_doc_type(stripped) -> Column:
    """Canonical document type of an already stripped value."""
    c = as_col(stripped)
    expr = None
    for raw, canon in DOC_TYPE_SYNONYMS.items():
        expr = F.when(c == raw, canon) if expr is None else expr.when(c == raw, canon)
    return expr.otherwise(c)


def recovery_state(stripped_status) -> Column:
    c = as_col(stripped_status)
    expr = F.when(c.isNull(), MISSING_STATUS_STATE)
    for statuses, state in RECOVERY_STATES:
        expr = expr.when(c.isin(*statuses), state)
    return expr
