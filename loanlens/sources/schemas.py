"""Declared schemas of the loan-history extracts, and the type rule for application columns.

Parquet carries its own types; the schemas matter for CSV extracts and for
streaming sources, which must not infer types from a first file.
"""

import re

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


L, D, S = LongType, DoubleType, StringType

BUREAU = _schema(
    ("_seq", L), ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D), ("DAYS_ENDDATE_FACT", D),
    ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L), ("AMT_CREDIT_SUM", D),
    ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D), ("AMT_CREDIT_SUM_OVERDUE", D),
    ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L), ("AMT_ANNUITY", D),
)

BUREAU_BALANCE = _schema(("_seq", L), ("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S))

POS_CASH_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

CREDIT_CARD_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", D), ("AMT_DRAWINGS_ATM_CURRENT", D), ("AMT_DRAWINGS_CURRENT", D),
    ("AMT_DRAWINGS_OTHER_CURRENT", D), ("AMT_DRAWINGS_POS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D),
    ("AMT_PAYMENT_CURRENT", D), ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_RECEIVABLE_PRINCIPAL", D),
    ("AMT_RECIVABLE", D), ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_ATM_CURRENT", D),
    ("CNT_DRAWINGS_CURRENT", L), ("CNT_DRAWINGS_OTHER_CURRENT", D), ("CNT_DRAWINGS_POS_CURRENT", D),
    ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

INSTALLMENTS_PAYMENTS = _schema(
    ("_seq", L), ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
    ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
    ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
)

HISTORY_SCHEMAS = {
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
}

# Application columns are typed by their names; whatever neither list covers is an amount, a score or a share.
TEXT_COLUMNS = re.compile(r"(NAME|CODE|WEEKDAY|FLAG_OWN)_.*|.*_TYPE|(FONDKAPREMONT|HOUSETYPE|WALLSMATERIAL|EMERGENCYSTATE)_MODE")
WHOLE_COLUMNS = re.compile(r"SK_ID_.*|TARGET|(FLAG|HOUR|REG|LIVE)_.*|REGION_RATING_.*|CNT_CHILDREN|DAYS_(BIRTH|EMPLOYED|ID_PUBLISH)")


def application_schema(columns: list[str]) -> StructType:
    """Schema of an application extract with these columns."""
    return _schema(*((c, S if TEXT_COLUMNS.fullmatch(c) else L if WHOLE_COLUMNS.fullmatch(c) else D) for c in columns))
