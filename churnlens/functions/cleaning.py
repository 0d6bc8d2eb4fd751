"""Cleaning and derived columns of the customer records.

Each function takes and returns a ``Column``; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional point with at most two decimals.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
# The same, small enough for decimal(10,2): at most eight integer digits.
PLAIN_NUMBER_10_2 = r"^-?[0-9]{1,8}(\.[0-9]{0,2})?\z"
# A decimal number with an optional exponent, as an exploration reads it.
ANY_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Contract type to risk level.
CONTRACT_RISK = {"Month-to-month": "High", "One year": "Medium", "Two year": "Low"}
CONTRACT_TYPES = list(CONTRACT_RISK)

# Revenue segment cuts on monthly charges: below 35.50 Low, below 70.35 Medium, below 89.85 High, else Premium.
REVENUE_CUTS = (("35.50", "Low"), ("70.35", "Medium"), ("89.85", "High"))
REVENUE_TOP = "Premium"

# Warehouse tenure bands, inclusive; any other non-null tenure is the last band.
TENURE_BANDS = (("0-12 Mo", 0, 12), ("13-24 Mo", 13, 24), ("25-48 Mo", 25, 48))
TENURE_LAST_BAND = "49-72 Mo"

# Exploration tenure bins: right-closed on the edges 0, 12, 24, 48, 72, the lowest edge included.
TENURE_BIN_EDGES = (0, 12, 24, 48, 72)
TENURE_BIN_LABELS = ("0-12 Mo", "13-24 Mo", "25-48 Mo", "49-72 Mo")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null, empty or spaces only."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def is_plain_number(c: str | Column, pattern: str = PLAIN_NUMBER) -> Column:
    """Non-null text that is a plain decimal number once surrounding spaces are trimmed."""
    return F.trim(col(c)).rlike(pattern)


def warehouse_total_charges(c: str | Column = "TotalCharges") -> Column:
    """Trimmed plain number as decimal(10,2); blank, junk or too wide gives null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("decimal(10,2)")).cast("decimal(10,2)")


def coerce_number(c: str | Column = "TotalCharges") -> Column:
    """Decimal or exponent text as a double; blank, 'NaN' and anything else become null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(ANY_NUMBER), trimmed.try_cast("double"))


def churn_flag(c: str | Column = "Churn") -> Column:
    """1 for exactly 'Yes', otherwise 0 (null included)."""
    return F.when(col(c) == "Yes", 1).otherwise(0).cast("smallint")


def contract_risk(c: str | Column = "Contract") -> Column:
    """High, Medium or Low for the three contract types; null for anything else."""
    expr = None
    for contract, risk in CONTRACT_RISK.items():
        expr = (F.when if expr is None else expr.when)(col(c) == contract, risk)
    return expr


def auto_pay(c: str | Column = "PaymentMethod") -> Column:
    """True when the method mentions 'automatic' in any case; null for a null method."""
    return col(c).ilike("%automatic%")


def tenure_band(c: str | Column = "tenure") -> Column:
    expr = None
    for label, lo, hi in TENURE_BANDS:
        expr = (F.when if expr is None else expr.when)(col(c).between(lo, hi), label)
    return expr.when(col(c).isNotNull(), TENURE_LAST_BAND)


def tenure_year(c: str | Column = "tenure") -> Column:
    """Whole years of tenure, truncated toward zero, plus one: month 12 is year 2."""
    return ((col(c) / F.lit(12)).cast("int") + 1).cast("int")


def revenue_segment(c: str | Column = "MonthlyCharges") -> Column:
    expr = None
    for cut, label in REVENUE_CUTS:
        expr = (F.when if expr is None else expr.when)(col(c) < F.lit(cut).cast("decimal(8,2)"), label)
    return expr.when(col(c).isNotNull(), REVENUE_TOP)


def clv_score(tenure: str | Column = "tenure", charges: str | Column = "MonthlyCharges") -> Column:
    return (col(tenure) * col(charges)).cast("decimal(10,2)")


def annual_revenue(charges: str | Column = "MonthlyCharges") -> Column:
    return (col(charges) * 12).cast("decimal(10,2)")


def tenure_bin(c: str | Column = "tenure") -> Column:
    """Right-closed bin label; null outside 0..72 or for a null tenure."""
    expr = F.when(col(c).between(TENURE_BIN_EDGES[0], TENURE_BIN_EDGES[1]), TENURE_BIN_LABELS[0])
    for i in range(1, len(TENURE_BIN_LABELS)):
        expr = expr.when((col(c) > TENURE_BIN_EDGES[i]) & (col(c) <= TENURE_BIN_EDGES[i + 1]), TENURE_BIN_LABELS[i])
    return expr


def tenure_bin_ordinal(c: str | Column = "tenure") -> Column:
    expr = F.when(col(c).between(TENURE_BIN_EDGES[0], TENURE_BIN_EDGES[1]), 1)
    for i in range(1, len(TENURE_BIN_LABELS)):
        expr = expr.when((col(c) > TENURE_BIN_EDGES[i]) & (col(c) <= TENURE_BIN_EDGES[i + 1]), i + 1)
    return expr


def empty_as_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))
