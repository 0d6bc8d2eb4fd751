"""The dashboard's additive churn-risk scorecard for account records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scorecard points: base 9; contract Month-to-month +23, One year +6; tenure under 12 months +12;
# segment SMB +4, Consumer +3; region South +2, West -1; the total is clamped to 2..78.
BASE_POINTS = 9
CONTRACT_POINTS = {"Month-to-month": 23, "One year": 6}
SHORT_TENURE_MONTHS = 12
SHORT_TENURE_POINTS = 12
SEGMENT_POINTS = {"SMB": 4, "Consumer": 3}
REGION_POINTS = {"South": 2, "West": -1}
SCORE_RANGE = (2, 78)

# Risk bands: Low below 30, Medium below 55, else High.
BAND_CUTS = ((30, "Low"), (55, "Medium"))
TOP_BAND = "High"
# Score at which an account's MRR counts as at risk.
HIGH_RISK_SCORE = 55


def _points(c: Column, table: dict) -> Column:
    expr = None
    for value, pts in table.items():
        expr = (F.when if expr is None else expr.when)(c == value, pts)
    return expr.otherwise(0)


def risk_score(
    contract: str = "contract", tenure: str = "tenure", segment: str = "segment", region: str = "region"
) -> Column:
    """Integer risk score; text compared exactly, a null tenure counting as 0 months."""
    short = F.when(F.coalesce(F.col(tenure), F.lit(0)) < SHORT_TENURE_MONTHS, SHORT_TENURE_POINTS).otherwise(0)
    total = (
        F.lit(BASE_POINTS)
        + _points(F.col(contract), CONTRACT_POINTS)
        + short
        + _points(F.col(segment), SEGMENT_POINTS)
        + _points(F.col(region), REGION_POINTS)
    )
    return F.least(F.greatest(total, F.lit(SCORE_RANGE[0])), F.lit(SCORE_RANGE[1])).cast("int")


def risk_band(score: str | Column = "riskScore") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for cut, label in BAND_CUTS:
        expr = (F.when if expr is None else expr.when)(s < cut, label)
    return expr.otherwise(TOP_BAND)
