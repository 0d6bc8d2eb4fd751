"""Builders for small hand-made extract rows used by the edge-case tests.

All customer ids, values and timestamps here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnlens.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA

BASE = {
    "customerID": "0001-AAAAA",
    "gender": "Female",
    "SeniorCitizen": 0,
    "Partner": "Yes",
    "Dependents": "No",
    "tenure": 10,
    "PhoneService": "Yes",
    "MultipleLines": "No",
    "InternetService": "DSL",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
    "Contract": "Month-to-month",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
    "MonthlyCharges": Decimal("50.00"),
    "TotalCharges": "500.00",
    "Churn": "No",
    "exported_at": dt.datetime(2025, 3, 1, 12, 0, 0),
    "batch_id": 20250301,
}


def row(**overrides) -> tuple:
    values = {**BASE, **overrides}
    if isinstance(values["MonthlyCharges"], (int, float, str)):
        values["MonthlyCharges"] = Decimal(str(values["MonthlyCharges"]))
    return tuple(values[c] for c in EXTRACT_COLUMNS)


def extracts(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, 0, 0)
