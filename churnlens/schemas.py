"""Declared schemas and value domains."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The export's 21 columns, in the export's order, then the two landing columns.
EXPORT_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]
LANDING_COLUMNS = ["exported_at", "batch_id"]
EXTRACT_COLUMNS = EXPORT_COLUMNS + LANDING_COLUMNS

_EXPORT_TYPES = {
    "SeniorCitizen": T.ShortType(),
    "tenure": T.IntegerType(),
    "MonthlyCharges": T.DecimalType(8, 2),
}

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, _EXPORT_TYPES.get(c, T.StringType()), True) for c in EXPORT_COLUMNS]
)
EXTRACT_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [T.StructField("exported_at", T.TimestampType(), True), T.StructField("batch_id", T.LongType(), True)]
)

ADDON_COLUMNS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
ADDON_ATTRIBUTES = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (decimal types contain no space)."""
    fields = []
    for part in re.split(r",\s+", spec.strip()):
        name, dtype = part.split(" ", 1)
        fields.append(T.StructField(name, _type(dtype.strip()), True))
    return T.StructType(fields)


DIM_SCHEMAS = {
    "dim_demographics": _schema(
        "demographics_key int, gender string, senior_citizen smallint, has_partner string, has_dependents string"
    ),
    "dim_contract": _schema("contract_key int, contract_type string, paperless_billing string, contract_risk string"),
    "dim_payment": _schema("payment_key int, payment_method string, is_auto_pay boolean"),
    "dim_internet_service": _schema(
        "internet_key int, internet_service string, online_security string, online_backup string, "
        "device_protection string, tech_support string, streaming_tv string, streaming_movies string"
    ),
    "dim_phone_service": _schema("phone_key int, phone_service string, multiple_lines string"),
    "dim_date": _schema("date_key int, tenure_months int, tenure_band string, tenure_year int"),
}

FACT_SCHEMA = _schema(
    "customer_id string, demographics_key int, contract_key int, payment_key int, internet_key int, "
    "phone_key int, date_key int, tenure_months int, monthly_charges decimal(8,2), total_charges decimal(10,2), "
    "churn_flag smallint, annual_revenue decimal(10,2), revenue_segment string, clv_score decimal(10,2)"
)

STAR_TABLES = list(DIM_SCHEMAS) + ["fact_customer_churn"]
TABLE_SCHEMAS = {**DIM_SCHEMAS, "fact_customer_churn": FACT_SCHEMA}

# Which dimension owns which attribute, and the fact column that points at it.
DIMENSION_KEYS = {
    "dim_demographics": "demographics_key",
    "dim_contract": "contract_key",
    "dim_payment": "payment_key",
    "dim_internet_service": "internet_key",
    "dim_phone_service": "phone_key",
    "dim_date": "date_key",
}
ATTRIBUTE_OWNER = {
    f.name: table
    for table, schema in DIM_SCHEMAS.items()
    for f in schema.fields
    if f.name != DIMENSION_KEYS[table] and f.name != "tenure_months"
}

ACCOUNT_SCHEMA = _schema(
    "id bigint, month string, segment string, contract string, region string, tenure int, mrr bigint, churned int"
)

# Dashboard value domains, in display order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SEGMENTS = ["Enterprise", "SMB", "Consumer"]
CONTRACTS = ["Month-to-month", "One year", "Two year"]
REGIONS = ["North", "South", "East", "West"]
RISK_BANDS = ["Low", "Medium", "High"]
