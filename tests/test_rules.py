"""Acceptance rules, cleaning and derived columns on hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions import cleaning as C
from churnlens.plans.quality import column_rules_of
from churnlens.plans.warehouse import current_of, features_of, quarantine_of, screen_customers
from tests.helpers import extracts, row


def test_first_broken_rule_is_reported(spark):
    rows = [
        row(customerID="ok"),
        row(customerID="t", tenure=None, MonthlyCharges=None),
        row(customerID="m", MonthlyCharges=None, gender=None),
        row(customerID="g", gender=None, SeniorCitizen=2),
        row(customerID="s", SeniorCitizen=2, Contract="Weekly"),
        row(customerID="c", Contract=" Two year"),
        row(customerID="b", TotalCharges="#VALUE!"),
        row(customerID="blank", TotalCharges="   "),
        row(customerID="pad", TotalCharges=" 12.5 "),
        row(customerID="comma", TotalCharges="1,234.50"),
    ]
    got = {r.customer_id: r.reason for r in quarantine_of(screen_customers(extracts(spark, rows))).collect()}
    assert got == {
        "t": "missing_tenure",
        "m": "missing_monthly_charges",
        "g": "missing_attribute",
        "s": "senior_not_0_1",
        "c": "unknown_contract",
        "b": "bad_total_charges",
        "comma": "bad_total_charges",
    }


def test_total_charges_parsing(spark):
    cases = {" 12.5 ": Decimal("12.50"), "": None, "  ": None, "NA": None, "1,234.50": None, "-3.25": Decimal("-3.25"),
             "12.": Decimal("12.00"), "0.00": Decimal("0.00"), "12.345": None}
    df = spark.createDataFrame([(k,) for k in cases], "TotalCharges string")
    got = {r.TotalCharges: r.v for r in df.select("TotalCharges", C.warehouse_total_charges().alias("v")).collect()}
    assert got == cases


def test_exploration_parsing_treats_nan_and_junk_as_missing(spark):
    df = spark.createDataFrame([(" 7.5 ",), ("NaN",), ("n/a",), (None,), ("1e3",), ("12.5d",), ("0x1p3",), ("3\n",)], "TotalCharges string")
    got = [r.v for r in df.select(C.coerce_number().alias("v")).collect()]
    assert got == [7.5, None, None, None, 1000.0, None, None, None]


def test_bands_bins_years_and_segments(spark):
    tenures = [-1, 0, 12, 13, 24, 25, 48, 49, 72, 73, None]
    df = spark.createDataFrame([(t,) for t in tenures], "tenure int")
    got = df.select(C.tenure_band().alias("band"), C.tenure_bin().alias("bin"), C.tenure_year().alias("year")).collect()
    assert [r.band for r in got] == ["49-72 Mo", "0-12 Mo", "0-12 Mo", "13-24 Mo", "13-24 Mo", "25-48 Mo", "25-48 Mo",
                                     "49-72 Mo", "49-72 Mo", "49-72 Mo", None]
    assert [r.bin for r in got] == [None, "0-12 Mo", "0-12 Mo", "13-24 Mo", "13-24 Mo", "25-48 Mo", "25-48 Mo",
                                    "49-72 Mo", "49-72 Mo", None, None]
    assert [r.year for r in got] == [1, 1, 2, 2, 3, 3, 5, 5, 7, 7, None]
    charges = spark.createDataFrame([(Decimal(x),) for x in ["35.49", "35.50", "70.35", "89.84", "89.85"]], "MonthlyCharges decimal(8,2)")
    assert [r.s for r in charges.select(C.revenue_segment().alias("s")).collect()] == ["Low", "Medium", "High", "High", "Premium"]


def test_features_follow_exact_text(spark):
    rows = [row(customerID="x", Churn="yes", PaymentMethod="bank TRANSFER (AUTOMATIC)", Contract="One year")]
    f = features_of(current_of(screen_customers(extracts(spark, rows)))).first()
    assert f.churn_flag == 0 and f.is_auto_pay is True and f.contract_risk == "Medium"


def test_column_rules_count_customers_per_rule(spark):
    rows = [row(customerID="a", gender=None), row(customerID="b", PaymentMethod="x" * 60), row(customerID="c", OnlineSecurity="")]
    got = {(r.tbl, r.col, r.rule): r.violations for r in column_rules_of(current_of(screen_customers(extracts(spark, rows)))).collect()}
    assert got == {("dim_demographics", "gender", "not_null"): 1, ("dim_payment", "payment_method", "max_len"): 1}


def test_column_rules_pass_exactly_for_accepted_rows(spark):
    rows = [row(customerID="a"), row(customerID="b", Contract="Weekly"), row(customerID="c", Contract=None)]
    rules = column_rules_of(current_of(screen_customers(extracts(spark, rows))))
    assert {(r.col, r.rule, r.violations) for r in rules.collect()} == {
        ("contract_type", "not_null", 1), ("contract_risk", "not_null", 2), ("contract_risk", "known_value", 1)
    }
    assert rules.where(F.col("violations") < 0).count() == 0


def test_strict_load_fails_on_a_broken_rule_and_passes_clean_rows(spark):
    import pytest

    from churnlens.plans.warehouse import LoadError, full_load
    from churnlens.session import run_dir

    clean = [row(customerID="a"), row(customerID="b", Contract="Two year", OnlineSecurity="")]
    report = full_load(spark, extracts(spark, clean), run_dir(spark, "test-strict"), strict=True)
    assert {r.tbl: r.row_count for r in report.counts.collect()}["fact_customer_churn"] == 2
    assert report.primary_key_violations.count() == 0 and report.foreign_key_orphans.count() == 0
    with pytest.raises(LoadError):
        full_load(spark, extracts(spark, clean + [row(customerID="c", gender=None)]), run_dir(spark, "test-strict"), strict=True)


def test_total_charges_parser_matches_a_plain_python_reading(spark):
    import random
    import re as regex

    rng = random.Random(11)
    alphabet = "0123456789.- ,aN#"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 9))) for _ in range(3000)]
    texts += ["", "   ", "0", "-0.5", "12.", ".5", "1e3", "00012.30", "99999999.99", "123456789.00"]

    def expected(text):
        t = text.strip(" ")
        if not regex.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", t):
            return None
        value = Decimal(t).quantize(Decimal("0.01"))
        return value if abs(value) < Decimal("100000000") else None

    df = spark.createDataFrame([(t,) for t in texts], "TotalCharges string")
    got = df.select("TotalCharges", C.warehouse_total_charges().alias("v")).collect()
    assert all(r.v == expected(r.TotalCharges) for r in got)
