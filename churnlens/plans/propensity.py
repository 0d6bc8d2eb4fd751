"""Churn propensity: a logistic regression over star attributes, trained and scored with Spark ML.

Training and scoring are distributed: categorical attributes are indexed and
one-hot encoded, numeric fact columns are assembled as they are (the model
standardises internally), and L-BFGS aggregates gradients across partitions.
Customers whose id ends in A to G form the holdout; the model never sees them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.warehouse import Star, star_of

CATEGORICAL = [
    "gender", "has_partner", "has_dependents", "contract_type", "paperless_billing", "payment_method",
    "internet_service", "online_security", "online_backup", "device_protection", "tech_support",
    "streaming_tv", "streaming_movies", "phone_service", "multiple_lines", "tenure_band", "revenue_segment",
]
NUMERIC = ["tenure_months", "monthly_charges", "total_charges_filled", "clv_score", "senior_flag", "auto_pay_flag"]

#: Customers that a task of the training gets.
TASK_ROWS = 500_000


def holdout_rule(customer_id: str = "customer_id") -> Column:
    """Holdout customers: the id's last character is A to G."""
    return F.substring(F.col(customer_id), -1, 1).isin(*list("ABCDEFG"))


def feature_frame(star: Star) -> DataFrame:
    view = star.view(*CATEGORICAL, "senior_citizen", "is_auto_pay")
    return view.select(
        "customer_id",
        F.col("churn_flag").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in CATEGORICAL],
        F.col("tenure_months").cast("double").alias("tenure_months"),
        F.col("monthly_charges").cast("double").alias("monthly_charges"),
        F.coalesce(F.col("total_charges"), F.col("clv_score")).cast("double").alias("total_charges_filled"),
        F.col("clv_score").cast("double").alias("clv_score"),
        F.col("senior_citizen").cast("double").alias("senior_flag"),
        F.col("is_auto_pay").cast("double").alias("auto_pay_flag"),
        holdout_rule().alias("holdout"),
    )


def propensity_pipeline(reg_param: float = 0.001, max_iter: int = 100, tol: float = 1e-4) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, tol=tol),
        ]
    )


def train_propensity(features: DataFrame) -> PipelineModel:
    return propensity_pipeline().fit(features.where(~F.col("holdout")))


def score_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"), "holdout", "label"
    )


def training_star(star: Star, rows: int = TASK_ROWS) -> Star:
    """``star`` with its fact dealt out so that no task trains on many more than ``rows`` customers.

    Encoded customers take many times their size in the fact's files, and every
    step of the training reads them.  Their order is fixed, so sums come out the same.
    """
    shares = star.fact.count() // rows + 1
    if shares == 1:
        return star
    tasks = max(shares, star.fact.sparkSession.sparkContext.defaultParallelism)
    return star.restrict(star.fact.repartition(tasks, "customer_id").sortWithinPartitions("customer_id"))


def churn_propensity_scores_of(star: Star) -> DataFrame:
    features = feature_frame(star)
    model = train_propensity(feature_frame(training_star(star)))
    return score_propensity(model, features).select("customer_id", "churn_probability", "holdout")


def holdout_quality(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve and calibration gap on the holdout, computed with Spark."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    hold = scores.where(F.col("holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(hold)
    cal = hold.agg((F.avg("churn_probability") - F.avg("label")).alias("gap")).first()["gap"]
    return scores.sparkSession.range(1).select(F.lit(auc).alias("auc"), F.lit(cal).alias("calibration_gap"))


def churn_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every loaded customer from a model trained outside the holdout."""
    return churn_propensity_scores_of(star_of(spark, data_dir))
