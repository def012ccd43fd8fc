"""A fraud classifier trained on the exported features and later fraud chargebacks.

Training, scoring and evaluation are Spark ML stages, so they run on the
executors.  Customers whose id is a multiple of five are held out of
training and give the reported area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.scoring import FEATURE_COLUMNS
from riskfold.session import cut_lineage, new_location

HOLDOUT_MODULUS = 5


def fraud_labels(customers: DataFrame, tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """(customer_id, label): 1 when a fraud chargeback refers to one of the customer's captured payments."""
    fraud = chargebacks.where(F.lower(F.trim("reason_code")) == "fraud").select("payment_id").distinct()
    charged = tx.select("payment_id", "customer_id").join(fraud, "payment_id", "left_semi").select("customer_id").distinct()
    return customers.select("customer_id").join(charged.withColumn("label", F.lit(1.0)), "customer_id", "left").select(
        "customer_id", F.coalesce("label", F.lit(0.0)).alias("label")
    )


def is_holdout(customer_id: F.Column) -> F.Column:
    return (customer_id % HOLDOUT_MODULUS) == 0


@dataclass
class TrainedModel:
    model: PipelineModel
    features: tuple[str, ...]
    holdout_auc: float


# Heavy-tailed features enter the model on a log scale.
LOG_SCALED = ("total_spent", "total_orders", "avg_order_value", "customer_activity_score", "max_daily_transactions", "avg_daily_transactions")


def _model_inputs() -> SQLTransformer:
    cols = ", ".join(f"ln(1 + greatest({c}, 0)) AS m_{c}" if c in LOG_SCALED else f"{c} AS m_{c}" for c in FEATURE_COLUMNS)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def train_fraud_model(features: DataFrame, labels: DataFrame, reg: float = 0.05) -> TrainedModel:
    """Fits a regularised logistic regression on the training customers; AUC on the held-out ones.

    Fraud chargebacks are rare, so a linear model on standardised, log-scaled
    features generalises better than a flexible one.  Fitting and evaluation read
    the rows several times, so these are checkpointed first.
    """
    data = cut_lineage(features.join(labels, "customer_id"))
    stages = [
        _model_inputs(),
        VectorAssembler(inputCols=[f"m_{c}" for c in FEATURE_COLUMNS], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, elasticNetParam=0.0, maxIter=100),
    ]
    fitted = Pipeline(stages=stages).fit(data.where(~is_holdout(F.col("customer_id"))))
    # A fitted model keeps its session for the training summary, and no task can be sent a session that has
    # observed a write.  A loaded model has no summary.
    path = new_location(data.sparkSession, "fitted")
    fitted.save(path)
    model = PipelineModel.load(path)
    held = model.transform(data.where(is_holdout(F.col("customer_id"))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    return TrainedModel(model, tuple(FEATURE_COLUMNS), float(auc))


def fraud_probabilities(trained: TrainedModel, features: DataFrame) -> DataFrame:
    """(customer_id, fraud_probability) for every customer."""
    scored = trained.model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("fraud_probability"))


def save_model(trained: TrainedModel, spark, path: str) -> None:
    """Writes the fitted pipeline and, beside it, its feature list and held-out AUC."""
    trained.model.write().overwrite().save(f"{path}/pipeline")
    meta = [(i, name) for i, name in enumerate(trained.features)]
    spark.createDataFrame(meta, "position int, feature string").withColumn(
        "holdout_auc", F.lit(trained.holdout_auc)
    ).coalesce(1).write.mode("overwrite").json(f"{path}/features")
