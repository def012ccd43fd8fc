"""The fraud classifier: held-out quality, repeatability and probabilities in range."""

from pyspark.sql import functions as F

from riskfold.operators import model, scoring
from riskfold.plans import jobs
from riskfold.plans.tables import RiskTables
from riskfold.session import new_location
from riskfold.sources.tables import write_table


def test_classifier_separates_fraud_on_held_out_customers(spark, data_root):
    t = RiskTables(spark, f"{data_root}/sf0.01")
    features = scoring.fraud_features(t.scored)
    labels = model.fraud_labels(features, t.transactions, t.src.chargebacks)
    trained = model.train_fraud_model(features, labels)
    assert trained.holdout_auc >= 0.70
    probs = model.fraud_probabilities(trained, features)
    stats = probs.agg(F.count("*").alias("n"), F.min("fraud_probability").alias("lo"), F.max("fraud_probability").alias("hi")).first()
    assert stats.n == features.count() and 0.0 <= stats.lo <= stats.hi <= 1.0
    again = model.fraud_probabilities(model.train_fraud_model(features, labels), features)
    assert probs.exceptAll(again).isEmpty()
    path = new_location(spark, "test-models")
    model.save_model(trained, spark, path)
    saved = spark.read.json(f"{path}/features").orderBy("position").collect()
    assert [r.feature for r in saved] == list(scoring.FEATURE_COLUMNS)


def test_customers_are_scored_once_for_training(spark, data_root, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "write_table", lambda df, path: written.append(path) or write_table(df, path))
    probs = jobs.fraud_model_training(spark, f"{data_root}/sf0.001")
    # The result reads the stored features and no landed table.
    assert len(written) == 1 and all(written[0].split("/")[-1] in f for f in probs.inputFiles())
