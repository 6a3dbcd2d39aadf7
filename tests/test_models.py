"""Models: held-out quality, determinism, leakage guard and text invariance."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fibremart.operators import models
from fibremart.plans import jobs


def test_churn_model_auc_and_rerun(spark, sf_medium, tmp_path):
    first = jobs.churn_propensity_model(spark, sf_medium, model_dir=str(tmp_path / "m1")).cache()
    assert first.count() > 0
    assert first.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="y").evaluate(
        first.withColumn("y", F.col("churned").cast("double"))
    )
    assert auc >= 0.55
    second = jobs.churn_propensity_model(spark, sf_medium, model_dir=str(tmp_path / "m2"))
    a = {r["subscription_id"]: r["churn_probability"] for r in first.collect()}
    b = {r["subscription_id"]: r["churn_probability"] for r in second.collect()}
    assert a == b


def test_churn_features_are_worked_out_once(spark, sf_medium, tmp_path):
    scored = jobs.churn_propensity_model(spark, sf_medium, model_dir=str(tmp_path / "m"))
    assert scored.inputFiles() and not any(table in file for file in scored.inputFiles() for table in ("paiements", "abonnements"))


def test_churn_labels_by_hand(spark):
    # Made-up periods: c1 renews back to back, c2 returns 20 days after its end, c3 returns too late.
    rows = [
        ("p1", "c1", "2024-01-01", "2024-01-31"), ("p2", "c1", "2024-01-31", "2024-03-01"),
        ("p3", "c2", "2024-01-01", "2024-01-31"), ("p4", "c2", "2024-02-20", "2024-03-21"),
        ("p5", "c3", "2024-01-01", "2024-01-31"), ("p6", "c3", "2024-03-15", "2024-04-14"),
        ("p7", "c4", "2024-01-01", "2024-01-31"), ("p8", "c4", "2024-01-22", "2024-02-21"),
    ]
    df = spark.createDataFrame(rows, "id string, client_id string, date_debut string, date_fin string").select(
        "id", "client_id", F.to_date("date_debut").alias("date_debut"), F.to_date("date_fin").alias("date_fin")
    )
    got = {r["id"]: r["churned"] for r in models.churn_labels(df).collect()}
    assert got == {"p1": False, "p2": True, "p3": False, "p4": True, "p5": True, "p6": True, "p7": False, "p8": True}


def test_sentiment_accuracy_and_invariance(spark, sf_medium, tmp_path):
    model_dir = str(tmp_path / "s")
    out = jobs.comment_sentiment_model(spark, sf_medium, model_dir=model_dir).cache()
    n = out.count()
    assert n > 0 and out.where("actual_category = predicted_category").count() >= 0.8 * n
    # Made-up comments: the same text in other case and with blanks around it must score the same.
    texts = ["Très satisfait du service", "Connexion instable, pas content", "Correct dans l'ensemble"]
    variants = [(t, v) for t in texts for v in (t, t.upper(), f"   {t}  ", f"\t{t.lower()} ")]
    df = spark.createDataFrame([(v,) for _, v in variants], "commentaires string")
    preds = [r["prediction"] for r in PipelineModel.load(model_dir).transform(df).collect()]
    for i in range(0, len(preds), 4):
        assert len(set(preds[i:i + 4])) == 1
