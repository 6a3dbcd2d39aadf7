"""Models trained and scored with Spark ML: renewal churn and comment sentiment.

Point-in-time features come from ``sums_by_span``: events (payments, feedback, period starts)
are summed per (subscriber, day) and a running total per subscriber is read at each day asked for,
so a feature for a period only sees rows dated on or before that period's end, and the running
window covers one row per subscriber and day or span rather than every raw event.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.rules import nps_category
from fibremart.operators.joins import broadcast_if_small
from fibremart.session import stored


SPAN = ["client_id", "date_debut", "date_fin"]


def sums_by_span(events: DataFrame, periods: DataFrame, asked: Mapping[str, tuple[Column, Sequence[str]]]) -> DataFrame:
    """Each distinct span (client, start and end) of ``periods`` with sums of its client's ``events`` up to some of its days.

    ``events`` has client_id, day and values. Each entry of ``asked`` names a day of the span and the values to sum up to and
    including it, which are returned as a struct of that name, NULL where the day is. Days of all spans and events are
    put in order together, so every client's history is sorted once.
    """
    values = [c for c in events.columns if c not in ("client_id", "day")]
    per_day = events.groupBy("client_id", "day").agg(*[F.sum(c).alias(c) for c in values])
    days = F.array(*[F.struct(F.lit(i).alias("_ask"), day.alias("day")) for i, (day, _) in enumerate(asked.values())])
    asks = periods.select(*SPAN).distinct().select(*SPAN, F.inline(days))
    order = Window.partitionBy("client_id").orderBy("day", F.col("_ask").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    ran = per_day.unionByName(asks, allowMissingColumns=True).select(
        *SPAN, "day", "_ask", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(c) for c in values])
    return ran.where("_ask IS NOT NULL").groupBy(*SPAN).agg(*[
        F.max(F.when((F.col("_ask") == i) & F.col("day").isNotNull(), F.struct(*wanted))).alias(name)
        for i, (name, (_, wanted)) in enumerate(asked.items())])


def with_sums(periods: DataFrame, sums: DataFrame) -> DataFrame:
    """``periods`` with the columns that ``sums_by_span`` found for them. The join is keyed by client and days, so a client with
    very many periods is spread over its days."""
    found = sums.select(*[F.col(c).alias(f"_{c}") for c in SPAN], *[c for c in sums.columns if c not in SPAN])
    same = (F.col("client_id") == F.col("_client_id")) & F.col("date_debut").eqNullSafe(F.col("_date_debut")) & F.col("date_fin").eqNullSafe(F.col("_date_fin"))
    return periods.join(found, same, "left").drop(*[f"_{c}" for c in SPAN])


# --------------------------------------------------------------------------------------------
# Renewal churn
# --------------------------------------------------------------------------------------------

CHURN_FEATURES = [
    "months", "price", "prior_periods", "tenure_days", "length_gap", "failed_payments", "paid_amount",
    "payments", "feedbacks", "avg_product", "avg_technician", "low_ratings",
]


BEFORE_DAYS = 10
AFTER_DAYS = 30


def _period_starts(abonnements: DataFrame) -> DataFrame:
    return abonnements.where(F.col("date_debut").isNotNull()).select("client_id", F.col("date_debut").alias("day"), F.lit(1).cast("long").alias("starts"))


def _around_end() -> dict[str, tuple[Column, Sequence[str]]]:
    return {"_till": (F.date_add("date_fin", AFTER_DAYS), ["starts"]), "_earlier": (F.date_sub("date_fin", BEFORE_DAYS + 1), ["starts"])}


def _churned() -> Column:
    """Of the periods that start around the end of this one, none is another."""
    own = F.col("date_debut").between(F.date_sub("date_fin", BEFORE_DAYS), F.date_add("date_fin", AFTER_DAYS))
    around = F.coalesce("_till.starts", F.lit(0)) - F.coalesce("_earlier.starts", F.lit(0))
    return (around - F.when(F.coalesce(own, F.lit(False)), 1).otherwise(0) == 0).alias("churned")


def churn_labels(abonnements: DataFrame) -> DataFrame:
    """Per period: churned = no other period of the client starts from end - 10 to end + 30 days."""
    periods = abonnements.where(F.col("date_fin").isNotNull()).select("id", *SPAN)
    return with_sums(periods, sums_by_span(_period_starts(abonnements), periods, _around_end())).select("id", *SPAN, _churned())


def _distinct_by_day(rows: DataFrame, day: str, *values: Column) -> DataFrame:
    """client_id, day and ``values`` of the distinct rows, told apart by a digest that is much shorter than a row."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*rows.columns)))).alias("_row")
    return rows.select("client_id", F.col(day).alias("day"), digest, *values).repartition("client_id", "day").distinct().drop("_row")


def churn_features(
    abonnes: DataFrame, abonnements: DataFrame, paiements: DataFrame, feedback: DataFrame, forfaits: DataFrame,
) -> DataFrame:
    """Every period that has an end, with its churn label and point-in-time features: feedback and period starts dated on or
    before its end, payments dated on or before its start."""
    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan"), "prix_mensuel"))
    periods = abonnements.where("id IS NOT NULL AND date_fin IS NOT NULL").select("id", *SPAN, "forfait_id", "duree_renouvellement")
    pays = _distinct_by_day(
        paiements, "date_paiement",
        F.when(F.coalesce(F.col("montant") > 0, F.lit(False)), 0).otherwise(1).cast("long").alias("failed_payments"),
        F.when(F.col("montant") > 0, F.col("montant")).otherwise(0).cast("long").alias("paid_amount"),
        F.lit(1).cast("long").alias("payments"),
    )
    fb = _distinct_by_day(
        feedback, "date_soumission", F.lit(1).cast("long").alias("feedbacks"),
        F.coalesce(F.col("satisfaction_produit"), F.lit(3)).cast("long").alias("_ps"),
        F.coalesce(F.col("note_techniciens"), F.lit(3)).cast("long").alias("_ts"),
        F.when(F.col("note_techniciens") <= 2, 1).otherwise(0).cast("long").alias("low_ratings"),
    )
    events = _period_starts(abonnements)
    for more in (pays, fb):
        daily = more.groupBy("client_id", "day").agg(*[F.sum(c).alias(c) for c in more.columns[2:]])
        events = events.unionByName(daily, allowMissingColumns=True)
    # Payments are read up to the period's start: a renewal is billed days before the next period
    # starts, so payments near the end would reveal the outcome being predicted.
    sums = sums_by_span(events, periods, _around_end() | {
        "_start": (F.col("date_debut"), ["starts", "failed_payments", "paid_amount", "payments"]),
        "_end": (F.col("date_fin"), ["feedbacks", "_ps", "_ts", "low_ratings"])})
    signup = abonnes.groupBy(F.col("id").alias("client_id")).agg(F.min(F.to_date("created_at")).alias("_signup"))
    rows = with_sums(periods, sums.join(signup, "client_id", "left")).join(prices, F.col("forfait_id") == F.col("_plan"), "left")
    feedbacks = F.coalesce("_end.feedbacks", F.lit(0))
    return rows.select(
        "id", "date_fin", _churned(),
        F.coalesce("duree_renouvellement", F.lit(0)).cast("double").alias("months"),
        F.coalesce("prix_mensuel", F.lit(0)).cast("double").alias("price"),
        F.coalesce("_start.starts", F.lit(0)).cast("double").alias("prior_periods"),
        F.coalesce(F.datediff("date_fin", "_signup"), F.lit(0)).cast("double").alias("tenure_days"),
        (F.datediff("date_fin", "date_debut") - F.coalesce("duree_renouvellement", F.lit(0)) * 30).cast("double")
        .alias("length_gap"),
        *[F.coalesce(f"_start.{c}", F.lit(0)).cast("double").alias(c) for c in ("failed_payments", "paid_amount", "payments")],
        feedbacks.cast("double").alias("feedbacks"),
        F.when(feedbacks > 0, F.col("_end._ps") / feedbacks).otherwise(F.lit(3.0)).alias("avg_product"),
        F.when(feedbacks > 0, F.col("_end._ts") / feedbacks).otherwise(F.lit(3.0)).alias("avg_technician"),
        F.coalesce("_end.low_ratings", F.lit(0)).cast("double").alias("low_ratings"),
    )


def churn_propensity_model(
    abonnes: DataFrame, abonnements: DataFrame, paiements: DataFrame, feedback: DataFrame, forfaits: DataFrame,
    as_of: date, model_dir: str, train_before: date = date(2025, 6, 1), seed: int = 42,
) -> DataFrame:
    """Train on periods ending before ``train_before``, save the model to ``model_dir``, reload it and
    score periods ending from ``train_before`` to ``as_of`` - 30 days with a churn probability."""
    # Training reads its rows dozens of times, and each reading would work the features out anew. A fixed order of rows
    # keeps a rerun's model the same.
    features = stored(churn_features(abonnes, abonnements, paiements, feedback, forfaits).sortWithinPartitions("id"), "churn_features")
    train = features.where(F.col("date_fin") < F.lit(train_before)).withColumn("label", F.col("churned").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    pipeline.fit(train).write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir)
    scored_rows = features.where(
        (F.col("date_fin") >= F.lit(train_before)) & (F.col("date_fin") <= F.date_sub(F.lit(as_of), 30))
    )
    return model.transform(scored_rows).select(
        F.col("id").alias("subscription_id"), "churned",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


# --------------------------------------------------------------------------------------------
# Comment sentiment
# --------------------------------------------------------------------------------------------

SENTIMENT_LABELS = ("Promoter", "Passive", "Detractor")


def comment_sentiment_model(
    feedback: DataFrame, model_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Learn the NPS class of a feedback from its comment only; train on comments dated before
    ``train_before``, save the model, reload it and predict the later ones.

    Text is trimmed and lower-cased and split on anything that is not a letter or digit, so
    case, padding and trailing emoji do not change a prediction. Word pairs keep negations.
    """
    score = F.col("satisfaction_produit")
    rows = feedback.dropDuplicates().where(F.col("commentaires").isNotNull() & score.between(1, 5)).select(
        F.col("id").alias("feedback_id"), "date_soumission", "commentaires",
        nps_category(score).alias("actual_category"),
    )
    label = F.when(F.col("actual_category") == "Promoter", 0.0).when(F.col("actual_category") == "Passive", 1.0).otherwise(2.0)
    train = rows.where(F.col("date_soumission") < F.lit(train_before)).withColumn("label", label)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, lower(trim(commentaires)) AS text FROM __THIS__"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", maxIter=100, regParam=0.01),
    ])
    pipeline.fit(train).write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir)
    predicted = model.transform(rows.where(F.col("date_soumission") >= F.lit(train_before)))
    names = F.array(*[F.lit(n) for n in SENTIMENT_LABELS])
    return predicted.select(
        "feedback_id", "actual_category", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_category")
    )
