"""Planning analyses: a revenue forecast and service areas for installer hubs.

``monthly_revenue_forecast`` projects collected revenue for the months after ``as_of`` from
the recent collected run rate, shaped month by month by three measured inputs:

- the renewal rate: the share of periods that ended in the ``rate_window_days`` days up to 30 days ago
  (so that it is known by ``as_of`` whether they were renewed) and were followed by another period of the client within 10 days before to 30 days after their
  end (the churn label of the renewal model);
- the renewal schedule: plan price x months of periods running on ``as_of``, by the month they
  end (a renewal is billed just before the next period starts) and by duration, so renewed
  short periods keep renewing within the horizon;
- new business: the mean monthly initial-fee revenue of the last ``trend_months`` full months.

All three are Spark aggregates; the projection itself runs on their small results (at most
horizon x durations rows).

``service_area_clusters`` groups subscriber positions with k-means (Spark ML) and reports
one hub per area with the spread of its subscribers around it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.functions.dates import month_key
from fibremart.operators.joins import broadcast_if_small
from fibremart.operators.models import churn_labels


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def monthly_revenue_forecast(
    paiements: DataFrame, abonnements: DataFrame, forfaits: DataFrame, as_of: date,
    horizon: int = 6, rate_window_days: int = 180, trend_months: int = 3,
) -> DataFrame:
    """Forecast collected revenue for the ``horizon`` months after ``as_of``'s month.

    Returns month, renewal_rate, scheduled_renewal_value (value of periods due to end that
    month, including projected renewals of shorter periods), renewal_revenue, new_business,
    run_rate (mean collected revenue of the last ``trend_months`` full months) and
    forecast_revenue: the run rate grown at the recent monthly growth rate (last ``trend_months``
    full months against the ones before), plus the month's renewal revenue above or below its
    mean over the horizon. The level comes from history (which also holds late payments, comebacks after
    a pause and overlapping periods); the month-to-month shape comes from the renewal schedule.
    """
    spark = paiements.sparkSession
    today = F.lit(as_of)
    first = as_of.year * 12 + as_of.month  # index of the first forecast month

    known = abonnements.where(F.col("date_debut") <= today)
    ended = churn_labels(known).where(
        (F.col("date_fin") < F.date_sub(today, 30)) & (F.col("date_fin") >= F.date_sub(today, 30 + rate_window_days))
    )
    rate_row = ended.agg(F.avg(F.when(F.col("churned"), 0.0).otherwise(1.0)).alias("r")).first()
    rate = float(rate_row["r"]) if rate_row["r"] is not None else 0.0

    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan"), "prix_mensuel"))
    running = abonnements.where((F.col("date_debut") <= today) & (F.col("date_fin") >= today)).join(
        prices, F.col("forfait_id") == F.col("_plan")
    )
    schedule = running.groupBy(
        _month_index(F.col("date_fin")).alias("m"), F.col("duree_renouvellement").alias("d")
    ).agg(F.sum(F.col("prix_mensuel").cast("long") * F.col("duree_renouvellement")).alias("v"))
    due = {(r["m"], r["d"]): float(r["v"]) for r in schedule.where(
        (F.col("m") >= first) & (F.col("m") < first + horizon) & (F.col("d") > 0)
    ).collect()}

    last_full = as_of.year * 12 + as_of.month - 1 - (0 if as_of.day == _month_end_day(as_of) else 1)
    initial = paiements.dropDuplicates().where(
        (F.col("montant") > 0) & (F.col("type_paiement") == "initial")
    ).groupBy(_month_index(F.col("date_paiement")).alias("m")).agg(F.sum("montant").alias("v"))
    recent = initial.where((F.col("m") > last_full - trend_months) & (F.col("m") <= last_full)).agg(
        F.sum("v").alias("v")
    ).first()["v"]
    new_business = float(recent or 0) / trend_months

    collected = collected_by_month(paiements).select(
        (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1).alias("m"), "collected"
    )
    sums = collected.agg(
        F.sum(F.when((F.col("m") > last_full - trend_months) & (F.col("m") <= last_full), F.col("collected")))
        .alias("recent"),
        F.sum(F.when((F.col("m") > last_full - 2 * trend_months) & (F.col("m") <= last_full - trend_months),
                     F.col("collected"))).alias("before"),
    ).first()
    run_rate = float(sums["recent"] or 0) / trend_months
    growth = (float(sums["recent"]) / float(sums["before"])) ** (1.0 / trend_months) if sums["before"] and sums["recent"] else 1.0
    centre = last_full - (trend_months - 1) / 2.0

    rows = []
    projected: dict[tuple[int, int], float] = dict(due)
    for m in range(first, first + horizon):
        scheduled = sum(v for (mm, _d), v in projected.items() if mm == m)
        for (mm, d), v in list(projected.items()):
            if mm == m and m + d < first + horizon:
                projected[(m + d, d)] = projected.get((m + d, d), 0.0) + rate * v
        rows.append((m, rate, scheduled, rate * scheduled, new_business))
    mean_renewal = sum(r[3] for r in rows) / len(rows) if rows else 0.0
    rows = [(*r, run_rate, run_rate * growth ** (r[0] - centre) + r[3] - mean_renewal) for r in rows]

    df = spark.createDataFrame(
        rows, "m int, renewal_rate double, scheduled_renewal_value double, renewal_revenue double, "
              "new_business double, run_rate double, forecast_revenue double",
    )
    return df.select(
        F.date_format(F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
        .alias("month"),
        "renewal_rate", "scheduled_renewal_value", "renewal_revenue", "new_business", "run_rate", "forecast_revenue",
    )


def _month_end_day(d: date) -> int:
    import calendar

    return calendar.monthrange(d.year, d.month)[1]


def collected_by_month(paiements: DataFrame) -> DataFrame:
    """Collected revenue per month over distinct successful payments (the quantity forecast above)."""
    return paiements.dropDuplicates().where(F.col("montant") > 0).groupBy(
        month_key("date_paiement").alias("month")
    ).agg(F.sum("montant").cast("double").alias("collected"))


# --------------------------------------------------------------------------------------------
# Service areas
# --------------------------------------------------------------------------------------------


def _haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    r = 6371.0
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * r) * F.asin(F.sqrt(a))


def located_subscribers(abonnes: DataFrame) -> DataFrame:
    """Subscribers with a usable position (not NULL and not the placeholder (0, 0))."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return abonnes.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))).select(
        F.col("id").alias("client_id"), "latitude", "longitude"
    )


def fit_service_areas(abonnes: DataFrame, k: int = 4, seed: int = 42):
    """Fit k-means on subscriber positions; returns the fitted model."""
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        located_subscribers(abonnes)
    )
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="area_id").fit(points)


def assign_service_areas(model, abonnes: DataFrame) -> DataFrame:
    """Each located subscriber with its area and distance in km to the area's hub."""
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        located_subscribers(abonnes)
    )
    spark = abonnes.sparkSession
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "area_id int, hub_latitude double, hub_longitude double",
    )
    return model.transform(points).join(F.broadcast(centers), "area_id").select(
        "client_id", "area_id", "latitude", "longitude", "hub_latitude", "hub_longitude",
        _haversine_km(F.col("latitude"), F.col("longitude"), F.col("hub_latitude"), F.col("hub_longitude")).alias(
            "distance_km"
        ),
    )


def service_area_clusters(abonnes: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """One row per service area: hub position, subscribers, mean and 90th percentile distance to the hub.

    Subscribers without a usable position are counted in a row of their own, which has neither area nor hub.
    """
    assigned = assign_service_areas(fit_service_areas(abonnes, k, seed), abonnes)
    lat, lon = F.col("latitude"), F.col("longitude")
    lost = abonnes.where(lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))).agg(F.count(F.lit(1)).alias("subscribers")).where("subscribers > 0")
    areas = assigned.groupBy("area_id", "hub_latitude", "hub_longitude").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.percentile_approx("distance_km", 0.9, 10_000).alias("p90_distance_km"),
    )
    return areas.unionByName(lost, allowMissingColumns=True)
