"""Planning analyses checked on held-out data: a forecast backtest and held-out service areas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from fibremart.operators import planning
from fibremart.plans import jobs
from fibremart.sources.tables import Sources


def test_forecast_backtest(spark, data_root):
    folder = f"{data_root}/sf0.1"
    forecast = {r["month"]: r["forecast_revenue"]
                for r in jobs.monthly_revenue_forecast(spark, folder, as_of=date(2025, 6, 30)).collect()}
    actual = {r["month"]: r["collected"] for r in planning.collected_by_month(Sources(spark, folder)["paiements"]).collect()}
    assert sorted(forecast) == ["2025-07", "2025-08", "2025-09", "2025-10", "2025-11", "2025-12"]
    errors = [abs(forecast[m] - actual[m]) / actual[m] for m in forecast]
    assert sum(errors) / len(errors) < 0.10


def test_service_areas_hold_on_unseen_subscribers(spark, sf_medium):
    subscribers = Sources(spark, sf_medium)["abonnes"]
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = planning.fit_service_areas(subscribers.where(~held_out))
    unseen = planning.assign_service_areas(model, subscribers.where(held_out))
    seen = planning.assign_service_areas(model, subscribers.where(~held_out))
    unseen_km = unseen.agg(F.avg("distance_km")).first()[0]
    seen_km = seen.agg(F.avg("distance_km")).first()[0]
    assert unseen_km <= 1.25 * seen_km
    located = planning.located_subscribers(subscribers.where(held_out))
    centre = located.agg(F.avg("latitude").alias("a"), F.avg("longitude").alias("o")).first()
    one_hub_km = located.agg(F.avg(planning._haversine_km(F.col("latitude"), F.col("longitude"),
                                                           F.lit(centre["a"]), F.lit(centre["o"])))).first()[0]
    assert unseen_km < 0.8 * one_hub_km


def test_service_area_report_covers_every_subscriber(spark, sf_medium):
    rows = jobs.service_area_clusters(spark, sf_medium).collect()
    subscribers = Sources(spark, sf_medium)["abonnes"]
    areas, lost = [r for r in rows if r["area_id"] is not None], [r for r in rows if r["area_id"] is None]
    assert len(areas) == 4 and sum(r["subscribers"] for r in areas) == planning.located_subscribers(subscribers).count()
    assert len(lost) == 1 and lost[0]["hub_latitude"] is None and sum(r["subscribers"] for r in rows) == subscribers.count()
