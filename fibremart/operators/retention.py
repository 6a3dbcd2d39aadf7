"""What moves recurring revenue, what goes with lapsed subscriptions, and how long subscribers stay.

Rows of a subscriber are summed up per day or month before anything is ordered within the subscriber, so the
corporate account is as cheap as any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.rules import geographic_zone, pct, rating_category
from fibremart.operators.analyses import _ZONE_SQL, _month_index, _month_start
from fibremart.operators.joins import broadcast_if_small, join_spread

FIRST_MONTH = date(2020, 1, 1)
#: Days a subscriber may take to start the next period without counting as lost.
GRACE_DAYS = 30
UNKNOWN = "Unknown"


def mrr_movements(abonnements: DataFrame, forfaits: DataFrame, as_of: date, first_month: date = FIRST_MONTH) -> DataFrame:
    """Monthly recurring revenue and what moved it since the month before, one row per month up to ``as_of``.

    A subscriber's revenue on a day is the sum of the plan prices of all periods that began by then and end later. It only changes
    where a period starts or ends, so it is a running sum of those events. A subscriber at zero who comes up is new if no period
    began before the month, else returning.
    """
    spark = abonnements.sparkSession
    plans = broadcast_if_small(forfaits.select(F.col("id").alias("_plan"), "prix_mensuel"))
    price = F.when(F.col("date_debut") < F.col("date_fin"), F.coalesce("prix_mensuel", F.lit(0))).otherwise(0).cast("long")
    start = F.struct(F.col("date_debut").alias("day"), price.alias("change"), F.col("date_debut").alias("began"))
    end = F.struct(F.col("date_fin").alias("day"), (-price).alias("change"), F.lit(None).cast("date").alias("began"))
    events = abonnements.join(plans, F.col("forfait_id") == F.col("_plan"), "left").select("client_id", F.inline(F.array(start, end)))
    monthly = events.where(F.col("day") <= F.lit(as_of)).groupBy("client_id", _month_index("day").alias("_m")).agg(
        F.sum("change").alias("change"), F.min("began").alias("began"))
    client = Window.partitionBy("client_id")
    so_far = client.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after, before = F.col("_after"), F.col("_after") - F.col("change")
    levels = monthly.select("_m", "change", F.sum("change").over(so_far).alias("_after"), _month_index(F.min("began").over(client)).alias("_first"))

    def total(condition, amount, name):
        return F.sum(F.when(condition, amount).otherwise(0)).alias(name)

    moved = levels.groupBy("_m").agg(
        F.sum("change").alias("change"),
        total((before == 0) & (F.col("_first") >= F.col("_m")), after, "new_mrr"),
        total((before == 0) & (F.col("_first") < F.col("_m")), after, "returning_mrr"),
        total((before > 0) & (after > before), after - before, "expansion_mrr"),
        total((after > 0) & (after < before), before - after, "contraction_mrr"),
        total((before > 0) & (after == 0), before, "churned_mrr"))
    low, high = (d.year * 12 + d.month - 1 for d in (first_month, as_of))
    months = spark.range(low, high + 1).select(F.col("id").cast("int").alias("_m"))
    parts = ["new_mrr", "returning_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("_m"))
    all_months = moved.join(months, "_m", "full").select(
        "_m", running.alias("closing_mrr"), F.coalesce("change", F.lit(0)).alias("change"), *(F.coalesce(c, F.lit(0)).alias(c) for c in parts))
    return all_months.where(F.col("_m") >= low).select(
        F.date_format(_month_start(F.col("_m")), "yyyy-MM").alias("month"), (F.col("closing_mrr") - F.col("change")).alias("opening_mrr"),
        *parts, "closing_mrr")


def followed_ends(periods: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """client_id, every day on which one of the client's periods ends, and whether the client went on.

    That is so if a period that ends later begins at most ``grace_days`` after that day.
    """
    ends = periods.groupBy("client_id", "date_fin").agg(F.min("date_debut").alias("_start"))
    later = Window.partitionBy("client_id").orderBy(F.desc("date_fin")).rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.min("_start").over(later) <= F.date_add("date_fin", grace_days)
    return ends.select("client_id", "date_fin", F.coalesce(goes_on, F.lit(False)).alias("followed"))


def churn_drivers(
    abonnements: DataFrame, abonnes: DataFrame, installations: DataFrame, feedback: DataFrame, as_of: date, grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """How often subscribers lapse by plan, duration, zone, punctuality of the visit and latest ratings.

    Judges every period that ended ``grace_days`` or more before ``as_of``. The latest feedback up to its end counts. Ends and
    feedback days of a subscriber are merged in one ordered pass, so ratings travel as whole rows and periods meet
    them by subscriber and day.
    """
    ends = followed_ends(abonnements, grace_days)
    rated = feedback.groupBy("client_id", F.col("date_soumission").cast("date").alias("date_fin")).agg(F.max_by(F.struct(
        rating_category("satisfaction_produit").alias("product"), rating_category("note_techniciens").alias("technician")), "id").alias("_rating"))
    days = ends.join(rated, ["client_id", "date_fin"], "full")
    up_to = Window.partitionBy("client_id").orderBy("date_fin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("client_id", "date_fin", "followed", F.last("_rating", ignorenulls=True).over(up_to).alias("_rating")).where("followed is not null")
    zones = abonnes.select(F.col("id").alias("client_id"), geographic_zone("latitude", "longitude").alias("zone"))
    known = known.join(zones, "client_id", "left")

    judged = abonnements.where((F.col("date_debut") <= F.col("date_fin")) & (F.col("date_fin") <= F.date_sub(F.lit(as_of), grace_days)))
    visits = installations.select(F.col("id").alias("installation_id"), F.when(
        F.col("date_realisation") > F.col("date_planifiee"), "late").when(F.col("date_realisation").isNotNull(), "on_time").alias("visit"))
    periods = join_spread(judged.select("id", "client_id", "date_fin", "forfait_id", "duree_renouvellement", "installation_id"), visits, "installation_id", "left")
    factors = {
        "plan": F.col("forfait_id").cast("string"), "duration": F.col("duree_renouvellement").cast("string"), "zone": F.col("zone"),
        "visit": F.col("visit"), "product": F.col("_rating.product"), "technician": F.col("_rating.technician")}
    named = periods.join(known, ["client_id", "date_fin"]).select("followed", *(F.coalesce(v, F.lit(UNKNOWN)).alias(k) for k, v in factors.items()))
    counted = named.groupBy(*factors).agg(F.count("*").alias("periods"), F.count_if(~F.col("followed")).alias("lapsed"))
    rows = F.array(*(F.struct(F.lit(k).alias("factor"), F.col(k).alias("value")) for k in factors))
    summed = counted.select(F.inline(rows), "periods", "lapsed").groupBy("factor", "value").agg(F.sum("periods").alias("periods"), F.sum("lapsed").alias("lapsed"))
    return summed.select("*", pct("lapsed", "periods").alias("lapse_rate_percent"))


def subscriber_survival(abonnements: DataFrame, abonnes: DataFrame, as_of: date, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Share of subscribers of each zone still served after so many months of 30 days (a Kaplan-Meier curve).

    A subscriber's service runs from the first period to the first end that no other period follows. One that has not been over for
    ``grace_days`` yet is running: it counts as at risk up to its present length. Comebacks are ignored.
    """
    valid = abonnements.where((F.col("date_debut") <= F.col("date_fin")) & (F.col("date_debut") <= F.lit(as_of)))
    ended = followed_ends(valid, grace_days).where(~F.col("followed")).groupBy("client_id").agg(F.min("date_fin").alias("_end"))
    began = valid.groupBy("client_id").agg(F.min("date_debut").alias("_start"))
    zones = abonnes.select(F.col("id").alias("client_id"), geographic_zone("latitude", "longitude").alias("geographic_zone"))
    length = F.floor(F.datediff(F.least("_end", F.lit(as_of)), "_start") / 30).cast("int")
    services = began.join(ended, "client_id").join(zones, "client_id", "left").select(
        F.coalesce("geographic_zone", F.lit(UNKNOWN)).alias("geographic_zone"), length.alias("month"),
        (F.col("_end") <= F.date_sub(F.lit(as_of), grace_days)).alias("_over"))
    counts = services.groupBy("geographic_zone", "month").agg(
        F.count_if("_over").alias("ended"), F.count_if(~F.col("_over")).alias("running"))
    months = counts.groupBy("geographic_zone").agg(F.max("month").alias("_last")).select(
        "geographic_zone", F.explode(F.sequence(F.lit(0), "_last")).alias("month"))
    zone = Window.partitionBy("geographic_zone").orderBy("month")
    rows = months.join(counts, ["geographic_zone", "month"], "left").na.fill(0, ["ended", "running"])
    at_risk = F.sum(F.col("ended") + F.col("running")).over(zone.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(zone.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("at_risk", at_risk).select("geographic_zone", "month", "at_risk", "ended", "running", (100 * kept).alias("survival_percent"))


# DuckDB statements computing the same over the source tables (as_of 2025-12-31).
MRR_MOVEMENTS_SQL = """
WITH m AS (SELECT strftime(d, '%Y-%m') AS month, CAST(d AS DATE) - 1 AS s,
                  least(CAST(last_day(d) AS DATE), DATE '2025-12-31') AS e
           FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(d)),
p AS (SELECT a.*, COALESCE(f.prix_mensuel, 0) AS price FROM abonnements a LEFT JOIN forfaits f ON f.id = a.forfait_id),
c AS (SELECT month, client_id, s,
             sum(CASE WHEN date_debut <= s AND s < date_fin THEN price ELSE 0 END) AS a,
             sum(CASE WHEN date_debut <= e AND e < date_fin THEN price ELSE 0 END) AS b,
             min(date_debut) AS began
      FROM m, p GROUP BY ALL)
SELECT month, CAST(sum(a) AS BIGINT) AS opening_mrr,
       CAST(COALESCE(sum(b) FILTER (WHERE a = 0 AND began > s), 0) AS BIGINT) AS new_mrr,
       CAST(COALESCE(sum(b) FILTER (WHERE a = 0 AND began <= s), 0) AS BIGINT) AS returning_mrr,
       CAST(COALESCE(sum(b - a) FILTER (WHERE b > a AND a > 0), 0) AS BIGINT) AS expansion_mrr,
       CAST(COALESCE(sum(a - b) FILTER (WHERE a > b AND b > 0), 0) AS BIGINT) AS contraction_mrr,
       CAST(COALESCE(sum(a) FILTER (WHERE b = 0), 0) AS BIGINT) AS churned_mrr,
       CAST(sum(b) AS BIGINT) AS closing_mrr
FROM c GROUP BY month
"""

_FOLLOWED_SQL = "EXISTS (SELECT 1 FROM {periods} n WHERE n.client_id = p.client_id AND n.date_fin > p.date_fin AND n.date_debut <= p.date_fin + 30)"
_RATING_SQL = "CASE WHEN {c} IS NULL THEN 'Unknown' WHEN {c} >= 4 THEN 'Positive' WHEN {c} >= 3 THEN 'Neutral' ELSE 'Negative' END"

CHURN_DRIVERS_SQL = f"""
WITH p AS (SELECT * FROM abonnements WHERE date_debut <= date_fin AND date_fin <= DATE '2025-12-31' - 30),
j AS (
  SELECT NOT {_FOLLOWED_SQL.format(periods='abonnements')} AS lapsed,
         COALESCE(CAST(p.forfait_id AS VARCHAR), 'Unknown') AS plan, COALESCE(CAST(p.duree_renouvellement AS VARCHAR), 'Unknown') AS duration,
         CASE WHEN c.id IS NULL THEN 'Unknown' ELSE {_ZONE_SQL} END AS zone,
         CASE WHEN i.date_realisation > i.date_planifiee THEN 'late' WHEN i.date_realisation IS NOT NULL THEN 'on_time' ELSE 'Unknown' END AS visit,
         (SELECT arg_max(struct_pack(a := {_RATING_SQL.format(c='f.satisfaction_produit')}, b := {_RATING_SQL.format(c='f.note_techniciens')}),
                         (f.date_soumission, f.id))
          FROM feedback f WHERE f.client_id = p.client_id AND f.date_soumission <= p.date_fin) AS r
  FROM p LEFT JOIN abonnes c ON c.id = p.client_id LEFT JOIN installations i ON i.id = p.installation_id),
v AS (SELECT lapsed, unnest([struct_pack(factor := 'plan', value := plan), struct_pack(factor := 'duration', value := duration),
        struct_pack(factor := 'zone', value := zone), struct_pack(factor := 'visit', value := visit),
        struct_pack(factor := 'product', value := COALESCE(r.a, 'Unknown')),
        struct_pack(factor := 'technician', value := COALESCE(r.b, 'Unknown'))]) AS x FROM j)
SELECT x.factor AS factor, x.value AS value, count(*) AS periods, count(*) FILTER (WHERE lapsed) AS lapsed,
       count(*) FILTER (WHERE lapsed) * 100.0 / count(*) AS lapse_rate_percent
FROM v GROUP BY 1, 2
"""

SUBSCRIBER_SURVIVAL_SQL = f"""
WITH p AS (SELECT * FROM abonnements WHERE date_debut <= date_fin AND date_debut <= DATE '2025-12-31'),
s AS (SELECT client_id, min(date_debut) AS began, min(date_fin) FILTER (WHERE NOT {_FOLLOWED_SQL.format(periods='p')}) AS ended
      FROM p GROUP BY client_id),
l AS (SELECT CASE WHEN c.id IS NULL THEN 'Unknown' ELSE {_ZONE_SQL} END AS zone, ended <= DATE '2025-12-31' - 30 AS over,
             CAST(floor((least(ended, DATE '2025-12-31') - began) / 30) AS INTEGER) AS n
      FROM s LEFT JOIN abonnes c ON c.id = s.client_id),
g AS (SELECT zone, unnest(generate_series(0, max(n))) AS month FROM l GROUP BY zone),
r AS (SELECT g.zone, CAST(g.month AS INTEGER) AS month, count(*) AS at_risk, count(*) FILTER (WHERE n = g.month AND over) AS ended,
             count(*) FILTER (WHERE n = g.month AND NOT over) AS running
      FROM g JOIN l ON l.zone = g.zone AND l.n >= g.month GROUP BY ALL)
SELECT zone AS geographic_zone, month, at_risk, ended, running,
       100 * product(1 - ended / at_risk) OVER (PARTITION BY zone ORDER BY month) AS survival_percent
FROM r
"""
