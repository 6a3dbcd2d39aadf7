"""Analyses over the source tables: renewal, delays, retention, spells, billing, backlog and scorecards.

Design rules used throughout:

- Aggregate per subscriber *before* joining to subscriber attributes, so a subscriber with a
  very large share of payments or periods (the corporate account) is reduced on every map task
  and every join sees one row per subscriber.
- Per-subscriber ordering goes through ``ordered_scan`` (split by day) or through aggregates
  over bounded summaries (one row per subscriber and day or month), never through a window
  over all of a subscriber's rows.
- Calendar grids (months, cohort offsets) are generated from a handful of rows and joined, not
  crossed with data tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibremart.functions.dates import business_days_between, month_key
from fibremart.functions.rules import geographic_zone, nps_category, pct, standardized_model
from fibremart.operators.joins import broadcast_if_small
from fibremart.operators.marts import distinct_rows, fact_churn_analysis, fact_customer_ltv
from fibremart.operators.sequence import first_per_key, ordered_scan


def _month_index(d) -> F.Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d) - 1


def _month_start(index: F.Column) -> F.Column:
    return F.make_date(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1))


# --------------------------------------------------------------------------------------------
# Ad-hoc reports
# --------------------------------------------------------------------------------------------


def monthly_renewal_rate(abonnements: DataFrame, as_of: date) -> DataFrame:
    """Per end month, the percentage of ended periods whose client has a period starting on that end date.

    The successor lookup is a left join to the distinct (client, start date) pairs of all
    periods, so overlapping periods cannot mislead it the way a ``lead`` over periods would.
    """
    ended = abonnements.where(F.col("date_fin") < F.lit(as_of)).select("client_id", "date_fin")
    starts = abonnements.select(F.col("client_id").alias("_c"), F.col("date_debut").alias("_d")).distinct()
    flagged = ended.join(starts, (F.col("client_id") == F.col("_c")) & (F.col("date_fin") == F.col("_d")), "left")
    return flagged.groupBy(F.trunc("date_fin", "month").alias("mois")).agg(
        (F.lit(100.0) * F.count_if(F.col("_c").isNotNull()) / F.count(F.lit(1))).alias("taux_renouvellement")
    )


def installation_business_delay(soumissions: DataFrame, installations: DataFrame) -> DataFrame:
    """Mean Monday-to-Friday days (both ends counted) from request to completed visit; one row."""
    pairs = installations.join(soumissions, installations["soumission_id"] == soumissions["id"])
    return pairs.agg(F.avg(business_days_between("date_soumission", "date_realisation")).alias("delai_moyen"))


def satisfaction_by_box_model(feedback: DataFrame, boxes: DataFrame) -> DataFrame:
    """Mean product and technician ratings per raw router model, pairing feedback and routers on the client."""
    fb = distinct_rows(feedback).select("client_id", "satisfaction_produit", "note_techniciens")
    # Reduce feedback per client first: one row per client meets the routers.
    per_client = fb.groupBy("client_id").agg(
        F.sum("satisfaction_produit").alias("_sp"), F.count("satisfaction_produit").alias("_np"),
        F.sum("note_techniciens").alias("_st"), F.count("note_techniciens").alias("_nt"),
    )
    pairs = boxes.select("client_id", "modele").join(per_client, "client_id")
    agg = pairs.groupBy("modele").agg(
        F.sum("_sp").alias("_sp"), F.sum("_np").alias("_np"), F.sum("_st").alias("_st"), F.sum("_nt").alias("_nt")
    )
    return agg.select(
        "modele",
        F.when(F.col("_np") > 0, F.col("_sp") / F.col("_np")).alias("satisfaction_moyenne"),
        F.when(F.col("_nt") > 0, F.col("_st") / F.col("_nt")).alias("note_tech_moyenne"),
    )


def load_summary(
    agents: DataFrame, techniciens: DataFrame, abonnes: DataFrame, installations: DataFrame,
    abonnements: DataFrame, paiements: DataFrame, feedback: DataFrame, boxes: DataFrame,
) -> DataFrame:
    """One row of stored-row counts per table, completed visits, periods by duration and the sign-up range."""
    cols = [
        ("agents", "long"), ("technicians", "long"), ("clients", "long"), ("completed_installations", "long"),
        ("one_month_periods", "long"), ("other_periods", "long"), ("payments", "long"), ("feedbacks", "long"),
        ("boxes", "long"), ("first_client_created_at", "timestamp_ntz"), ("last_client_created_at", "timestamp_ntz"),
    ]

    def part(df: DataFrame, **exprs) -> DataFrame:
        row = df.agg(*[e.alias(k) for k, e in exprs.items()])
        return row.select(*[
            (F.col(name) if name in exprs else F.lit(None)).cast(typ).alias(name) for name, typ in cols
        ])

    one = F.col("duree_renouvellement") == 1
    parts = [
        part(agents, agents=F.count(F.lit(1))),
        part(techniciens, technicians=F.count(F.lit(1))),
        part(abonnes, clients=F.count(F.lit(1)), first_client_created_at=F.min("created_at"),
             last_client_created_at=F.max("created_at")),
        part(installations, completed_installations=F.count("date_realisation")),
        part(abonnements, one_month_periods=F.count_if(F.coalesce(one, F.lit(False))),
             other_periods=F.count_if(~F.coalesce(one, F.lit(False)))),
        part(paiements, payments=F.count(F.lit(1))),
        part(feedback, feedbacks=F.count(F.lit(1))),
        part(boxes, boxes=F.count(F.lit(1))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(name).alias(name) for name, _ in cols])


def monthly_new_clients(abonnes: DataFrame) -> DataFrame:
    """Subscribers created per calendar month ('yyyy-MM'), with no calendar limit."""
    return abonnes.groupBy(month_key("created_at").alias("month")).agg(F.count(F.lit(1)).alias("new_clients"))


def active_subscriptions(abonnements: DataFrame, as_of: date) -> DataFrame:
    """Periods running on ``as_of``: started on or before it and ending on or after it."""
    return abonnements.where((F.col("date_debut") <= F.lit(as_of)) & (F.col("date_fin") >= F.lit(as_of)))


# --------------------------------------------------------------------------------------------
# Retention, spells and status history
# --------------------------------------------------------------------------------------------


def cohort_retention(abonnements: DataFrame, as_of: date) -> DataFrame:
    """Share of each first-period cohort covered by a period k months after the cohort month starts.

    Each period is expanded only over the offsets it covers (bounded by its own length), and
    (cohort, client, offset) triples are de-duplicated before counting.
    """
    periods = abonnements.where(F.col("date_debut").isNotNull()).select(
        "client_id", "date_debut", "date_fin", _month_index("date_debut").alias("_mi")
    )
    # The cohort reaches each period through one row per (client, start month), so a client with
    # very many periods is spread over its months instead of forming one join key.
    start_months = periods.select("client_id", "_mi").distinct()
    with_cohort = start_months.select(
        "client_id", "_mi", F.min("_mi").over(Window.partitionBy("client_id")).alias("_ci")
    )
    cohorts = with_cohort.select("client_id", "_ci").distinct()
    last_offset_of = _month_index(F.lit(as_of)) - F.col("_ci")
    covering = periods.where(F.col("date_fin") > F.col("date_debut")).join(
        with_cohort, ["client_id", "_mi"]
    )
    k_lo = _month_index("date_debut") + F.when(F.dayofmonth("date_debut") > 1, 1).otherwise(0) - F.col("_ci")
    k_hi = F.least(
        _month_index("date_fin") - F.when(F.dayofmonth("date_fin") == 1, 1).otherwise(0) - F.col("_ci"),
        last_offset_of,
    )
    offsets = covering.where(k_lo <= k_hi).select(
        "_ci", "client_id", F.explode(F.sequence(k_lo, k_hi)).alias("month_offset")
    )
    retained = offsets.distinct().groupBy("_ci", "month_offset").agg(F.count(F.lit(1)).alias("retained_clients"))
    sizes = cohorts.groupBy("_ci").agg(F.count(F.lit(1)).alias("cohort_clients"))
    grid = sizes.where(last_offset_of >= 0).select(
        "_ci", "cohort_clients", F.explode(F.sequence(F.lit(0), last_offset_of)).alias("month_offset")
    )
    out = grid.join(retained, ["_ci", "month_offset"], "left")
    retained_col = F.coalesce("retained_clients", F.lit(0)).cast("long")
    return out.select(
        F.date_format(_month_start(F.col("_ci")), "yyyy-MM").alias("cohort"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_clients").cast("long").alias("cohort_clients"),
        retained_col.alias("retained_clients"),
        pct(retained_col, "cohort_clients").alias("retention_percent"),
    )


def subscription_tenure_spells(abonnements: DataFrame) -> DataFrame:
    """Merge each subscriber's periods into continuous spells (touching or overlapping periods join).

    Periods are first reduced to one row per (subscriber, start day); the spell scan then runs
    over those rows only, so its size per subscriber is bounded by the number of start days.
    """
    valid = abonnements.where(F.col("date_fin") >= F.col("date_debut"))
    per_day = valid.groupBy("client_id", "date_debut").agg(
        F.max("date_fin").alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    by_start = Window.partitionBy("client_id").orderBy("date_debut")
    prior_end = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = per_day.select(
        "*", F.when(prior_end.isNull() | (F.col("date_debut") > prior_end), 1).otherwise(0).alias("_new")
    )
    numbered = opened.select(
        "*", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("spell_no")
    )
    spells = numbered.groupBy("client_id", "spell_no").agg(
        F.min("date_debut").alias("spell_start"), F.max("_end").alias("spell_end"), F.sum("_n").alias("periods")
    )
    by_spell = Window.partitionBy("client_id").orderBy("spell_no")
    return spells.select(
        "client_id", F.col("spell_no").cast("int").alias("spell_no"), "spell_start", "spell_end",
        F.col("periods").cast("long").alias("periods"),
        F.datediff("spell_start", F.lag("spell_end").over(by_spell)).alias("gap_days_before"),
    )


def customer_status_history(abonnements: DataFrame, as_of: date, first_month: date = date(2023, 1, 1)) -> DataFrame:
    """Month-end counts of subscribers by lifecycle status (Active, At Risk, Churned).

    At month end T a subscriber with a period started by T is Active if its latest end among
    those periods is >= T, At Risk if >= T minus three months, else Churned. The latest end only
    changes in months where a period starts, so it is computed per (subscriber, start month)
    and held over the following months. Months within four of that end are labelled one by
    one; the Churned months after it are counted as intervals (+1/-1 events and a running sum
    over the month grid), so the work per subscriber does not grow with the calendar.
    """
    spark = abonnements.sparkSession
    first_idx = first_month.year * 12 + first_month.month - 1
    last_idx = as_of.year * 12 + as_of.month - 1
    per_month = abonnements.where(F.col("date_debut").isNotNull()).groupBy(
        "client_id", _month_index("date_debut").alias("_ms")
    ).agg(F.max("date_fin").alias("_e"))
    by_month = Window.partitionBy("client_id").orderBy("_ms")
    seg = per_month.select(
        "client_id",
        F.greatest(F.col("_ms"), F.lit(first_idx)).alias("_from"),
        F.least(F.coalesce(F.lead("_ms").over(by_month) - 1, F.lit(last_idx)), F.lit(last_idx)).alias("_to"),
        F.max("_e").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_latest"),
    ).where(F.col("_from") <= F.col("_to"))
    explicit_to = F.least(F.col("_to"), F.coalesce(_month_index("_latest") + 4, F.col("_from") - 1))
    seg = seg.select("*", explicit_to.alias("_xto"))

    labelled = seg.where(F.col("_from") <= F.col("_xto")).select(
        "_latest", F.explode(F.sequence("_from", "_xto")).alias("_m")
    )
    t = F.last_day(_month_start(F.col("_m")))
    status = (
        F.when(F.col("_latest") >= t, "Active")
        .when(F.col("_latest") >= F.add_months(t, -3), "At Risk")
        .otherwise("Churned")
    )
    explicit = labelled.groupBy("_m", status.alias("customer_status")).agg(F.count(F.lit(1)).alias("clients"))

    tails = seg.where(F.col("_xto") < F.col("_to"))
    events = tails.select(F.greatest(F.col("_xto") + 1, F.col("_from")), F.lit(1)).toDF("_m", "_d").unionByName(
        tails.select(F.col("_to") + 1, F.lit(-1)).toDF("_m", "_d")
    ).groupBy("_m").agg(F.sum("_d").alias("_d"))
    grid = spark.range(first_idx, last_idx + 1).select(F.col("id").cast("int").alias("_m"))
    running = grid.join(events, "_m", "left").select(
        "_m",
        F.sum(F.coalesce("_d", F.lit(0))).over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0))
        .alias("clients"),
    ).select("_m", F.lit("Churned").alias("customer_status"), "clients")

    total = explicit.unionByName(running).groupBy("_m", "customer_status").agg(F.sum("clients").alias("clients"))
    return total.where(F.col("clients") > 0).select(
        F.last_day(_month_start(F.col("_m"))).alias("snapshot_date"),
        "customer_status",
        F.col("clients").cast("long").alias("clients"),
    )


def plan_change_flows(abonnements: DataFrame, forfaits: DataFrame) -> DataFrame:
    """Plan transitions between each subscriber's consecutive periods, per month of the later period."""
    scanned = ordered_scan(
        abonnements.select("client_id", "date_debut", "id", "forfait_id"),
        "client_id", "date_debut", "id", lag_cols=["forfait_id"],
    )
    moves = scanned.where(F.col("seq") > 1).groupBy(
        month_key("date_debut").alias("month"),
        F.col("prev_forfait_id").alias("from_plan"),
        F.col("forfait_id").alias("to_plan"),
    ).agg(F.count(F.lit(1)).alias("transitions"))
    prices = broadcast_if_small(forfaits.select("id", "prix_mensuel"))
    frm = prices.select(F.col("id").alias("_fid"), F.col("prix_mensuel").alias("_fp"))
    to = prices.select(F.col("id").alias("_tid"), F.col("prix_mensuel").alias("_tp"))
    joined = moves.join(frm, F.col("from_plan") == F.col("_fid"), "left").join(to, F.col("to_plan") == F.col("_tid"), "left")
    kind = (
        F.when(F.col("_fid").isNull() | F.col("_tid").isNull(), "unknown")
        .when(F.col("_tp") > F.col("_fp"), "upgrade")
        .when(F.col("_tp") < F.col("_fp"), "downgrade")
        .otherwise("same")
    )
    return joined.select("month", "from_plan", "to_plan", "transitions", kind.alias("kind"))


# --------------------------------------------------------------------------------------------
# Billing and operations
# --------------------------------------------------------------------------------------------


def _payments_per_period(paiements: DataFrame) -> DataFrame:
    p = distinct_rows(paiements).where(F.col("abonnement_id").isNotNull())
    amount = F.col("montant")
    return p.groupBy("abonnement_id").agg(
        F.sum(F.when(amount > 0, amount).otherwise(F.lit(0))).alias("_collected"),
        F.sum(F.when(amount < 0, -amount).otherwise(F.lit(0))).alias("_refunded"),
        F.count(F.lit(1)).alias("_payments"),
        F.count_if(amount > 0).alias("_successes"),
        F.count_if(F.coalesce(amount <= 0, F.lit(True))).alias("_attempts"),
    )


def billing_reconciliation(abonnements: DataFrame, forfaits: DataFrame, paiements: DataFrame) -> DataFrame:
    """Per period: expected bill (25000 for a subscriber's first period, else price x months) against
    amounts collected and refunded on it, with a status."""
    firsts = first_per_key(abonnements, "client_id", ["date_debut", "id"], ["id"]).select(
        F.col("id").alias("_first_id")
    ).distinct()
    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan_id"), "prix_mensuel"))
    per_period = _payments_per_period(paiements)
    rows = (
        abonnements.join(firsts, F.col("id") == F.col("_first_id"), "left")
        .join(prices, F.col("forfait_id") == F.col("_plan_id"), "left")
        .join(per_period, F.col("id") == F.col("abonnement_id"), "left")
    )
    expected = F.when(F.col("_first_id").isNotNull(), F.lit(25000)).otherwise(
        F.col("prix_mensuel") * F.col("duree_renouvellement")
    )
    collected = F.coalesce("_collected", F.lit(0)).cast("long")
    out = rows.select(
        F.col("id").alias("subscription_id"), "client_id", expected.cast("int").alias("expected_amount"),
        collected.alias("collected_amount"),
        F.coalesce("_refunded", F.lit(0)).cast("long").alias("refunded_amount"),
        F.coalesce("_payments", F.lit(0)).cast("long").alias("payments"),
    )
    e, c = F.col("expected_amount"), F.col("collected_amount")
    status = (
        F.when(e.isNull(), "unknown_plan").when(c == 0, "unpaid").when(c < e, "partial")
        .when(c == e, "paid").otherwise("overpaid")
    )
    return out.withColumn("status", status)


def unpaid_periods(abonnements: DataFrame, paiements: DataFrame, as_of: date) -> DataFrame:
    """Started periods with no successful payment linked, with days since start and failed attempts."""
    per_period = _payments_per_period(paiements)
    started = abonnements.where(F.col("date_debut") <= F.lit(as_of))
    rows = started.join(per_period, F.col("id") == F.col("abonnement_id"), "left").where(
        F.coalesce(F.col("_successes"), F.lit(0)) == 0
    )
    return rows.select(
        F.col("id").alias("subscription_id"), "client_id", "date_debut", "date_fin",
        F.datediff(F.lit(as_of), F.col("date_debut")).alias("days_since_start"),
        F.coalesce("_attempts", F.lit(0)).cast("long").alias("attempts"),
    )


def installation_backlog(soumissions: DataFrame, installations: DataFrame, as_of: date) -> DataFrame:
    """Open requests (filed by ``as_of``, no visit completed by then) with their wait in business days."""
    visits = installations.groupBy("soumission_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        F.max("date_planifiee").alias("last_planned_date"),
        F.count_if(F.col("date_realisation") <= F.lit(as_of)).alias("_done"),
    )
    rows = soumissions.where(F.col("date_soumission") <= F.lit(as_of)).join(
        visits, F.col("id") == F.col("soumission_id"), "left"
    ).where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
    return rows.select(
        F.col("id").alias("soumission_id"), "client_id", "date_soumission",
        F.coalesce("_visits", F.lit(0)).cast("long").alias("visits"),
        "last_planned_date",
        business_days_between(F.col("date_soumission"), F.lit(as_of)).alias("business_days_waiting"),
    )


def failed_payment_recovery(paiements: DataFrame, window_days: int = 7) -> DataFrame:
    """Per month, failed payments (amount 0, linked to a period) and how many a successful retry for the
    same client and period recovered within ``window_days`` days."""
    p = distinct_rows(paiements)
    cols = p.columns
    failed = p.where((F.col("montant") == 0) & F.col("abonnement_id").isNotNull()).select(
        F.struct(*cols).alias("_row"), "client_id", "abonnement_id", "date_paiement"
    )
    ok = p.where(F.col("montant") > 0).select(
        F.col("client_id").alias("_c"), F.col("abonnement_id").alias("_a"), F.col("date_paiement").alias("_d")
    ).distinct()
    cond = (
        (F.col("client_id") == F.col("_c")) & (F.col("abonnement_id") == F.col("_a"))
        & (F.col("_d") >= F.col("date_paiement")) & (F.col("_d") <= F.date_add("date_paiement", window_days))
    )
    per_failure = failed.join(ok, cond, "left").groupBy("_row", "date_paiement").agg(
        F.min(F.datediff("_d", "date_paiement")).alias("_days")
    )
    agg = per_failure.groupBy(month_key("date_paiement").alias("month")).agg(
        F.count(F.lit(1)).alias("failed_payments"),
        F.count("_days").alias("recovered_payments"),
        F.avg("_days").alias("avg_days_to_recover"),
    )
    return agg.select(
        "month", "failed_payments", "recovered_payments",
        pct("recovered_payments", "failed_payments").alias("recovery_rate_percent"),
        "avg_days_to_recover",
    )


def deduplicate_payments(paiements: DataFrame, order_col: str = "stored_order") -> DataFrame:
    """One row per payment id: the last stored version, its number of versions and whether they conflict.

    ``order_col`` gives the stored order (see ``sources.tables.read_in_stored_order``). Versions
    conflict when they are not all identical, NULLs comparing equal.
    """
    cols = ["id", "client_id", "abonnement_id", "montant", "type_paiement", "date_paiement"]
    row = F.struct(*[F.col(c) for c in cols])
    agg = paiements.groupBy("id").agg(
        F.max_by(row, F.col(order_col)).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return agg.select(
        *[F.col(f"_last.{c}").alias(c) for c in cols],
        "versions",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"),
    )


# --------------------------------------------------------------------------------------------
# Scorecards
# --------------------------------------------------------------------------------------------


def monthly_kpi_scorecard(
    abonnes: DataFrame, paiements: DataFrame, abonnements: DataFrame, forfaits: DataFrame,
    installations: DataFrame, feedback: DataFrame, as_of: date, first_month: date = date(2020, 1, 1),
) -> DataFrame:
    """One row per month from ``first_month`` to ``as_of``'s month with the headline KPIs; 0 for empty months."""
    months = calendar_months(abonnes.sparkSession, first_month, as_of)
    signups = abonnes.groupBy(month_key("created_at").alias("month")).agg(F.count(F.lit(1)).alias("new_clients"))
    collected = distinct_rows(paiements).where(F.col("montant") > 0).groupBy(
        month_key("date_paiement").alias("month")
    ).agg(F.sum("montant").alias("collected_revenue"))
    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan_id"), "prix_mensuel"))
    expected = abonnements.join(prices, F.col("forfait_id") == F.col("_plan_id"), "left").groupBy(
        month_key("date_debut").alias("month")
    ).agg(F.sum(F.col("prix_mensuel").cast("long") * F.col("duree_renouvellement")).alias("expected_revenue"))
    completed = installations.where(F.col("date_realisation").isNotNull()).groupBy(
        month_key("date_realisation").alias("month")
    ).agg(F.count(F.lit(1)).alias("completed_installations"))
    score = F.col("satisfaction_produit")
    nps = distinct_rows(feedback).groupBy(month_key("date_soumission").alias("month")).agg(
        ((F.count_if(score >= 4) - F.count_if(score <= 2)).cast("double") / F.count(F.lit(1)) * 100.0).alias("nps_score")
    )
    churned = abonnements.where(F.col("date_fin") < F.lit(as_of)).groupBy(
        month_key("date_fin").alias("month")
    ).agg(F.count(F.lit(1)).alias("churned_periods"))
    out = months
    for part in (signups, collected, expected, completed, nps, churned):
        out = out.join(part, "month", "left")
    zero = F.lit(0)
    return out.select(
        "month",
        F.coalesce("new_clients", zero).cast("long").alias("new_clients"),
        F.coalesce("collected_revenue", zero).cast("long").alias("collected_revenue"),
        F.coalesce("expected_revenue", zero).cast("long").alias("expected_revenue"),
        F.coalesce("completed_installations", zero).cast("long").alias("completed_installations"),
        "nps_score",
        F.coalesce("churned_periods", zero).cast("long").alias("churned_periods"),
    )


def _client_zones(abonnes: DataFrame) -> DataFrame:
    return abonnes.select(F.col("id").alias("client_id"), geographic_zone("latitude", "longitude").alias("geographic_zone"))


def zone_performance(
    abonnes: DataFrame, paiements: DataFrame, soumissions: DataFrame, installations: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Compare zones on subscribers, paying subscribers, revenue, visit completion and satisfaction.

    Each measure is reduced per subscriber before it meets the subscriber's zone.
    """
    zones = _client_zones(abonnes)
    pay = distinct_rows(paiements).where(F.col("montant") > 0).groupBy("client_id").agg(
        F.sum("montant").alias("_rev")
    )
    visit_rows = installations.join(
        soumissions.select(F.col("id").alias("_sid"), F.col("client_id")), F.col("soumission_id") == F.col("_sid")
    )
    visits = visit_rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.count("date_realisation").alias("_done")
    )
    score = F.col("satisfaction_produit")
    fb = distinct_rows(feedback).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_fb"), F.sum(score).alias("_ssum"), F.count(score).alias("_sn"),
        F.count_if(score >= 4).alias("_pos"), F.count_if(score <= 2).alias("_neg"),
    )
    rows = zones.join(pay, "client_id", "left").join(visits, "client_id", "left").join(fb, "client_id", "left")
    agg = rows.groupBy("geographic_zone").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("_rev").alias("paying_clients"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("collected_revenue"),
        F.coalesce(F.sum("_visits"), F.lit(0)).cast("long").alias("visits"),
        F.coalesce(F.sum("_done"), F.lit(0)).alias("_done"),
        F.coalesce(F.sum("_fb"), F.lit(0)).cast("long").alias("feedbacks"),
        F.sum("_ssum").alias("_ssum"), F.sum("_sn").alias("_sn"),
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"),
    )
    return agg.select(
        "geographic_zone", "clients", "paying_clients", "collected_revenue", "visits",
        pct("_done", "visits").alias("completion_rate_percent"),
        "feedbacks",
        F.when(F.col("_sn") > 0, F.col("_ssum") / F.col("_sn")).alias("avg_product_satisfaction"),
        F.when(F.col("feedbacks") > 0, (F.col("_pos") - F.col("_neg")).cast("double") / F.col("feedbacks") * 100.0)
        .alias("nps_score"),
    )


def agent_scorecard(
    agents: DataFrame, abonnes: DataFrame, abonnements: DataFrame, paiements: DataFrame, as_of: date
) -> DataFrame:
    """Per sales agent (by id, so namesakes stay apart): subscribers signed, converted, active and revenue."""
    periods = abonnements.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_periods"), F.count_if(F.col("date_fin") >= F.lit(as_of)).alias("_active")
    )
    revenue = distinct_rows(paiements).where(F.col("montant") > 0).groupBy("client_id").agg(
        F.sum("montant").alias("_rev")
    )
    clients = abonnes.select(F.col("id").alias("client_id"), "agent_id").join(periods, "client_id", "left").join(
        revenue, "client_id", "left"
    )
    per_agent = clients.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("_signed"),
        F.count("_periods").alias("_converted"),
        F.count_if(F.col("_active") > 0).alias("_active_clients"),
        F.sum("_rev").alias("_revenue"),
    )
    joined = agents.select(F.col("id").alias("agent_id"), F.col("nom").alias("agent_name")).join(
        per_agent, "agent_id", "left"
    )
    signed = F.coalesce("_signed", F.lit(0)).cast("long")
    converted = F.coalesce("_converted", F.lit(0)).cast("long")
    return joined.select(
        "agent_id", "agent_name",
        signed.alias("clients_signed"),
        converted.alias("converted_clients"),
        F.coalesce("_active_clients", F.lit(0)).cast("long").alias("active_clients"),
        F.coalesce("_revenue", F.lit(0)).cast("long").alias("collected_revenue"),
        pct(converted, signed).alias("conversion_rate_percent"),
    )


def box_model_experience(boxes: DataFrame, feedback: DataFrame, abonnements: DataFrame, as_of: date) -> DataFrame:
    """Per standard router model: routers, subscribers, their mean ratings and the churn of their periods."""
    models = boxes.select("client_id", standardized_model("modele").alias("standardized_model"))
    routers = models.groupBy("standardized_model").agg(
        F.count(F.lit(1)).alias("routers"), F.countDistinct("client_id").alias("clients")
    )
    pairs = models.where(F.col("client_id").isNotNull()).distinct()
    p, t = F.col("satisfaction_produit"), F.col("note_techniciens")
    fb = distinct_rows(feedback).groupBy("client_id").agg(
        F.sum(p).alias("_ps"), F.count(p).alias("_pn"), F.sum(t).alias("_ts"), F.count(t).alias("_tn")
    )
    per = abonnements.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_periods"), F.count_if(F.col("date_fin") < F.lit(as_of)).alias("_churned")
    )
    by_model = pairs.join(fb, "client_id", "left").join(per, "client_id", "left").groupBy("standardized_model").agg(
        F.sum("_ps").alias("_ps"), F.sum("_pn").alias("_pn"), F.sum("_ts").alias("_ts"), F.sum("_tn").alias("_tn"),
        F.coalesce(F.sum("_periods"), F.lit(0)).cast("long").alias("periods"),
        F.coalesce(F.sum("_churned"), F.lit(0)).cast("long").alias("churned_periods"),
    )
    out = routers.join(by_model, routers["standardized_model"].eqNullSafe(by_model["standardized_model"]), "left")
    return out.select(
        routers["standardized_model"],
        "routers", "clients",
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_product_satisfaction"),
        F.when(F.col("_tn") > 0, F.col("_ts") / F.col("_tn")).alias("avg_technician_rating"),
        F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
        F.coalesce("churned_periods", F.lit(0)).cast("long").alias("churned_periods"),
        pct(F.coalesce("churned_periods", F.lit(0)), F.coalesce("periods", F.lit(0))).alias("churn_rate_percent"),
    )


def client_360(
    abonnes: DataFrame, paiements: DataFrame, abonnements: DataFrame, forfaits: DataFrame, boxes: DataFrame,
    feedback: DataFrame, as_of: date,
) -> DataFrame:
    """One wide row per subscriber: zone, lifetime value, churn, current router and latest feedback."""
    ltv = fact_customer_ltv(paiements, as_of).select(
        "client_id", F.col("total_revenue").alias("ltv_total_revenue"), F.col("customer_status").alias("ltv_status"),
        F.col("customer_value_segment").alias("value_segment"),
    )
    churn = fact_churn_analysis(abonnements, forfaits, as_of).select(
        "client_id", F.col("total_subscriptions").alias("_periods"), "churn_rate_percent", "churn_risk_category"
    )
    router = boxes.groupBy("client_id").agg(
        F.max(F.struct("date_fabrication", "numero_serie", "modele")).alias("_box")
    ).select("client_id", standardized_model(F.col("_box.modele")).alias("router_model"))
    last_fb = feedback.groupBy("client_id").agg(
        F.max(F.struct("date_soumission", "id", "satisfaction_produit")).alias("_fb")
    ).select(
        "client_id", F.col("_fb.date_soumission").alias("last_feedback_date"),
        nps_category(F.col("_fb.satisfaction_produit")).alias("last_nps_category"),
    )
    base = _client_zones(abonnes)
    out = base.join(ltv, "client_id", "left").join(churn, "client_id", "left").join(router, "client_id", "left").join(
        last_fb, "client_id", "left"
    )
    return out.select(
        "client_id", "geographic_zone", "ltv_total_revenue", "ltv_status", "value_segment",
        F.coalesce("_periods", F.lit(0)).cast("long").alias("periods"),
        "churn_rate_percent", "churn_risk_category", "router_model", "last_feedback_date", "last_nps_category",
    )


def technician_weekly_workload(installations: DataFrame, crews: DataFrame) -> DataFrame:
    """Per installer and week (Monday of the planned date's week): visits assigned, completed,
    completed on time, and the share completed on time. Assignments are distinct (visit,
    installer) pairs whose visit exists."""
    pairs = crews.where(F.col("installation_id").isNotNull() & F.col("technicien_id").isNotNull()).dropDuplicates(
        ["installation_id", "technicien_id"]
    )
    visits = installations.select(F.col("id").alias("installation_id"), "date_planifiee", "date_realisation")
    rows = pairs.join(visits, "installation_id").where(F.col("date_planifiee").isNotNull())
    done = F.col("date_realisation").isNotNull()
    agg = rows.groupBy("technicien_id", F.date_trunc("week", "date_planifiee").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("date_realisation") <= F.col("date_planifiee")).alias("on_time"),
    )
    return agg.select("technicien_id", "week_start", "visits", "completed", "on_time",
                      pct("on_time", "completed").alias("on_time_rate_percent"))


def late_payment_report(paiements: DataFrame, abonnements: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per start month of the billed period: successful renewal payments, how many were paid after
    the period started, how many more than ``late_after_days`` days after, and the mean delay of
    the late ones. Over distinct payment rows linked to a known period."""
    periods = abonnements.groupBy(F.col("id").alias("_pid")).agg(F.min("date_debut").alias("_start"))
    paid = distinct_rows(paiements).where((F.col("montant") > 0) & (F.col("type_paiement") == "renouvellement"))
    rows = paid.join(periods, F.col("abonnement_id") == F.col("_pid")).where(F.col("_start").isNotNull())
    delay = F.datediff("date_paiement", "_start")
    agg = rows.groupBy(month_key("_start").alias("period_month")).agg(
        F.count(F.lit(1)).alias("renewal_payments"),
        F.count_if(delay > 0).alias("paid_late"),
        F.count_if(delay > late_after_days).alias("paid_very_late"),
        F.avg(F.when(delay > 0, delay)).alias("avg_days_late"),
    )
    return agg.select("period_month", "renewal_payments", "paid_late", "paid_very_late",
                      pct("paid_late", "renewal_payments").alias("late_rate_percent"), "avg_days_late")


def visit_retry_report(soumissions: DataFrame, installations: DataFrame) -> DataFrame:
    """Per request month ('yyyy-MM' of the request date): requests with at least one visit, those
    whose first visit (earliest planned date, then id) was not completed, those that got a second
    visit after such a failure, and requests completed by any visit, with their rates."""
    visits = installations.where(F.col("soumission_id").isNotNull())
    first = first_per_key(visits, "soumission_id", ["date_planifiee", "id"], ["date_realisation"]).withColumnRenamed(
        "date_realisation", "_first_done"
    )
    per_request = visits.groupBy("soumission_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.count("date_realisation").alias("_done")
    ).join(first, "soumission_id")
    rows = soumissions.select(F.col("id").alias("soumission_id"), month_key("date_soumission").alias("request_month")).join(
        per_request, "soumission_id"
    )
    failed_first = F.col("_first_done").isNull()
    agg = rows.groupBy("request_month").agg(
        F.count(F.lit(1)).alias("requests_visited"),
        F.count_if(failed_first).alias("first_visit_failed"),
        F.count_if(failed_first & (F.col("_visits") > 1)).alias("revisited_after_failure"),
        F.count_if(F.col("_done") > 0).alias("completed_requests"),
    )
    return agg.select(
        "request_month", "requests_visited", "first_visit_failed", "revisited_after_failure", "completed_requests",
        pct("first_visit_failed", "requests_visited").alias("first_visit_failure_rate_percent"),
        pct("revisited_after_failure", "first_visit_failed").alias("revisit_rate_percent"),
    )


def calendar_months(spark: SparkSession, first: date, last: date) -> DataFrame:
    """'yyyy-MM' keys of every month from ``first`` to ``last`` (a tiny generated grid)."""
    lo = first.year * 12 + first.month - 1
    hi = last.year * 12 + last.month - 1
    return spark.range(lo, hi + 1).select(F.date_format(_month_start(F.col("id")), "yyyy-MM").alias("month"))



# DuckDB statements computing the same analyses over the source tables (as_of 2025-12-31).
def _bd_sql(d: str) -> str:
    return f"(5 * floor(({d} - DATE '1970-01-05') / 7) + least(isodow({d}), 5))"


def _business_days_between_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE "
            f"CAST({_bd_sql(f'greatest({a}, {b})')} - {_bd_sql(f'(least({a}, {b}) - 1)')} AS INTEGER) END")


_ZONE_SQL = """CASE WHEN latitude BETWEEN 6.3 AND 6.5 AND longitude BETWEEN 2.2 AND 2.5 THEN 'Cotonou'
         WHEN latitude BETWEEN 6.6 AND 6.8 AND longitude BETWEEN 2.0 AND 2.3 THEN 'Porto-Novo'
         WHEN latitude BETWEEN 6.4 AND 6.6 AND longitude BETWEEN 2.1 AND 2.3 THEN 'Ouidah'
         ELSE 'Autre' END"""
_STD_MODEL_SQL = """CASE WHEN modele LIKE '%HG8245H%' THEN 'Huawei HG8245H' WHEN modele LIKE '%F609%' THEN 'ZTE F609'
         WHEN modele LIKE '%G-240W-A%' THEN 'Nokia G-240W-A' ELSE modele END"""

MONTHLY_RENEWAL_RATE_SQL = """
WITH e AS (SELECT client_id, date_fin FROM abonnements WHERE date_fin < DATE '2025-12-31'),
s AS (SELECT DISTINCT client_id, date_debut FROM abonnements)
SELECT CAST(date_trunc('month', e.date_fin) AS DATE) AS mois,
       CAST(100.0 AS DOUBLE) * count(s.client_id) / count(*) AS taux_renouvellement
FROM e LEFT JOIN s ON e.client_id = s.client_id AND e.date_fin = s.date_debut
GROUP BY 1
"""

INSTALLATION_BUSINESS_DELAY_SQL = f"""
SELECT avg({_business_days_between_sql('s.date_soumission', 'i.date_realisation')}) AS delai_moyen
FROM installations i JOIN soumissions s ON i.soumission_id = s.id
"""

SATISFACTION_BY_BOX_MODEL_SQL = """
SELECT b.modele, avg(f.satisfaction_produit) AS satisfaction_moyenne, avg(f.note_techniciens) AS note_tech_moyenne
FROM (SELECT DISTINCT * FROM feedback) f JOIN boxes b ON f.client_id = b.client_id
GROUP BY b.modele
"""

LOAD_SUMMARY_SQL = """
SELECT CAST((SELECT count(*) FROM agents) AS BIGINT) AS agents,
       CAST((SELECT count(*) FROM techniciens) AS BIGINT) AS technicians,
       CAST((SELECT count(*) FROM abonnes) AS BIGINT) AS clients,
       CAST((SELECT count(date_realisation) FROM installations) AS BIGINT) AS completed_installations,
       CAST((SELECT count(*) FILTER (WHERE duree_renouvellement = 1) FROM abonnements) AS BIGINT) AS one_month_periods,
       CAST((SELECT count(*) FILTER (WHERE NOT COALESCE(duree_renouvellement = 1, false)) FROM abonnements) AS BIGINT) AS other_periods,
       CAST((SELECT count(*) FROM paiements) AS BIGINT) AS payments,
       CAST((SELECT count(*) FROM feedback) AS BIGINT) AS feedbacks,
       CAST((SELECT count(*) FROM boxes) AS BIGINT) AS boxes,
       (SELECT min(created_at) FROM abonnes) AS first_client_created_at,
       (SELECT max(created_at) FROM abonnes) AS last_client_created_at
"""

MONTHLY_NEW_CLIENTS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_clients FROM abonnes GROUP BY 1
"""

ACTIVE_SUBSCRIPTIONS_SQL = """
SELECT * FROM abonnements WHERE date_debut <= DATE '2025-12-31' AND date_fin >= DATE '2025-12-31'
"""

COHORT_RETENTION_SQL = """
WITH c AS (SELECT client_id, CAST(date_trunc('month', min(date_debut)) AS DATE) AS cs FROM abonnements GROUP BY client_id),
sizes AS (SELECT cs, count(*) AS n FROM c GROUP BY cs),
grid AS (SELECT cs, n, k FROM sizes, range(0, 400) t(k) WHERE cs + to_months(CAST(k AS INTEGER)) <= DATE '2025-12-31'),
ret AS (
  SELECT g.cs, g.k, count(DISTINCT c.client_id) AS r
  FROM grid g JOIN c ON c.cs = g.cs JOIN abonnements a ON a.client_id = c.client_id
  WHERE a.date_debut <= g.cs + to_months(CAST(g.k AS INTEGER)) AND g.cs + to_months(CAST(g.k AS INTEGER)) < a.date_fin
  GROUP BY 1, 2
)
SELECT strftime(g.cs, '%Y-%m') AS cohort, CAST(g.k AS INTEGER) AS month_offset, CAST(g.n AS BIGINT) AS cohort_clients,
       CAST(COALESCE(r.r, 0) AS BIGINT) AS retained_clients,
       CASE WHEN g.n > 0 THEN (CAST(COALESCE(r.r, 0) AS DOUBLE) / g.n) * 100 ELSE 0.0 END AS retention_percent
FROM grid g LEFT JOIN ret r ON r.cs = g.cs AND r.k = g.k
"""

SUBSCRIPTION_TENURE_SPELLS_SQL = """
WITH v AS (SELECT * FROM abonnements WHERE date_fin >= date_debut),
o AS (
  SELECT client_id, date_debut, date_fin,
         max(date_fin) OVER (PARTITION BY client_id ORDER BY date_debut, date_fin
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM v
),
f AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR date_debut > pe THEN 1 ELSE 0 END)
              OVER (PARTITION BY client_id ORDER BY date_debut, date_fin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_no
  FROM o
),
s AS (SELECT client_id, spell_no, min(date_debut) AS spell_start, max(date_fin) AS spell_end, count(*) AS periods FROM f GROUP BY 1, 2)
SELECT client_id, CAST(spell_no AS INTEGER) AS spell_no, spell_start, spell_end, CAST(periods AS BIGINT) AS periods,
       CAST(spell_start - lag(spell_end) OVER (PARTITION BY client_id ORDER BY spell_no) AS INTEGER) AS gap_days_before
FROM s
"""

CUSTOMER_STATUS_HISTORY_SQL = """
WITH months AS (
  SELECT last_day(CAST(d AS DATE)) AS t
  FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)
),
st AS (
  SELECT m.t, a.client_id, max(a.date_fin) AS l
  FROM months m JOIN abonnements a ON a.date_debut <= m.t
  GROUP BY m.t, a.client_id
)
SELECT t AS snapshot_date,
       CASE WHEN l >= t THEN 'Active' WHEN l >= t - INTERVAL 3 MONTH THEN 'At Risk' ELSE 'Churned' END AS customer_status,
       count(*) AS clients
FROM st GROUP BY 1, 2
"""

PLAN_CHANGE_FLOWS_SQL = """
WITH o AS (
  SELECT date_debut, forfait_id,
         lag(forfait_id) OVER (PARTITION BY client_id ORDER BY date_debut NULLS FIRST, id NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY client_id ORDER BY date_debut NULLS FIRST, id NULLS FIRST) AS rn
  FROM abonnements
),
t AS (
  SELECT strftime(date_debut, '%Y-%m') AS month, prev AS from_plan, forfait_id AS to_plan, count(*) AS transitions
  FROM o WHERE rn > 1 GROUP BY 1, 2, 3
)
SELECT t.month, t.from_plan, t.to_plan, CAST(t.transitions AS BIGINT) AS transitions,
       CASE WHEN f1.id IS NULL OR f2.id IS NULL THEN 'unknown'
            WHEN f2.prix_mensuel > f1.prix_mensuel THEN 'upgrade'
            WHEN f2.prix_mensuel < f1.prix_mensuel THEN 'downgrade' ELSE 'same' END AS kind
FROM t LEFT JOIN forfaits f1 ON t.from_plan = f1.id LEFT JOIN forfaits f2 ON t.to_plan = f2.id
"""

_PER_PERIOD_SQL = """
SELECT abonnement_id,
       sum(CASE WHEN montant > 0 THEN montant ELSE 0 END) AS collected,
       sum(CASE WHEN montant < 0 THEN -montant ELSE 0 END) AS refunded,
       count(*) AS n,
       count(*) FILTER (WHERE montant > 0) AS ok,
       count(*) FILTER (WHERE NOT COALESCE(montant > 0, false)) AS attempts
FROM (SELECT DISTINCT * FROM paiements) WHERE abonnement_id IS NOT NULL GROUP BY 1
"""

BILLING_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT id, row_number() OVER (PARTITION BY client_id ORDER BY date_debut NULLS FIRST, id NULLS FIRST) AS rn
  FROM abonnements
),
firsts AS (SELECT DISTINCT id FROM r WHERE rn = 1),
p AS ({_PER_PERIOD_SQL}),
j AS (
  SELECT a.id AS subscription_id, a.client_id,
         CAST(CASE WHEN fi.id IS NOT NULL THEN 25000 ELSE f.prix_mensuel * a.duree_renouvellement END AS INTEGER) AS expected_amount,
         CAST(COALESCE(p.collected, 0) AS BIGINT) AS collected_amount,
         CAST(COALESCE(p.refunded, 0) AS BIGINT) AS refunded_amount,
         CAST(COALESCE(p.n, 0) AS BIGINT) AS payments
  FROM abonnements a LEFT JOIN firsts fi ON a.id = fi.id LEFT JOIN forfaits f ON a.forfait_id = f.id
       LEFT JOIN p ON p.abonnement_id = a.id
)
SELECT *, CASE WHEN expected_amount IS NULL THEN 'unknown_plan' WHEN collected_amount = 0 THEN 'unpaid'
               WHEN collected_amount < expected_amount THEN 'partial' WHEN collected_amount = expected_amount THEN 'paid'
               ELSE 'overpaid' END AS status
FROM j
"""

UNPAID_PERIODS_SQL = f"""
WITH p AS ({_PER_PERIOD_SQL})
SELECT a.id AS subscription_id, a.client_id, a.date_debut, a.date_fin,
       CAST(DATE '2025-12-31' - a.date_debut AS INTEGER) AS days_since_start,
       CAST(COALESCE(p.attempts, 0) AS BIGINT) AS attempts
FROM abonnements a LEFT JOIN p ON p.abonnement_id = a.id
WHERE a.date_debut <= DATE '2025-12-31' AND COALESCE(p.ok, 0) = 0
"""

INSTALLATION_BACKLOG_SQL = f"""
WITH v AS (
  SELECT soumission_id, count(*) AS n, max(date_planifiee) AS lp,
         count(*) FILTER (WHERE date_realisation <= DATE '2025-12-31') AS done
  FROM installations GROUP BY 1
)
SELECT s.id AS soumission_id, s.client_id, s.date_soumission, CAST(COALESCE(v.n, 0) AS BIGINT) AS visits,
       v.lp AS last_planned_date,
       {_business_days_between_sql('s.date_soumission', "DATE '2025-12-31'")} AS business_days_waiting
FROM soumissions s LEFT JOIN v ON v.soumission_id = s.id
WHERE s.date_soumission <= DATE '2025-12-31' AND COALESCE(v.done, 0) = 0
"""

FAILED_PAYMENT_RECOVERY_SQL = """
WITH p AS (SELECT DISTINCT * FROM paiements),
f AS (SELECT * FROM p WHERE montant = 0 AND abonnement_id IS NOT NULL),
r AS (
  SELECT f.id, f.client_id, f.abonnement_id, f.montant, f.type_paiement, f.date_paiement,
         min(s.date_paiement - f.date_paiement) AS d
  FROM f LEFT JOIN p s ON s.montant > 0 AND s.client_id = f.client_id AND s.abonnement_id = f.abonnement_id
                       AND s.date_paiement BETWEEN f.date_paiement AND f.date_paiement + 7
  GROUP BY ALL
)
SELECT strftime(date_paiement, '%Y-%m') AS month, count(*) AS failed_payments, count(d) AS recovered_payments,
       (CAST(count(d) AS DOUBLE) / count(*)) * 100 AS recovery_rate_percent, avg(d) AS avg_days_to_recover
FROM r GROUP BY 1
"""

MONTHLY_KPI_SCORECARD_SQL = """
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS month FROM generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)
),
su AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS n FROM abonnes GROUP BY 1),
co AS (SELECT strftime(date_paiement, '%Y-%m') AS month, sum(montant) AS v
       FROM (SELECT DISTINCT * FROM paiements) WHERE montant > 0 GROUP BY 1),
ex AS (SELECT strftime(a.date_debut, '%Y-%m') AS month, sum(CAST(f.prix_mensuel AS BIGINT) * a.duree_renouvellement) AS v
       FROM abonnements a LEFT JOIN forfaits f ON a.forfait_id = f.id GROUP BY 1),
ci AS (SELECT strftime(date_realisation, '%Y-%m') AS month, count(*) AS n FROM installations
       WHERE date_realisation IS NOT NULL GROUP BY 1),
np AS (SELECT strftime(date_soumission, '%Y-%m') AS month,
              (CAST(count(*) FILTER (WHERE satisfaction_produit >= 4) - count(*) FILTER (WHERE satisfaction_produit <= 2) AS DOUBLE)
               / count(*)) * 100 AS nps
       FROM (SELECT DISTINCT * FROM feedback) GROUP BY 1),
ch AS (SELECT strftime(date_fin, '%Y-%m') AS month, count(*) AS n FROM abonnements WHERE date_fin < DATE '2025-12-31' GROUP BY 1)
SELECT m.month, CAST(COALESCE(su.n, 0) AS BIGINT) AS new_clients, CAST(COALESCE(co.v, 0) AS BIGINT) AS collected_revenue,
       CAST(COALESCE(ex.v, 0) AS BIGINT) AS expected_revenue, CAST(COALESCE(ci.n, 0) AS BIGINT) AS completed_installations,
       np.nps AS nps_score, CAST(COALESCE(ch.n, 0) AS BIGINT) AS churned_periods
FROM months m LEFT JOIN su ON su.month = m.month LEFT JOIN co ON co.month = m.month LEFT JOIN ex ON ex.month = m.month
     LEFT JOIN ci ON ci.month = m.month LEFT JOIN np ON np.month = m.month LEFT JOIN ch ON ch.month = m.month
"""

ZONE_PERFORMANCE_SQL = f"""
WITH z AS (SELECT id AS client_id, {_ZONE_SQL} AS geographic_zone FROM abonnes),
pay AS (SELECT client_id, sum(montant) AS rev FROM (SELECT DISTINCT * FROM paiements) WHERE montant > 0 GROUP BY 1),
vis AS (SELECT s.client_id, count(*) AS n, count(i.date_realisation) AS done
        FROM installations i JOIN soumissions s ON i.soumission_id = s.id GROUP BY 1),
fb AS (SELECT client_id, count(*) AS n, sum(satisfaction_produit) AS ss, count(satisfaction_produit) AS sn,
              count(*) FILTER (WHERE satisfaction_produit >= 4) AS pos, count(*) FILTER (WHERE satisfaction_produit <= 2) AS neg
       FROM (SELECT DISTINCT * FROM feedback) GROUP BY 1)
SELECT z.geographic_zone, count(*) AS clients, count(pay.rev) AS paying_clients,
       CAST(COALESCE(sum(pay.rev), 0) AS BIGINT) AS collected_revenue,
       CAST(COALESCE(sum(vis.n), 0) AS BIGINT) AS visits,
       CASE WHEN COALESCE(sum(vis.n), 0) > 0 THEN (CAST(COALESCE(sum(vis.done), 0) AS DOUBLE) / sum(vis.n)) * 100 ELSE 0.0 END
         AS completion_rate_percent,
       CAST(COALESCE(sum(fb.n), 0) AS BIGINT) AS feedbacks,
       CASE WHEN sum(fb.sn) > 0 THEN sum(fb.ss) / sum(fb.sn) END AS avg_product_satisfaction,
       CASE WHEN COALESCE(sum(fb.n), 0) > 0 THEN (CAST(sum(fb.pos) - sum(fb.neg) AS DOUBLE) / sum(fb.n)) * 100 END AS nps_score
FROM z LEFT JOIN pay ON pay.client_id = z.client_id LEFT JOIN vis ON vis.client_id = z.client_id
     LEFT JOIN fb ON fb.client_id = z.client_id
GROUP BY 1
"""

AGENT_SCORECARD_SQL = """
WITH per AS (SELECT client_id, count(*) AS n, count(*) FILTER (WHERE date_fin >= DATE '2025-12-31') AS act
             FROM abonnements GROUP BY 1),
rev AS (SELECT client_id, sum(montant) AS r FROM (SELECT DISTINCT * FROM paiements) WHERE montant > 0 GROUP BY 1),
c AS (
  SELECT ab.agent_id, count(*) AS signed, count(per.n) AS converted, count(*) FILTER (WHERE per.act > 0) AS active,
         sum(rev.r) AS revenue
  FROM abonnes ab LEFT JOIN per ON per.client_id = ab.id LEFT JOIN rev ON rev.client_id = ab.id
  WHERE ab.agent_id IS NOT NULL GROUP BY 1
)
SELECT a.id AS agent_id, a.nom AS agent_name, CAST(COALESCE(c.signed, 0) AS BIGINT) AS clients_signed,
       CAST(COALESCE(c.converted, 0) AS BIGINT) AS converted_clients, CAST(COALESCE(c.active, 0) AS BIGINT) AS active_clients,
       CAST(COALESCE(c.revenue, 0) AS BIGINT) AS collected_revenue,
       CASE WHEN COALESCE(c.signed, 0) > 0 THEN (CAST(c.converted AS DOUBLE) / c.signed) * 100 ELSE 0.0 END
         AS conversion_rate_percent
FROM agents a LEFT JOIN c ON c.agent_id = a.id
"""

BOX_MODEL_EXPERIENCE_SQL = f"""
WITH m AS (SELECT client_id, {_STD_MODEL_SQL} AS standardized_model FROM boxes),
r AS (SELECT standardized_model, count(*) AS routers, count(DISTINCT client_id) AS clients FROM m GROUP BY 1),
pairs AS (SELECT DISTINCT client_id, standardized_model FROM m WHERE client_id IS NOT NULL),
fb AS (SELECT p.standardized_model, avg(f.satisfaction_produit) AS ap, avg(f.note_techniciens) AS at
       FROM pairs p JOIN (SELECT DISTINCT * FROM feedback) f ON f.client_id = p.client_id GROUP BY 1),
pe AS (SELECT p.standardized_model, count(*) AS periods, count(*) FILTER (WHERE a.date_fin < DATE '2025-12-31') AS churned
       FROM pairs p JOIN abonnements a ON a.client_id = p.client_id GROUP BY 1)
SELECT r.standardized_model, CAST(r.routers AS BIGINT) AS routers, CAST(r.clients AS BIGINT) AS clients,
       fb.ap AS avg_product_satisfaction, fb.at AS avg_technician_rating,
       CAST(COALESCE(pe.periods, 0) AS BIGINT) AS periods, CAST(COALESCE(pe.churned, 0) AS BIGINT) AS churned_periods,
       CASE WHEN COALESCE(pe.periods, 0) > 0 THEN (CAST(pe.churned AS DOUBLE) / pe.periods) * 100 ELSE 0.0 END AS churn_rate_percent
FROM r LEFT JOIN fb ON fb.standardized_model IS NOT DISTINCT FROM r.standardized_model
       LEFT JOIN pe ON pe.standardized_model IS NOT DISTINCT FROM r.standardized_model
"""


def _client_360_sql() -> str:
    from fibremart.operators.marts import FACT_CHURN_ANALYSIS_SQL, FACT_CUSTOMER_LTV_SQL

    return f"""
WITH ltv AS ({FACT_CUSTOMER_LTV_SQL}),
ch AS ({FACT_CHURN_ANALYSIS_SQL}),
bx AS (
  SELECT client_id, modele FROM (
    SELECT client_id, modele, row_number() OVER (PARTITION BY client_id
           ORDER BY date_fabrication DESC NULLS LAST, numero_serie DESC NULLS LAST, modele DESC NULLS LAST) AS rn
    FROM boxes) WHERE rn = 1
),
fb AS (
  SELECT client_id, date_soumission, satisfaction_produit FROM (
    SELECT client_id, date_soumission, satisfaction_produit, row_number() OVER (PARTITION BY client_id
           ORDER BY date_soumission DESC NULLS LAST, id DESC NULLS LAST, satisfaction_produit DESC NULLS LAST) AS rn
    FROM feedback) WHERE rn = 1
)
SELECT c.id AS client_id, {_ZONE_SQL.replace('latitude', 'c.latitude').replace('longitude', 'c.longitude')} AS geographic_zone,
       ltv.total_revenue AS ltv_total_revenue, ltv.customer_status AS ltv_status, ltv.customer_value_segment AS value_segment,
       CAST(COALESCE(ch.total_subscriptions, 0) AS BIGINT) AS periods, ch.churn_rate_percent, ch.churn_risk_category,
       {_STD_MODEL_SQL.replace('modele', 'bx.modele')} AS router_model,
       fb.date_soumission AS last_feedback_date,
       CASE WHEN fb.client_id IS NULL THEN NULL WHEN fb.satisfaction_produit IS NULL THEN 'Unknown'
            WHEN fb.satisfaction_produit >= 4 THEN 'Promoter' WHEN fb.satisfaction_produit >= 3 THEN 'Passive'
            ELSE 'Detractor' END AS last_nps_category
FROM abonnes c LEFT JOIN ltv ON ltv.client_id = c.id LEFT JOIN ch ON ch.client_id = c.id
     LEFT JOIN bx ON bx.client_id = c.id LEFT JOIN fb ON fb.client_id = c.id
"""


CLIENT_360_SQL = _client_360_sql()

TECHNICIAN_WEEKLY_WORKLOAD_SQL = """
WITH p AS (
  SELECT DISTINCT it.installation_id, it.technicien_id, i.date_planifiee, i.date_realisation
  FROM installation_techniciens it JOIN installations i ON it.installation_id = i.id
  WHERE it.technicien_id IS NOT NULL AND i.date_planifiee IS NOT NULL
)
SELECT technicien_id, CAST(date_trunc('week', date_planifiee) AS DATE) AS week_start, count(*) AS visits,
       count(date_realisation) AS completed, count(*) FILTER (WHERE date_realisation <= date_planifiee) AS on_time,
       CASE WHEN count(date_realisation) > 0
            THEN (CAST(count(*) FILTER (WHERE date_realisation <= date_planifiee) AS DOUBLE) / count(date_realisation)) * 100
            ELSE 0.0 END AS on_time_rate_percent
FROM p GROUP BY 1, 2
"""

LATE_PAYMENT_REPORT_SQL = """
WITH per AS (SELECT id, min(date_debut) AS start FROM abonnements GROUP BY id),
r AS (
  SELECT p.date_paiement - per.start AS delay, per.start
  FROM (SELECT DISTINCT * FROM paiements) p JOIN per ON p.abonnement_id = per.id
  WHERE p.montant > 0 AND p.type_paiement = 'renouvellement' AND per.start IS NOT NULL
)
SELECT strftime(start, '%Y-%m') AS period_month, count(*) AS renewal_payments,
       count(*) FILTER (WHERE delay > 0) AS paid_late, count(*) FILTER (WHERE delay > 30) AS paid_very_late,
       (CAST(count(*) FILTER (WHERE delay > 0) AS DOUBLE) / count(*)) * 100 AS late_rate_percent,
       avg(CASE WHEN delay > 0 THEN delay END) AS avg_days_late
FROM r GROUP BY 1
"""

VISIT_RETRY_REPORT_SQL = """
WITH v AS (SELECT * FROM installations WHERE soumission_id IS NOT NULL),
f AS (
  SELECT soumission_id, date_realisation AS first_done FROM (
    SELECT soumission_id, date_realisation, row_number() OVER (PARTITION BY soumission_id
           ORDER BY date_planifiee NULLS FIRST, id NULLS FIRST) AS rn FROM v) WHERE rn = 1
),
g AS (SELECT soumission_id, count(*) AS n, count(date_realisation) AS done FROM v GROUP BY 1),
r AS (
  SELECT strftime(s.date_soumission, '%Y-%m') AS request_month, g.n, g.done, f.first_done
  FROM soumissions s JOIN g ON g.soumission_id = s.id JOIN f ON f.soumission_id = s.id
)
SELECT request_month, count(*) AS requests_visited,
       count(*) FILTER (WHERE first_done IS NULL) AS first_visit_failed,
       count(*) FILTER (WHERE first_done IS NULL AND n > 1) AS revisited_after_failure,
       count(*) FILTER (WHERE done > 0) AS completed_requests,
       (CAST(count(*) FILTER (WHERE first_done IS NULL) AS DOUBLE) / count(*)) * 100 AS first_visit_failure_rate_percent,
       CASE WHEN count(*) FILTER (WHERE first_done IS NULL) > 0
            THEN (CAST(count(*) FILTER (WHERE first_done IS NULL AND n > 1) AS DOUBLE)
                  / count(*) FILTER (WHERE first_done IS NULL)) * 100 ELSE 0.0 END AS revisit_rate_percent
FROM r GROUP BY 1
"""


def payment_method_mix(paiements: DataFrame, abonnes: DataFrame) -> DataFrame:
    """Share of initial, renewal and other payments, by number and by collected amount, per month and zone.

    Exact repeated payments count once. Payments are summed per subscriber before the zone is looked up;
    the zone is NULL where no subscriber has the payment's client_id.
    """
    kind = F.when(F.col("type_paiement") == "initial", "Initial").when(F.col("type_paiement") == "renouvellement", "Renewal").otherwise("Other")
    per_client = paiements.dropDuplicates().groupBy(
        F.date_format("date_paiement", "yyyy-MM").alias("month"), "client_id", kind.alias("simplified_payment_type")
    ).agg(F.count("*").alias("n"), F.sum(F.when(F.col("montant") > 0, F.col("montant")).otherwise(0)).alias("v"))
    zones = abonnes.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("client_id")).agg(
        F.min(geographic_zone("latitude", "longitude")).alias("geographic_zone"))
    mix = per_client.join(zones, "client_id", "left").groupBy("month", "geographic_zone", "simplified_payment_type").agg(
        F.sum("n").alias("payments"), F.sum("v").cast("long").alias("collected_amount"))
    group = Window.partitionBy("month", "geographic_zone")
    collected = F.sum("collected_amount").over(group)
    return mix.select(
        "month", "geographic_zone", "simplified_payment_type", "payments", "collected_amount",
        (F.col("payments") / F.sum("payments").over(group) * 100).alias("payment_share_percent"),
        F.when(collected > 0, F.col("collected_amount") / collected * 100).otherwise(0.0).alias("amount_share_percent"),
    )
