"""Business rules that derive one table from others.

Values a simulation would draw at random (staff picks, scheduling leads, subscription terms,
billing offsets) are *input columns* here, so every derivation is deterministic and
re-runnable. New ids derive from their parent key.

Staff assignment ("an agent hired on or before the sign-up date") is an as-of rank lookup:
staff are ranked once in (hire time, id) order, the number of staff hired by each calendar day
is a small running count, and each subscriber or visit is matched to a rank by an equi-join.
This replaces an inequality join that would cost subscribers x staff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.dates import add_business_days, subtract_business_days
from fibremart.operators.joins import broadcast_if_small
from fibremart.operators.sequence import first_per_key, ordered_scan


def open_submissions(abonnes: DataFrame) -> DataFrame:
    """One installation request per subscriber, dated at sign-up, with status 'soumis'.

    The request id derives from the subscriber id only, so a rerun gives the same ids.
    """
    return abonnes.select(
        F.concat(F.lit("req-"), F.col("id")).alias("id"),
        F.col("id").alias("client_id"),
        F.to_date("created_at").alias("date_soumission"),
        F.lit("soumis").alias("statut"),
    )


def schedule_installations(requests: DataFrame) -> DataFrame:
    """Dates of a visit from its request, in Monday-to-Friday business days.

    ``requests`` holds id, date_soumission and the draws lead, notice, slipped and survey_lag.
    Planned = request + lead; call = planned - notice; done = planned (+1 if slipped);
    survey = done + survey_lag.
    """
    planned = add_business_days(F.col("date_soumission"), F.col("lead"))
    staged = requests.select("id", "notice", "slipped", "survey_lag", planned.alias("date_planifiee"))
    done = F.when(F.col("slipped"), add_business_days(F.col("date_planifiee"), 1)).otherwise(F.col("date_planifiee"))
    staged = staged.select(
        F.col("id").alias("soumission_id"), "date_planifiee",
        subtract_business_days(F.col("date_planifiee"), F.col("notice")).alias("date_appel"),
        done.alias("date_realisation"), "survey_lag",
    )
    return staged.select(
        "soumission_id", "date_planifiee", "date_appel", "date_realisation",
        add_business_days(F.col("date_realisation"), F.col("survey_lag")).alias("feedback_date"),
    )


def rank_staff(staff: DataFrame) -> DataFrame:
    """Staff with a zero-based ``rank`` in (created_at, id) order and their hire date.

    The ranking is split by hire day (see ``ordered_scan``), so it never gathers the roster
    into one task.
    """
    hired = staff.select("id", "created_at", F.to_date("created_at").alias("_hire_day"), F.lit(0).alias("_all"))
    ranked = ordered_scan(
        hired.withColumn("_order", F.struct("created_at", "id")), "_all", "_hire_day", "_order"
    )
    return ranked.select("id", F.col("_hire_day").alias("hire_day"), (F.col("seq") - 1).alias("rank"))


def hired_by_day(ranked: DataFrame, last_day: F.Column | None = None) -> DataFrame:
    """For every calendar day from the first hire to ``last_day`` (or the last hire), the number of
    staff hired on or before it. One row per day, so its size is bounded by the calendar."""
    per_day = ranked.groupBy("hire_day").agg(F.count(F.lit(1)).alias("_n"))
    bounds = per_day.agg(F.min("hire_day").alias("_lo"), F.max("hire_day").alias("_hi"))
    hi = F.col("_hi") if last_day is None else F.greatest(F.col("_hi"), last_day)
    days = bounds.select(F.explode(F.sequence("_lo", hi)).alias("day"))
    counts = days.join(per_day, days["day"] == per_day["hire_day"], "left").select(
        "day", F.coalesce("_n", F.lit(0)).alias("_n")
    )
    return counts.select(
        "day", F.sum("_n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("hired")
    )


def _eligible_counts(ranked: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """``dates`` with ``m``: staff hired on or before ``date_col`` (0 before the first hire)."""
    spark_max = dates.agg(F.max(date_col).alias("_d")).first()["_d"]
    calendar = broadcast_if_small(hired_by_day(ranked, F.lit(spark_max) if spark_max is not None else None))
    first_day = calendar.agg(F.min("day")).first()[0]
    joined = dates.join(calendar, dates[date_col] == calendar["day"], "left")
    before_first = F.col(date_col) < F.lit(first_day) if first_day is not None else F.lit(True)
    return joined.withColumn("m", F.when(before_first, F.lit(0)).otherwise(F.coalesce("hired", F.lit(0)))).drop(
        "day", "hired"
    )


def assign_agents(clients: DataFrame, agents: DataFrame) -> DataFrame:
    """Give each subscriber the eligible agent at rank ``pick mod m`` (eligible: hired by the sign-up date).

    ``clients`` holds id, created_at and the draw ``pick``. Subscribers with no eligible agent
    are dropped.
    """
    ranked = rank_staff(agents)
    dated = clients.select("id", "pick", F.to_date("created_at").alias("_d"))
    with_m = _eligible_counts(ranked, dated, "_d").where(F.col("m") > 0)
    target = with_m.select(F.col("id").alias("client_id"), F.pmod(F.col("pick"), F.col("m")).alias("_rank"))
    roster = broadcast_if_small(ranked.select(F.col("id").alias("agent_id"), F.col("rank").alias("_rank")))
    return target.join(roster, "_rank").select("client_id", "agent_id")


def assign_technicians(
    installations: DataFrame, soumissions: DataFrame, techniciens: DataFrame, pick_col: str = "pick"
) -> DataFrame:
    """Pick a two-person crew per visit among installers hired by the request date.

    ``soumissions`` carries the draw column ``pick_col``. With m >= 2 eligible: ranks pick mod m
    and (pick + 1) mod m. With one eligible: that installer and the next one in the full order.
    With none: ranks pick mod n and (pick + 1) mod n of all n installers.
    """
    ranked = rank_staff(techniciens)
    n = ranked.count()
    visits = installations.select(F.col("id").alias("installation_id"), "soumission_id").join(
        soumissions.select(F.col("id").alias("_sid"), "date_soumission", F.col(pick_col).alias("_pick")),
        F.col("soumission_id") == F.col("_sid"),
    )
    with_m = _eligible_counts(ranked, visits, "date_soumission")
    pick, m = F.col("_pick"), F.col("m")
    ranks = (
        F.when(m >= 2, F.array(F.pmod(pick, m), F.pmod(pick + 1, m)))
        .when(m == 1, F.array(F.lit(0), F.lit(1)) if n >= 2 else F.array(F.lit(0)))
        .otherwise(
            F.array(F.pmod(pick, F.lit(n)), F.pmod(pick + 1, F.lit(n))) if n >= 1 else F.array().cast("array<int>")
        )
    )
    crew = with_m.select("installation_id", F.explode(F.array_distinct(ranks)).alias("_rank"))
    roster = broadcast_if_small(ranked.select(F.col("id").alias("technicien_id"), F.col("rank").alias("_rank")))
    return crew.join(roster, "_rank").select("installation_id", "technicien_id").distinct()


def attach_boxes(abonnes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Fill each subscriber's router serial with their latest router (by manufacture date, then serial)."""
    latest = boxes.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.max(F.struct("date_fabrication", "numero_serie")).alias("_b")
    ).select(F.col("client_id").alias("_cid"), F.col("_b.numero_serie").alias("_serial"))
    joined = abonnes.join(latest, abonnes["id"] == latest["_cid"], "left")
    return joined.select(
        *[F.coalesce("_serial", "box_id").alias("box_id") if c == "box_id" else F.col(c) for c in abonnes.columns]
    )


def first_completed_visit(installations: DataFrame, soumissions: DataFrame) -> DataFrame:
    """Per client, the completed visit with the earliest completion date (then smallest id)."""
    done = installations.where(F.col("date_realisation").isNotNull()).join(
        soumissions.select(F.col("id").alias("_sid"), "client_id"), F.col("soumission_id") == F.col("_sid")
    )
    return first_per_key(
        done.select("client_id", "date_realisation", F.col("id").alias("installation_id")),
        "client_id", ["date_realisation", "installation_id"], ["installation_id", "date_realisation"],
    )


def chain_subscription_periods(terms: DataFrame, installations: DataFrame, soumissions: DataFrame) -> DataFrame:
    """Turn ordered terms into dated back-to-back periods from the client's first completed visit.

    ``terms`` holds client_id, sequence (1, 2, ...), forfait_id, duree_renouvellement and pause
    (whole 30-day months between the previous period's end and this one's start). Period 1
    starts on the visit day; each lasts 30 x months days. Running sums per client are split by
    blocks of 64 sequence numbers, so a client with very many terms is not one task's work.
    """
    visit = first_completed_visit(installations, soumissions)
    eff = terms.select(
        "client_id", "sequence", "forfait_id", "duree_renouvellement",
        F.when(F.col("sequence") == 1, F.lit(0)).otherwise(F.col("pause")).alias("_pause"),
        F.floor(F.col("sequence") / 64).alias("_block"),
    )
    # The visit rides on the per-(client, block) summary of the scan, not on a join by client.
    scanned = ordered_scan(
        eff, "client_id", "_block", "sequence", sum_cols=["duree_renouvellement", "_pause"], per_key=visit
    ).where(F.col("date_realisation").isNotNull())
    offset = (F.col("cum_duree_renouvellement") - F.col("duree_renouvellement") + F.col("cum__pause")) * 30
    dated = scanned.select(
        F.concat_ws("-", F.col("client_id"), F.col("sequence").cast("string")).alias("id"),
        "client_id", F.col("sequence").cast("int").alias("sequence"), "forfait_id", "installation_id",
        F.date_add("date_realisation", offset.cast("int")).alias("date_debut"),
        F.date_add("date_realisation", (offset + F.col("duree_renouvellement") * 30).cast("int")).alias("date_fin"),
        "duree_renouvellement",
    )
    return dated


def latest_end_on_or_before_start(abonnements: DataFrame) -> DataFrame:
    """Per (client, start day), the latest end date among the client's periods ending on or before it.

    An as-of lookup over the distinct (client, day) events only: ends and starts are merged
    and a running max runs per client, bounded by the client's number of distinct days.
    """
    # One scan: each period emits its end (kind 0) and its start (kind 1).
    events = abonnements.select(
        "client_id",
        F.explode(F.array(
            F.struct(F.col("date_fin").alias("_day"), F.lit(0).alias("_q")),
            F.struct(F.col("date_debut").alias("_day"), F.lit(1).alias("_q")),
        )).alias("_e"),
    ).select("client_id", "_e._day", "_e._q").where(F.col("_day").isNotNull()).distinct()
    w = Window.partitionBy("client_id").orderBy("_day", "_q").rowsBetween(Window.unboundedPreceding, 0)
    ran = events.select("client_id", "_day", "_q", F.max(F.when(F.col("_q") == 0, F.col("_day"))).over(w).alias("_latest"))
    return ran.where(F.col("_q") == 1).select("client_id", F.col("_day").alias("date_debut"), "_latest")


def derive_payment_schedule(abonnes: DataFrame, abonnements: DataFrame, forfaits: DataFrame) -> DataFrame:
    """The bill of each period: 25000 'initial' for the client's first period, dated at sign-up;
    price x months 'renouvellement' for later valid periods, dated ``days_early`` days before the
    start but never before the latest end on or before it. ``abonnements`` carries ``days_early``."""
    firsts = first_per_key(abonnements, "client_id", ["date_debut", "id"], ["id"]).select(
        F.col("id").alias("_first")
    ).distinct()
    flagged = abonnements.join(firsts, F.col("id") == F.col("_first"), "left")
    is_first = F.col("_first").isNotNull()

    # Only first periods (one per client) need the sign-up date, so only they meet the subscribers.
    signup = abonnes.groupBy(F.col("id").alias("_cid")).agg(F.min(F.to_date("created_at")).alias("_signup"))
    initial = flagged.where(is_first).join(signup, F.col("client_id") == F.col("_cid"), "left").select(
        F.concat(F.lit("pay-"), F.col("id")).alias("id"), F.col("id").alias("abonnement_id"), "client_id",
        F.lit(25000).alias("montant"), F.lit("initial").alias("type_paiement"), F.col("_signup").alias("date_paiement"),
    )

    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan"), "prix_mensuel"))
    latest = latest_end_on_or_before_start(abonnements)
    renewals = (
        flagged.where(~is_first & (F.col("date_debut") <= F.col("date_fin")))
        .join(prices, F.col("forfait_id") == F.col("_plan"), "left")
        .join(latest, ["client_id", "date_debut"], "left")
        .select(
            F.concat(F.lit("pay-"), F.col("id")).alias("id"), F.col("id").alias("abonnement_id"), "client_id",
            (F.col("prix_mensuel") * F.col("duree_renouvellement")).cast("int").alias("montant"),
            F.lit("renouvellement").alias("type_paiement"),
            F.greatest(F.date_sub("date_debut", F.col("days_early")), F.col("_latest")).alias("date_paiement"),
        )
    )
    return initial.unionByName(renewals)


def resolve_feedback_clients(feedback: DataFrame, installations: DataFrame, soumissions: DataFrame) -> DataFrame:
    """Set each feedback row's client from its visit's request; rows with an unknown visit or request drop out."""
    visits = installations.select(F.col("id").alias("_iid"), F.col("soumission_id").alias("_sid"))
    requests = soumissions.select(F.col("id").alias("_rid"), F.col("client_id").alias("_client"))
    joined = feedback.join(visits, F.col("installation_id") == F.col("_iid")).join(
        requests, F.col("_sid") == F.col("_rid")
    )
    return joined.select(
        *[F.col("_client").alias("client_id") if c == "client_id" else F.col(c) for c in feedback.columns]
    )


# DuckDB statements for the derivations that need no drawn inputs.
OPEN_SUBMISSIONS_SQL = """
SELECT 'req-' || id AS id, id AS client_id, CAST(created_at AS DATE) AS date_soumission, 'soumis' AS statut FROM abonnes
"""

ATTACH_BOXES_SQL = """
WITH b AS (
  SELECT client_id, numero_serie FROM (
    SELECT client_id, numero_serie, row_number() OVER (PARTITION BY client_id
           ORDER BY date_fabrication DESC NULLS LAST, numero_serie DESC NULLS LAST) AS rn
    FROM boxes WHERE client_id IS NOT NULL) WHERE rn = 1
)
SELECT a.id, a.agent_id, COALESCE(b.numero_serie, a.box_id) AS box_id, a.nom, a.prenom, a.email, a.telephone,
       a.adresse, a.latitude, a.longitude, a.created_at
FROM abonnes a LEFT JOIN b ON b.client_id = a.id
"""

RESOLVE_FEEDBACK_CLIENTS_SQL = """
SELECT f.id, s.client_id, f.installation_id, f.satisfaction_produit, f.note_techniciens, f.commentaires, f.date_soumission
FROM feedback f JOIN installations i ON f.installation_id = i.id JOIN soumissions s ON i.soumission_id = s.id
"""
