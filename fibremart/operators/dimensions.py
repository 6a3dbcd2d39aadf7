"""Staging dimensions: calendar, staff, subscribers, routers and plans.

Each function takes source DataFrames and the reporting day ``as_of`` and returns a lazy
DataFrame with one row per input row; nothing is deduplicated or cleaned, so the dimension
shows the landed data as it is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibremart.functions.dates import CALENDAR_START, calendar_end, month_key
from fibremart.functions.rules import box_tier, geographic_zone, standardized_model

SEASONS = (
    # Month numbers and the local season name.
    ((12, 1, 2), "Harmattan"),
    ((3, 4, 5), "Guiraud"),
    ((6, 7, 8), "Pluie"),
)
DRY_SEASON = "Sécheresse"


def dim_dates(spark: SparkSession, as_of: date) -> DataFrame:
    """Daily calendar from 2020-01-01 to one year after ``as_of`` with parts, flags and seasons.

    Month and day names are English, blank-padded to 9 characters; ``day_of_week`` counts
    Sunday as 0 and ``iso_day_of_week`` Monday as 1.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(CALENDAR_START), calendar_end(as_of))).alias("date")
    )
    d = F.col("date")
    season = None
    for months, name in SEASONS:
        cond = F.month(d).isin(*months)
        season = F.when(cond, name) if season is None else season.when(cond, name)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        month_key(d).alias("year_month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (F.last_day(d) == d).alias("is_month_end"),
        season.otherwise(DRY_SEASON).alias("season"),
    )


def _staff_dimension(df: DataFrame, prefix: str, as_of: date) -> DataFrame:
    created = F.col("created_at")
    return df.select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("nom").alias(f"{prefix}_name"),
        F.col("email").alias(f"{prefix}_email"),
        F.col("telephone").alias(f"{prefix}_phone"),
        created.alias(f"{prefix}_created_at"),
        F.year(created).alias(f"{prefix}_creation_year"),
        F.month(created).alias(f"{prefix}_creation_month"),
        F.quarter(created).alias(f"{prefix}_creation_quarter"),
        month_key(created).alias(f"{prefix}_creation_ym"),
        F.datediff(F.lit(as_of), F.to_date(created)).alias(f"{prefix}_tenure_days"),
    )


def dim_agents(agents: DataFrame, as_of: date) -> DataFrame:
    """Sales-agent dimension: copied attributes, hiring period and tenure in days (negative if hired later)."""
    return _staff_dimension(agents, "agent", as_of)


def dim_technicians(techniciens: DataFrame, as_of: date) -> DataFrame:
    """Installer dimension: copied attributes, hiring period and tenure in days."""
    return _staff_dimension(techniciens, "technician", as_of)


def dim_clients(abonnes: DataFrame, as_of: date) -> DataFrame:
    """Subscriber dimension: profile, acquisition period, tenure and geographic zone."""
    created = F.col("created_at")
    return abonnes.select(
        F.col("id").alias("client_id"),
        "agent_id",
        "box_id",
        F.col("nom").alias("client_last_name"),
        F.col("prenom").alias("client_first_name"),
        F.col("email").alias("client_email"),
        F.col("telephone").alias("client_phone"),
        F.col("adresse").alias("client_address"),
        F.col("latitude").alias("client_latitude"),
        F.col("longitude").alias("client_longitude"),
        created.alias("client_created_at"),
        F.year(created).alias("client_creation_year"),
        F.month(created).alias("client_creation_month"),
        F.quarter(created).alias("client_creation_quarter"),
        month_key(created).alias("client_creation_ym"),
        geographic_zone("latitude", "longitude").alias("geographic_zone"),
        F.datediff(F.lit(as_of), F.to_date(created)).alias("client_tenure_days"),
    )


def dim_boxes(boxes: DataFrame, as_of: date) -> DataFrame:
    """Router dimension: standard model name, tier of the exact raw name and age in days."""
    return boxes.select(
        F.col("numero_serie").alias("box_serial_number"),
        "client_id",
        F.col("modele").alias("box_model"),
        F.col("date_fabrication").alias("box_manufacture_date"),
        F.col("wifi_ssid").alias("box_wifi_ssid"),
        standardized_model("modele").alias("standardized_model"),
        box_tier("modele").alias("box_tier"),
        F.datediff(F.lit(as_of), F.col("date_fabrication")).alias("box_age_days"),
    )


def dim_subscription_plans(forfaits: DataFrame) -> DataFrame:
    """Plan dimension: tier and bandwidth by monthly price, and annual value."""
    price = F.col("prix_mensuel")
    return forfaits.select(
        F.col("id").alias("plan_id"),
        F.col("nom").alias("plan_name"),
        price.alias("monthly_price"),
        F.when(price == 15000, "Basic").when(price == 30000, "Premium").otherwise("Other").alias("plan_tier"),
        F.when(price == 15000, 50).when(price == 30000, 200).otherwise(0).alias("bandwidth_mbps"),
        (price * 12).alias("annual_value"),
    )


# DuckDB statements computing the same dimensions over the source tables (as_of 2025-12-31).
_ZONE_SQL = """CASE WHEN latitude BETWEEN 6.3 AND 6.5 AND longitude BETWEEN 2.2 AND 2.5 THEN 'Cotonou'
         WHEN latitude BETWEEN 6.6 AND 6.8 AND longitude BETWEEN 2.0 AND 2.3 THEN 'Porto-Novo'
         WHEN latitude BETWEEN 6.4 AND 6.6 AND longitude BETWEEN 2.1 AND 2.3 THEN 'Ouidah'
         ELSE 'Autre' END"""

DIM_AGENTS_SQL = """
SELECT id AS agent_id, nom AS agent_name, email AS agent_email, telephone AS agent_phone,
       created_at AS agent_created_at,
       CAST(year(created_at) AS INTEGER) AS agent_creation_year,
       CAST(month(created_at) AS INTEGER) AS agent_creation_month,
       CAST(quarter(created_at) AS INTEGER) AS agent_creation_quarter,
       strftime(created_at, '%Y-%m') AS agent_creation_ym,
       CAST(DATE '2025-12-31' - CAST(created_at AS DATE) AS INTEGER) AS agent_tenure_days
FROM agents
"""

DIM_TECHNICIANS_SQL = """
SELECT id AS technician_id, nom AS technician_name, email AS technician_email,
       telephone AS technician_phone, created_at AS technician_created_at,
       CAST(year(created_at) AS INTEGER) AS technician_creation_year,
       CAST(month(created_at) AS INTEGER) AS technician_creation_month,
       CAST(quarter(created_at) AS INTEGER) AS technician_creation_quarter,
       strftime(created_at, '%Y-%m') AS technician_creation_ym,
       CAST(DATE '2025-12-31' - CAST(created_at AS DATE) AS INTEGER) AS technician_tenure_days
FROM techniciens
"""

DIM_CLIENTS_SQL = f"""
SELECT id AS client_id, agent_id, box_id, nom AS client_last_name, prenom AS client_first_name,
       email AS client_email, telephone AS client_phone, adresse AS client_address,
       latitude AS client_latitude, longitude AS client_longitude, created_at AS client_created_at,
       CAST(year(created_at) AS INTEGER) AS client_creation_year,
       CAST(month(created_at) AS INTEGER) AS client_creation_month,
       CAST(quarter(created_at) AS INTEGER) AS client_creation_quarter,
       strftime(created_at, '%Y-%m') AS client_creation_ym,
       {_ZONE_SQL} AS geographic_zone,
       CAST(DATE '2025-12-31' - CAST(created_at AS DATE) AS INTEGER) AS client_tenure_days
FROM abonnes
"""

DIM_BOXES_SQL = """
SELECT numero_serie AS box_serial_number, client_id, modele AS box_model,
       date_fabrication AS box_manufacture_date, wifi_ssid AS box_wifi_ssid,
       CASE WHEN modele LIKE '%HG8245H%' THEN 'Huawei HG8245H'
            WHEN modele LIKE '%F609%' THEN 'ZTE F609'
            WHEN modele LIKE '%G-240W-A%' THEN 'Nokia G-240W-A'
            ELSE modele END AS standardized_model,
       CASE WHEN modele IN ('Huawei HG8245H', 'ZTE F609') THEN 'Standard'
            WHEN modele = 'Nokia G-240W-A' THEN 'Premium' ELSE 'Other' END AS box_tier,
       CAST(DATE '2025-12-31' - date_fabrication AS INTEGER) AS box_age_days
FROM boxes
"""

DIM_SUBSCRIPTION_PLANS_SQL = """
SELECT id AS plan_id, nom AS plan_name, prix_mensuel AS monthly_price,
       CASE prix_mensuel WHEN 15000 THEN 'Basic' WHEN 30000 THEN 'Premium' ELSE 'Other' END AS plan_tier,
       CAST(CASE prix_mensuel WHEN 15000 THEN 50 WHEN 30000 THEN 200 ELSE 0 END AS INTEGER) AS bandwidth_mbps,
       CAST(prix_mensuel * 12 AS INTEGER) AS annual_value
FROM forfaits
"""
