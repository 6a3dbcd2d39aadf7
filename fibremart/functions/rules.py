"""Business labels and ratios as Column expressions.

The constants below are the provider's business definitions: zone bounding boxes, router
catalogue names, rating and amount cuts. Each function takes them as keyword arguments so a
caller can change a definition without touching the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geographic zones as (name, latitude range, longitude range), inclusive bounds.
# The boxes overlap, so the first match wins; anything else is "Autre".
ZONES = (
    ("Cotonou", (6.3, 6.5), (2.2, 2.5)),
    ("Porto-Novo", (6.6, 6.8), (2.0, 2.3)),
    ("Ouidah", (6.4, 6.6), (2.1, 2.3)),
)
OTHER_ZONE = "Autre"

# Router catalogue: (case-sensitive substring, standard model name, tier of the exact name).
ROUTER_MODELS = (
    ("HG8245H", "Huawei HG8245H", "Standard"),
    ("F609", "ZTE F609", "Standard"),
    ("G-240W-A", "Nokia G-240W-A", "Premium"),
)

# Revenue cuts for value segments (strictly above), highest first.
VALUE_SEGMENTS = ((100000, "VIP"), (50000, "Premium"), (20000, "Regular"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage ``numerator / denominator * 100`` as a double, 0 when the denominator is not positive."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d * 100.0).otherwise(F.lit(0.0))


def geographic_zone(lat: Column | str, lon: Column | str, zones=ZONES, other: str = OTHER_ZONE) -> Column:
    """Zone of a GPS position: the first bounding box that holds it, else ``other``."""
    lat, lon = _col(lat), _col(lon)
    expr = None
    for name, (lat_lo, lat_hi), (lon_lo, lon_hi) in zones:
        cond = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(other)


def standardized_model(model: Column | str, catalogue=ROUTER_MODELS) -> Column:
    """Catalogue name of a router model found by case-sensitive substring; other names unchanged."""
    model = _col(model)
    expr = None
    for needle, name, _tier in catalogue:
        cond = model.contains(needle)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(model)


def box_tier(model: Column | str, catalogue=ROUTER_MODELS, other: str = "Other") -> Column:
    """Tier of a router from an exact match of its raw model name."""
    model = _col(model)
    expr = None
    for _needle, name, tier in catalogue:
        cond = model == name
        expr = F.when(cond, tier) if expr is None else expr.when(cond, tier)
    return expr.otherwise(other)


def rating_category(score: Column | str, labels=("Positive", "Neutral", "Negative", "Unknown")) -> Column:
    """>= 4 first label, >= 3 second, other values third, NULL fourth."""
    score = _col(score)
    pos, neu, neg, unknown = labels
    return F.when(score.isNull(), unknown).when(score >= 4, pos).when(score >= 3, neu).otherwise(neg)


def nps_category(score: Column | str) -> Column:
    """NPS class of a 1-5 product score: Promoter, Passive, Detractor or Unknown."""
    return rating_category(score, ("Promoter", "Passive", "Detractor", "Unknown"))


def simplified_payment_type(kind: Column | str) -> Column:
    """'Initial' for exactly 'initial', 'Renewal' for exactly 'renouvellement', else 'Other'."""
    kind = _col(kind)
    return F.when(kind == "initial", "Initial").when(kind == "renouvellement", "Renewal").otherwise("Other")


def amount_category(amount: Column | str) -> Column:
    """Amount band: NULL 'Unknown', <= 15000 'Low', <= 30000 'Medium', else 'High'."""
    amount = _col(amount)
    return (
        F.when(amount.isNull(), "Unknown")
        .when(amount <= 15000, "Low")
        .when(amount <= 30000, "Medium")
        .otherwise("High")
    )


def value_segment(revenue: Column | str, segments=VALUE_SEGMENTS, default: str = "New") -> Column:
    """Value segment of a revenue total: the first cut it exceeds, else ``default`` (NULL included)."""
    revenue = _col(revenue)
    expr = None
    for cut, name in segments:
        cond = revenue > cut
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default)
