"""fibremart: a Spark-native warehouse and analytics library for a fibre-internet provider.

It turns the provider's operational tables (sales agents, installers, subscribers, plans,
installation requests and visits, routers, paid periods, payments and feedback) into a star
schema and KPI marts, audits the landed data, derives tables by business rule and runs the
loads that keep a warehouse current. Every job is a DataFrame plan that Spark optimises and
distributes; nothing passes whole through the Spark driver.

Layout:

- ``functions``: column expressions (calendar parts, business days, labels and ratios).
- ``sources``: declared schemas, readers (Parquet, JDBC), conformance and source loads.
- ``operators``: dimensions, facts, marts, analyses, audits, derivations, graphs and models.
- ``plans``: warehouse builds and partitioned writes, and the catalogue of runnable jobs.
- ``streaming``: Structured Streaming ingestion and running KPIs.
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 12, 31)

__all__ = ["DEFAULT_AS_OF"]
