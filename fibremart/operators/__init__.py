"""DataFrame operators: each function takes DataFrames (and parameters) and returns a lazy DataFrame.

- ``dimensions``, ``facts``, ``marts``: the star schema and KPI marts.
- ``analyses``: reports over the source tables (renewals, retention, billing, scorecards).
- ``quality``: declared data tests, business-rule audits, conformance and KPI alerts.
- ``derivations``: business rules that derive one table from others.
- ``graph``: connected components (identity clusters, crews).
- ``models``, ``planning``: Spark ML models, the revenue forecast and service areas.
- ``approx``: approximate quantiles and distinct counts.
- ``sequence``, ``joins``: ordered scans split by day for hot keys, and size-checked broadcasts.
"""
