"""revloom: sales and CRM analytics as lazy Spark DataFrame jobs.

The package reads exported CRM tables (deals, contacts, companies, activities,
links between them, owners and pipeline stages), conforms their text
properties into typed columns, and computes pipeline, revenue, forecast, team,
lost-deal, funnel, activity and meeting metrics.  Every operator takes and
returns DataFrames built from built-in Spark expressions, so the same code runs
on a laptop or a cluster.

Layout:

* ``revloom.functions``  - column expressions: text parsing, rounding, money text
* ``revloom.sources``    - export readers, conforming, dimensions, catalog, sinks
* ``revloom.operators``  - filters, scopes, periods, search, joins and links
* ``revloom.plans``      - metric queries and the long-layout reports
* ``revloom.streaming``  - change-feed merge and streaming activity counts
* ``revloom.jobs``       - ready-made jobs taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
