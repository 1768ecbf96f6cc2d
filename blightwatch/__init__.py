"""blightwatch: geo-tagged city feeds to per-building features and blight predictions, on Spark.

The library turns four raw city feeds (code violations, demolition permits, 311 service calls
and crime reports) into one labelled feature row per building, the chart and map tables that
explore them, and cross-validated classifiers that predict which buildings get a demolition
permit.  Every step is a DataFrame transformation built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the scans and plans one shuffle per grouping.

Layout:

- ``sources``: declared schemas, parquet and delimited-text readers, the upsert store.
- ``functions``: column expressions (amount and coordinate parsing, lenient casts, the grid).
- ``operators``: DataFrame -> DataFrame steps (cleaning, rollups, summaries, maps, models).
- ``plans``: whole jobs of ``(spark, base_dir)``, one per report or table.
- ``streaming``: incremental, restartable versions of the cleaning and rollup jobs.
"""

__version__ = "0.1.0"
