"""churnwise: customer-retention analytics on retail invoice lines, built on Spark.

The package cleans invoice lines into sales and returns, builds per-customer
recency/frequency/monetary features with a churn label, segments customers,
measures cohort retention, trains and explains a churn forest, and turns churn
scores into revenue at risk, target lists and campaign profit. Live sale lines
are ingested with Structured Streaming.

Layout:

* ``functions``  - column expressions for the business rules (segments, tiers, days).
* ``sources``    - table, CSV-extract, warehouse and model-bundle input/output.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - end-to-end jobs that read an input folder and return a result.
* ``streaming``  - Structured Streaming jobs over the live feed.
"""

__version__ = "0.1.0"
