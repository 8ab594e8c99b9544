"""ledgerlight: Spark-native analytics for a retail bank's customer portfolio.

The library turns a dirty customer extract into one clean, typed record per
customer, assigns value, life-stage and risk segments, prices every customer,
and answers the churn, revenue, segment and dashboard questions a retention
team asks -- all as lazy DataFrame operators that Catalyst plans and that
partition, shuffle and pre-aggregate the work across a cluster.

Sub-packages:

* ``functions``  -- Column builders (text clean-up, parsing, rounding, bins,
  scores, exact money sums, hashed uniforms).
* ``sources``    -- reading the extract, the dimensions, sinks and the
  synthetic-data generators.
* ``operators``  -- DataFrame -> DataFrame operators (cleaning, quality,
  segments, churn, revenue, profiling, windows, dashboard, quantiles, model).
* ``plans``      -- whole jobs: the staged batch pipeline, the business
  questions and reporting views, report bundles and the query catalogue.
* ``streaming``  -- the continuous first-record-per-customer job.
"""

__version__ = "0.1.0"
