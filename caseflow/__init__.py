"""caseflow: process mining and operational analytics on event logs, on Spark.

An event log is a table in which each row is one activity of one case (a
hospital encounter, an emergency visit) over an interval.  The package cleans
raw logs, groups activity labels by rule, discovers which activity follows
which and how quickly, compares waiting times across shifts, weekends and
holidays, reports operational KPIs, and builds per-case features to train and
apply a duration model.

Layout:

* ``functions``  -- Column -> Column building blocks (timestamp parsing,
  label normalisation, calendar labels, rounding).
* ``operators``  -- DataFrame -> DataFrame operators (cleaning, sequencing of
  cases, process maps, waiting analysis, KPIs, features, models).
* ``sources``    -- readers and writers for raw, processed and feature tables.
* ``plans``      -- end-to-end jobs that read tables from a folder and compose
  the operators; each takes ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs that keep results current as
  raw lines land.
"""

__version__ = "0.4.0"
