"""shoplens: retail order analytics as lazy Spark DataFrame operators.

The package audits and cleans a web shop's operational tables and raw exports,
then computes revenue breakdowns, cohort retention, basket affinity, RFM
segments, lifetime value, regressions, price elasticity, item-based
recommendations and revenue forecasts.

Layout:
    sources    declared schemas, table readers, raw export readers, sinks
    functions  column expressions shared by the operators (text, dates, rounding)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      jobs that read a source folder and compose operators, and the
               analysis stages that write their tables and summaries
"""

__version__ = "0.1.0"
