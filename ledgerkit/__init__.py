"""ledgerkit: warehouse and financial-reporting transformations on Spark.

Every public function composes DataFrames (or Structured Streaming queries) so that
Catalyst plans the work: hierarchy roll-ups, pivots, period-to-date totals, count-back
days sales/payables outstanding, forecast accuracy, traffic-light scoring, point-in-time
joins, scoped merges, recursive hierarchies, data validation, snapshot comparison,
distributed workbook ingestion and file-arrival streams.
"""

__version__ = "0.1.0"
