"""tickwise: daily price bars to buy, sell or hold signals on Spark.

The package turns daily open/high/low/close/volume history into per-symbol
batch statistics, a volume-scaled price statistic, its change from one batch
to the next, and a threshold signal. The same DataFrame operators serve batch
queries over stored history and checkpointed Structured Streaming jobs.

Layout:

- ``functions``: Column -> Column building blocks (number text rules, line
  splitting, JSON codecs, the statistic, delta and position formulas).
- ``operators``: DataFrame -> DataFrame steps (skew-safe ordering, batching,
  batch and rollup summaries, signals, reports, keyed merges).
- ``sources``: readers and writers for price files, topic tables and stored
  history.
- ``plans``: whole queries, each a function of ``(spark, folder)``.
- ``streaming``: checkpointed streaming forms of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
