"""marketlens: market-turnover shares and futures trade journals on Spark.

Two questions drive the library:

* Where did the market's turnover go? Per session, the share of Shanghai plus
  Shenzhen A-share turnover taken by an index, themed boards and the day's
  most traded securities, and how those shares move (``marketlens.plans.report``).
* How did the futures trades do? Fills are split into single lots, paired
  last-in-first-out per account, and reported as a round-trip ledger with
  positions and win rates (``marketlens.plans.journal``).

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``; jobs take ``(spark, data_dir)`` and read the landed
Parquet tables named in ``marketlens.tables``.
"""

__version__ = "0.1.0"
