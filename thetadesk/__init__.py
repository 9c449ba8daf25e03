"""thetadesk: a Spark engine for market data and options-ledger work.

Sub-packages:

* ``functions``: column expressions (symbol and label codecs, marks, costs, wall time);
* ``sources``: table loaders, raw file readers (trade exports, tick batch files) and sinks;
* ``operators``: DataFrame-to-DataFrame operators;
* ``plans``: jobs of ``(spark, data_dir)`` that read the tables and compose operators;
* ``streaming``: Structured Streaming jobs: tick archive, bars, fill pairing, live P&L and the
  live stale-feed monitor.
"""
