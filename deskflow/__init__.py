"""deskflow: trading-desk analytics as Spark DataFrame and Structured Streaming jobs.

Three pipelines share the package: the weekly P&L report over the raw ledger
sheet, the sell-pressure report over landed venue fills and market charts,
and order monitoring over venue snapshots, the watch table and the live order
feed. Operators are pure ``DataFrame -> DataFrame`` functions; ``plans`` holds
the jobs that read a folder of tables and run them end to end.
"""

__version__ = "0.1.0"
