"""tallyloom: ingest periodic finance exports and keep date-windowed tables current on Spark.

The package reads landed vendor exports (multi-part GBK CSV files, or tables already
split into rows), cleans and orders them by event time, selects them by business day
or calendar window, and maintains date-partitioned tables through backfills, daily
appends, intraday refreshes, rolling retention and schedule replacement, in batch or
with Structured Streaming.

Layout:
    functions/  column expressions: time parsing, business days, table names
    sources/    landed tables, raw export files, the hosted record store, cipher
    operators/  filters, ordering, routing and data-quality reports over records
    plans/      table maintenance jobs and the staged partition commit
    streaming/  file-stream versions of the recurring jobs
"""

__version__ = "0.1.0"
