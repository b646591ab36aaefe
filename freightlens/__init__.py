"""freightlens: ocean-freight quote analytics on Spark.

The package turns landed carrier captures, charge lines, rate sheets, FX payloads and
console logs into current quote state, carrier comparisons, client price lists and run
health reports. Every job is a DataFrame transformation: the data stays in Spark, is
partitioned by its natural keys and is aggregated before it is joined.

Layout:

* ``functions``  column expressions (amount dialects, money, currencies, text, terms)
* ``sources``    readers and writers (tables, wide CSV snapshots, XLSX workbooks, FX)
* ``operators``  table-in, table-out jobs (cleaning, pricing, state, offers, logs, pages)
* ``plans``      end-to-end jobs (comparison, client lists, backfill, daily run)
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one entry point per job taking ``(spark, data_dir)``
"""

from freightlens.carriers import CARRIERS, FLAT, ITEMIZED
__all__ = ["CARRIERS", "FLAT", "ITEMIZED"]
