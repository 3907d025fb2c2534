"""ledgerlens: balance analytics and monitoring for an invoicing platform, on Spark.

The library turns raw landing copies of invoices and organizations into
staged views, a daily per-organization USD balance fact and an organization
dimension; checks them with declarative data tests; and turns threshold
breaches in any model into ranked alert digests.  Every transform is a lazy
``DataFrame -> DataFrame`` function, so Catalyst sees one plan per job.

Layout:

* ``ledgerlens.functions``  column expressions (id/label cleanup, UTC time,
  signed USD amounts, portfolio buckets, percentage change, number text)
* ``ledgerlens.sources``    landing readers, CSV seeds, SQL reads and the
  table store that publishes models atomically
* ``ledgerlens.operators``  staging, balances, dimension, monitors, digests,
  data tests, snapshots and reports
* ``ledgerlens.plans``      runnable jobs over a folder of landing tables
* ``ledgerlens.streaming``  change-feed jobs on Structured Streaming
"""

__version__ = "0.1.0"
