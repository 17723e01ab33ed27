"""accrualkit: balance-accrual payouts and ledger analytics on Spark.

The library rebuilds, as Spark DataFrame jobs, the weekly payout that a
savings-rate issuer owes to integration partners for the tokens they hold:
the rate history is decoded from contract call traces, each partner's hourly
balance is replayed from an opening snapshot and its transfers, the rest of
the supply goes to a residual holder, and hourly accruals roll up into weekly
and week-to-date reports that are reconciled against the payments made.

Subpackages:

* ``sources``   - declared schemas, table loading and pruned scans.
* ``functions`` - column expressions (call-data decoding, hour/week maths).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end reports, ingest jobs and table-folder runs.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__all__ = ["config", "session"]
