"""ledgerflow: treasury analytics for many ledgers at once on Apache Spark.

Operators (``ledgerflow.operators``) are functions from DataFrames to DataFrames keyed by ``entity_id``
and evaluated at an explicit statement date; jobs (``ledgerflow.plans``) run them over a folder of ledger
tables; ``ledgerflow.streaming`` ingests transactions incrementally.
"""
