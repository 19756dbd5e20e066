"""acctflow: account-activity analytics for bank operation streams on Apache Spark.

The package decodes and validates operation and ledger messages, enriches every
operation with its account's trailing activity over nine horizons, keeps plain and
enriched operation tables current by id, and rolls up shop sales.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work scales out
with the cluster; see README.md for the job catalogue.
"""

__version__ = "0.1.0"
