"""Sales-margin analytics on Spark.

Derives a unit cost per item from monthly inventory-ledger snapshots (an
ordered fallback of usable values plus fill-only manual overrides), costs
every delivery line without losing uncosted revenue, and reports margin,
cost coverage, implied exchange rates and uncosted revenue per month and
currency.  Every operator is a ``DataFrame -> DataFrame`` function; nothing
triggers a Spark action unless its name says it publishes or runs a stream.
"""

__version__ = "0.1.0"
