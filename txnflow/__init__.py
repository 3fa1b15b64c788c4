"""txnflow: trustworthy payment tables from a messy event stream, on Spark.

Raw JSON payment events are landed as they arrive, invalid ones are quarantined
with a reason, repeats are removed so that each payment counts once however late
or often it is delivered, suspicious activity is flagged, and per-customer
balances and data-quality reports are kept.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, shared
between batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
