"""ledgerline: credit, comment, ledger, order and ATM-stream data jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions plus job entry points that read Parquet tables, build look-back
features, score models, copy dated slices, total JSON orders and process ATM
status streams.  Everything runs on Spark's public DataFrame, SQL and
Structured Streaming APIs; Python runs on executors only for text folding,
user-supplied models and similar small per-row helpers.
"""

__version__ = "0.1.0"
