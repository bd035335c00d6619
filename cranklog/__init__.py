"""cranklog: bike-fleet maintenance analytics on Apache Spark.

The package turns download runs of bike and component lists, stored
component detail documents and landed refresh payloads into normalised
tables, resolves which bike every component belongs to, and reports usage,
service life and replacement cadence for a fleet of any size.

Every public operator is a DataFrame-in, DataFrame-out function; the
``jobs`` module wires them to Parquet tables under one root folder.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
