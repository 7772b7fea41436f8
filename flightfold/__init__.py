"""Integrates an airport-slot feed and a flight-status feed into one schedule using Spark.

Both feeds arrive as files, are loaded into raw tables and are written to an append-only schedule
log. A *voyage* is the arrival or departure side of one carrier's dated leg; its *state* is the last
known value of each field across its log rows. The package ingests the feeds, exports changed
voyages, maintains the tables and the file store, and reports on the data.
"""

__version__ = "0.2.0"
