"""keyfold: keyed ranking, joins, per-key aggregates and series on Spark DataFrames.

Operators live in :mod:`keyfold.operators`, column helpers in :mod:`keyfold.functions`,
text and table I/O in :mod:`keyfold.sources`, ready-made queries over the purchase, shopper,
score, count, reading and raw-line tables in :mod:`keyfold.plans`, and continuously updated
versions in :mod:`keyfold.streaming`. Everything is built from Spark's own DataFrame
expressions; the library never collects data to the driver and never changes session settings.
"""

__version__ = "0.1.0"
