"""furlong: horse-racing analytics as composable Spark DataFrame jobs.

Card and chart ingest, name matching, form and field features, ensemble
draws, finish probabilities and Kelly staking, all written with the
DataFrame API so Catalyst plans them and executors run them.
"""

__version__ = "0.1.0"
