"""fxlake: exchange-rate analytics on Spark.

Raw provider feeds and API replies are refined into a raw (Bronze), a clean
(Silver) and an analytical (Gold) layer, audited, reported on and published.
Every step is a DataFrame operator that composes with ``DataFrame.transform``;
only the functions in ``fxlake.plans`` and ``fxlake.streaming`` write tables.
"""

SERIES = ("provider_id", "base", "quote")
BUSINESS_KEY = ("provider_id", "base", "quote", "date")

__all__ = ["SERIES", "BUSINESS_KEY"]
