"""barwise: OHLCV candle preparation and data-quality audit on Spark.

The library turns landed candle lines and raw ticks into a clean processed
candle layer (deduplicated bars, market clocks, time-gap and price-gap
features) and audits both layers per series and per symbol.  Every
operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst plans the work and it scales with the
number of series.
"""

__version__ = "0.1.0"
