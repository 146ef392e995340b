"""leadscope: forecast-accuracy analytics on Spark.

Ingests hourly snapshots of multi-location weather forecasts, keeps every
forecast version and its realised (lead 0) value in fact tables that are
safe to reload, and measures how prediction error grows with lead time.
"""

__version__ = "0.1.0"
