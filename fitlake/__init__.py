"""fitlake: distributed analytics for daily activity and sleep data from wearable devices.

The package turns a raw event feed and two daily CSV-style exports into a raw, a clean and
a KPI layer (in batch and as Structured Streaming queries), a reporting mart with wellness
scores and user segments, a star schema with key checks, and exploratory statistics.  Every
operator is a plain function over Spark DataFrames or Columns, so that Catalyst plans the
whole job and nothing passes through the Spark driver.
"""

__all__ = ["schemas", "session"]
