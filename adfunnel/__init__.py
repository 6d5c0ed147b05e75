"""adfunnel: hourly funnel metrics for job advertising, built on Spark.

Raw tracking events (clicks, conversions, qualified and unqualified
applications) are cleaned, rolled up per hour, job, publisher, campaign and
group, joined to the owning company and appended to a fact table, either as
mark-based incremental batch loads or through Structured Streaming.
"""

__version__ = "0.1.0"
