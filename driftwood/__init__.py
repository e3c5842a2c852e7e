"""driftwood: turn raw CSV drops into clean tables, features and predictions on Spark.

Two domains share one set of operators: hourly PM2.5 air-quality readings and
used-car listings.  Everything is expressed with the DataFrame, Structured
Streaming and MLlib APIs so that Catalyst plans the work and it scales out with
the cluster.
"""

__version__ = "0.1.0"
