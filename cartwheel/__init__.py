"""cartwheel: retail customer analytics on Spark.

Loading and cleaning of store tables, per-customer features, segment and
demographic reports, reproducible sampling, streaming rollups and
customer-segment models, all as DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
