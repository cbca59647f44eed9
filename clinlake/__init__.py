"""clinlake: clinical health-record analytics on Spark.

The package turns landed FHIR bundles into five warehouse tables, validates and
publishes each load through a load log that supports rollback and as-of reads,
and builds cohort, privacy, trajectory and classification jobs on top of those
tables.  Every job is a DataFrame-to-DataFrame function built from Spark's
DataFrame, SQL, Structured Streaming and MLlib APIs.
"""

__all__ = ["session"]
