"""vitalake: a Spark-native bronze/silver/gold lakehouse for clinical feeds.

Raw feeds (patients, encounters, conditions, medications) are ingested into
append-only bronze tables with lineage, profiled and checked, cleaned and
deduplicated into silver tables by upsert, and modelled as a gold star
schema.  Every operator is a function over DataFrames built from Spark's
own expressions, so Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"
