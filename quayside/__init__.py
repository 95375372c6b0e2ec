"""quayside: Spark-native jobs for a small online shop's data work.

Batch cleaning and merging of landed CSV/JSON files, key-value and document
loads, change-feed application, windowed stream counts, synonym-aware product
search, migration checks, cloud-inventory audits and team-roster reports.
Every job is a composition of DataFrame operations so Catalyst plans it and
Spark partitions and shuffles the work.
"""

__version__ = "0.1.0"
