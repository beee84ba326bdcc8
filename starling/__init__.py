"""starling: a Spark-native star-schema ETL and analytics library for
music-streaming activity logs and a song catalogue.

Raw JSON logs and catalogue documents are loaded into typed staging tables,
turned into a play fact table with user, song, artist and time dimensions,
validated by structural quality checks, and reported on by dashboard and
analytics queries - all as DataFrame operations planned by Spark.
"""

__version__ = "0.1.0"
