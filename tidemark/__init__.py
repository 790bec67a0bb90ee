"""tidemark: reliable, offset-addressed processing of partitioned logs on Spark.

The library works on DataFrames in Spark's log-source row shape
(``key, value, topic, partition, offset, timestamp, timestamp_type``) and on two
append-only state tables kept beside them: the consumer-group position history
and the in-flight batch journal.  Everything is expressed with the DataFrame API so
Catalyst plans it; Python runs only inside user handlers.
"""

__version__ = "0.1.0"
