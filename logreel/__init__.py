"""logreel: replay, decode and load partitioned event logs with Spark.

The package works on *log frames*: DataFrames with the columns
``topic, partition, offset, timestamp, key, value`` as a Kafka topic or a
Parquet archive of one provides them.  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so the same code
serves batch backfills and Structured Streaming jobs.

Sub-packages:

* ``sources``   - read log archives and Kafka topics, keep one copy per record.
* ``functions`` - column expressions: JSON decoding and encoding, time parsing.
* ``operators`` - seeking by time and offset, consumer-group positions,
  wide-column cells, count windows, publishing, replay requests.
* ``plans``     - end-to-end jobs composed from the operators, and the SQL
  statement runner.
* ``sinks``     - JDBC, console, text, wide-column store and log writers.
* ``streaming`` - the continuous versions of the jobs, with checkpointed state.
"""

__version__ = "0.1.0"
