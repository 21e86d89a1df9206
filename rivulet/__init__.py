"""rivulet: declarative batch and streaming ETL on Spark.

A job reads named flows (JSON, Parquet, text, topics, search indexes), shapes them
with SQL, column steps, joins and schema-aware message handling, optionally scores
a collaborative-filtering recommender, and writes the results to files, topics or
indexes.  Every operator is a plain ``DataFrame -> DataFrame`` function, so the
whole job stays one lazy Catalyst plan per sink.
"""

__version__ = "0.1.0"
