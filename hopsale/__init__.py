"""Purchase analytics over keyed logs and text feeds, on Spark.

Layout:

* ``sources``: reading, decoding and quarantining log records; parsing text
  feeds; publishing typed rows as keyed log records.
* ``functions``: column expressions (strict JSON fields, the Java string
  hash used for partition routing, result-record text).
* ``operators``: DataFrame operators (changelog snapshots and point-in-time
  lookups, hopping-window sums by change points, sales and ranking).
* ``plans``: the jobs, each a function of ``(spark, data_dir)``, with SQL
  beside them that states what they return.
* ``streaming``: stream sources, per-batch state tables and the streaming
  sales topology.
"""
