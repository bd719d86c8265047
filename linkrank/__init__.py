"""linkrank: rank the pages of a wiki dump on Apache Spark.

Subpackages:

* ``functions``  column expressions for titles, links and rank formatting
* ``sources``    table schemas, corpus reader, stage tables, ranking files
* ``operators``  DataFrame-to-DataFrame building blocks (graph, rank, order)
* ``plans``      whole jobs taking ``(spark, table_dir)``
* ``streaming``  Structured Streaming jobs with checkpointed state
"""
