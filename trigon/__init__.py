"""Triangle analytics for large undirected graphs on Spark.

``trigon.operators`` holds DataFrame-to-DataFrame graph operators,
``trigon.sources`` the text and follow-log readers and writers, ``trigon.plans``
the jobs over a folder of tables, ``trigon.streaming`` the Structured Streaming
jobs and ``trigon.ml`` the learned scores.
"""
