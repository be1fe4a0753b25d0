"""Jobs of ``(spark, tables_dir)`` over the follow graph, edge-list text and accounts."""
