"""driftwood: Spark jobs for a news-item feed (topic, ranked lists, items, keyed post store)
and a staff warehouse (delimited files loaded into catalog tables).

``driftwood.plans`` holds one ``(spark, data_dir) -> DataFrame`` function per query;
``driftwood.streaming`` the Structured Streaming jobs; ``driftwood.operators`` the
reusable ``DataFrame -> DataFrame`` steps they are built from.
"""
