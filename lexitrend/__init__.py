"""lexitrend: topic labelling and topic-trend reporting for large text collections on Spark.

Documents are cleaned and tokenised, scored against a topic table with TF-IDF cosine
similarity, given their best topic, and counted by topic and year. Every step is a
DataFrame transformation that Spark plans, partitions and runs on the cluster.

Layout:
    sources    readers and writers for tables and CSV files
    functions  column expressions (tokenising, stop words, topic labels, vectors)
    operators  DataFrame -> DataFrame steps (corpus, scoring, labelling, trends, orders)
    plans      jobs that read tables by path and run a whole query
    streaming  Structured Streaming jobs (ingest, stateful counts, streaming labelling)
"""

__version__ = "0.1.0"
