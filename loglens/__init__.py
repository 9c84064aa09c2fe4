"""loglens: web-log and text analytics on Spark.

The package turns raw web-server logs (plain or gzip files, zip archives,
message topics, JSON records) into typed request tables, reports on traffic,
statuses, hosts, endpoints and methods over time, groups requests with PCA and
k-means, and finds the most frequent words of large text corpora.

Everything is a DataFrame -> DataFrame function built on Spark SQL expressions,
Structured Streaming and MLlib, so plans stay inside the JVM and Catalyst can
push filters and prune columns down to the scan.

Sub-packages:

* ``functions``  column expressions (field rules, calendar, tokens)
* ``sources``    readers and writers (text, zip, JSON, Parquet, CSV)
* ``operators``  DataFrame operators (parsing, cleaning, reports, words,
                 messages, clustering, distributed ranking)
* ``streaming``  Structured Streaming consumers and topic options
* ``plans``      named end-to-end jobs and reports over a data folder
"""

__version__ = "0.1.0"
