"""Named request-clustering jobs over the stored server log.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  The
clustering input is every prepared server-log request with a status.
Reports "on fixed labels" group requests by a rule (error or success status,
crossed with POST/DELETE or other methods) so they can be checked exactly;
:func:`cluster_requests` and :func:`cluster_centers` use fitted k-means labels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import clustering as cl
from loglens.plans import ingest
from loglens.plans.server import prepared
from loglens.session import scratch_path
from loglens.sources.sinks import write_parquet
from loglens.streaming import consumer

MESSAGE_POSITION = ["topic", "partition", "offset", "line_index"]


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clustering_input(prepared(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.index_categories(requests(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed = cl.indexed_requests(requests(spark, data_dir))
    path = write_parquet(indexed, scratch_path(spark, "indexed-requests"))
    return cl.scaled_features(spark.read.schema(indexed.schema).parquet(path))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.pca_variance(scaled_features(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = cl.pca_project(scaled_features(spark, data_dir))
    return projected.select(*cl.SCALED_COLUMNS, "pc1", "pc2")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.kmeans_sweep(cl.pca_project(scaled_features(spark, data_dir)))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.silhouette_score(scaled_features(spark, data_dir))


def fit_clusters(spark: SparkSession, data_dir: str, k: int = 4):
    """The clustering job: fit all stages and label every request."""
    return cl.cluster_requests(requests(spark, data_dir), k=k)


def cluster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_clusters(spark, data_dir)[1]


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre (mean pc1, pc2) and size of each fitted cluster."""
    return cl.cluster_mean_points(cluster_requests(spark, data_dir))


def label_topic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the request clusters, then label stored and newly arriving requests alike.

    The saved model labels the stored server log (``source`` 'stored') and, as a
    stream, every request line of the log topic ('topic').
    """
    base = scratch_path(spark, "request-clusters")
    fit_clusters(spark, data_dir)[0].write().save(f"{base}/model")
    model = PipelineModel.load(f"{base}/model")

    lines = ingest.topic_requests(ingest.message_stream(spark, data_dir))
    arriving = cl.label_requests(model, cl.clustering_input(lines, MESSAGE_POSITION))
    consumer.run_bounded(consumer.stream_to_parquet(arriving, f"{base}/topic", f"{base}/checkpoint"))
    topic = ingest.stored_rows(spark, f"{base}/topic", arriving.schema)
    stored = cl.label_requests(model, requests(spark, data_dir))
    return stored.select(F.lit("stored").alias("source"), "*").unionByName(
        topic.select(F.lit("topic").alias("source"), "*"), allowMissingColumns=True).select(
        "source", *arriving.columns)


def labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.fixed_labels(requests(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_sizes(labelled_requests(spark, data_dir))


def cluster_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_by(labelled_requests(spark, data_dir), "method")


def cluster_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_by(labelled_requests(spark, data_dir), "status")


def cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_crosstab(labelled_requests(spark, data_dir), "status")
