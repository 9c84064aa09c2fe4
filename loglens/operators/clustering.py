"""Request clustering: categorical indexes, scaling, PCA, k-means and cluster profiles.

The features of a request are its status, its response size and the
frequency ranks of its client host, method and endpoint.  They are scaled to
[0, 1], projected on the leading principal components, and grouped with
k-means.  All fitting is MLlib (distributed aggregates; only k centres or a
5 x 5 covariance matrix reach the driver).

Category indexes are computed by :class:`FrequencyIndexer`, a pipeline stage
that ranks values by frequency with Spark jobs instead of collecting every
distinct label to the driver (which ``StringIndexer`` does); the number of
distinct hosts and endpoints grows with the log, so it must stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import MinMaxScaler, PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ranking import dense_rank_within
from loglens.operators.server_log import drop_constant_columns

CATEGORY_COLUMNS = ["host", "method", "endpoint"]
INDEX_COLUMNS = ["host_index", "method_index", "endpoint_index"]
#: The feature that each request column becomes.
FEATURES = {"status": "status_f", "content_size": "size_f", "host": "host_index", "method": "method_index",
            "endpoint": "endpoint_index"}
SCALED_COLUMNS = ["f_status", "f_size", "f_host", "f_method", "f_endpoint"]
REQUEST_COLUMNS = ["host", "method", "endpoint", "status", "content_size"]
KMEANS_MAX_ITER = 1_000
KMEANS_TOL = 1e-9


def clustering_input(prepared: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Requests with a status; a missing size counts as 0.  Columns named in ``extra`` come first."""
    return prepared.where(F.col("status").isNotNull()).select(
        *extra, "host", "method", "endpoint", "status",
        F.coalesce(F.col("content_size"), F.lit(0).cast("bigint")).alias("content_size"),
    )


def fixed_labels(requests: DataFrame) -> DataFrame:
    """Label each request by rule: 2 if status >= 400 else 0, plus 1 for POST or DELETE."""
    label = (F.when(F.col("status") >= 400, 2).otherwise(0)
             + F.when(F.col("method").isin("POST", "DELETE"), 1).otherwise(0))
    return requests.withColumn("prediction", label.cast("int"))


# Category indexes -----------------------------------------------------------------


def category_frequencies(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value, frequency`` for every distinct value of each column.

    One scan and one aggregation for all columns: each row contributes one
    (column, value) pair per column, and pairs are counted with a partial
    aggregate, so a hot value is combined before the shuffle.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])).alias("p")
    return (df.select(pairs).groupBy("p.column_name", "p.value")
              .agg(F.count(F.lit(1)).alias("frequency")))


def index_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Number each column's values from 0 by frequency, descending, ties by value.

    ``column_name, value, frequency, index``; the ranking is distributed
    (range partitioning, see :func:`dense_rank_within`).
    """
    freqs = category_frequencies(df, cols)
    order = [F.col("frequency").desc(), F.col("value").asc_nulls_first()]
    return dense_rank_within(freqs, ["column_name"], order, "index")


def _attach_index(rows: DataFrame, index: DataFrame, col: str, out: str) -> DataFrame:
    table = index.where(F.col("column_name") == col).select(
        F.col("value").alias("_value"), F.col("index").cast("double").alias(out)
    )
    joined = rows.join(table, rows[col].cast("string").eqNullSafe(table["_value"]), "left")
    return joined.drop("_value")


class FrequencyIndexer(Estimator, HasInputCols, HasOutputCols):
    """Pipeline stage: frequency-rank indexes of categorical columns, as doubles."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FrequencyIndexerModel":
        index = index_categories(dataset, self.getInputCols())
        model = FrequencyIndexerModel(index)
        model._set(inputCols=self.getInputCols(), outputCols=self.getOutputCols())
        return model


class _IndexWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.index.write.parquet(f"{path}/index")


class _IndexReader(DefaultParamsReader):
    def load(self, path: str) -> "FrequencyIndexerModel":
        model = super().load(path)
        model.index = self.sparkSession.read.parquet(f"{path}/index")
        return model


class FrequencyIndexerModel(Model, HasInputCols, HasOutputCols, MLReadable, MLWritable):
    """Fitted :class:`FrequencyIndexer`: the index table, joined to rows on transform.

    Adaptive execution picks the join by the size of the index in bytes.  A value
    that was not seen when fitting gets the number of known values as its index.
    Works on streaming DataFrames, and is saved and loaded with its pipeline.
    """

    def __init__(self, index: DataFrame | None = None):
        super().__init__()
        self.index = index

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        known = dict(self.index.groupBy("column_name").count().collect())
        for col, name in zip(self.getInputCols(), self.getOutputCols()):
            out = _attach_index(out, self.index, col, name).fillna(float(known.get(col, 0)), [name])
        return out

    def write(self) -> _IndexWriter:
        return _IndexWriter(self)

    @classmethod
    def read(cls) -> _IndexReader:
        return _IndexReader(cls)


# Features, PCA and k-means ---------------------------------------------------------


def feature_stages(components: int | None = None, columns: Sequence[str] = tuple(FEATURES)) -> list:
    """Indexing, assembling and min-max scaling stages (plus PCA with ``components``).

    ``columns`` are the request columns that become features.  Without a category
    among them there is no indexing stage.
    """
    categories = [c for c in CATEGORY_COLUMNS if c in columns]
    stages = [
        *([FrequencyIndexer(inputCols=categories, outputCols=[FEATURES[c] for c in categories])] if categories else []),
        VectorAssembler(inputCols=[FEATURES[c] for c in FEATURES if c in columns], outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="scaled"),
    ]
    if components:
        stages.append(PCA(k=components, inputCol="scaled", outputCol="pca"))
    return stages


def _with_numeric(requests: DataFrame) -> DataFrame:
    return requests.select(
        "*", F.col("status").cast("double").alias("status_f"),
        F.col("content_size").cast("double").alias("size_f"),
    )


def indexed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their five unscaled features; store it, as every later step reads it again."""
    numeric = _with_numeric(requests)
    return feature_stages()[0].fit(numeric).transform(numeric)


def scaled_features(indexed: DataFrame) -> DataFrame:
    """Indexed requests with their five features scaled to [0, 1] (a constant one becomes 0.5)."""
    scaled = Pipeline(stages=feature_stages()[1:]).fit(indexed).transform(indexed)
    arr = vector_to_array("scaled")
    return scaled.select(*REQUEST_COLUMNS, *[arr[i].alias(n) for i, n in enumerate(SCALED_COLUMNS)])


def _scaled_vector(scaled: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SCALED_COLUMNS, outputCol="scaled").transform(scaled)


def pca_variance(scaled: DataFrame, k: int = 5) -> DataFrame:
    """Explained and cumulative variance share of each principal component."""
    model = PCA(k=k, inputCol="scaled", outputCol="pca").fit(_scaled_vector(scaled))
    shares = [float(v) for v in model.explainedVariance.toArray()]
    rows, total = [], 0.0
    for i, share in enumerate(shares, start=1):
        total += share
        rows.append((i, share, total))
    spark = SparkSession.getActiveSession() or scaled.sparkSession
    return spark.createDataFrame(
        rows, "component int, explained_variance double, cumulative_variance double")


def pca_project(scaled: DataFrame, k: int = 2) -> DataFrame:
    """Scaled features with their (uncentred) projections ``pc1`` .. ``pc<k>``."""
    vec = _scaled_vector(scaled)
    model = PCA(k=k, inputCol="scaled", outputCol="pca").fit(vec)
    arr = vector_to_array("pca")
    return model.transform(vec).select(
        *[c for c in scaled.columns], *[arr[i].alias(f"pc{i + 1}") for i in range(k)]
    )


def _points(projected: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features").transform(projected)


def kmeans(k: int, seed: int = 42, features: str = "features") -> KMeans:
    """k-means run to convergence, so centres are the means of their points.

    The points are stacked into blocks once, which makes each of the many iterations a
    few matrix products instead of reading every row anew.
    """
    return KMeans(k=k, seed=seed, maxIter=KMEANS_MAX_ITER, tol=KMEANS_TOL, solver="block",
                  featuresCol=features, predictionCol="prediction")


def converged(model: KMeansModel) -> KMeansModel:
    """The model, unless it stopped at the iteration limit with centres still moving."""
    if model.summary.numIter >= KMEANS_MAX_ITER:
        raise RuntimeError(f"k-means did not converge within {KMEANS_MAX_ITER} iterations")
    return model


def assignment_cost(predictions: DataFrame, centers: list, features: Sequence[str]) -> DataFrame:
    """Sum over points of the squared distance to their assigned centre (one row)."""
    pred = F.col("prediction")
    dist = None
    for j, name in enumerate(features):
        coord = F.get(F.array(*[F.lit(float(c[j])) for c in centers]), pred)
        term = F.pow(F.col(name) - coord, 2)
        dist = term if dist is None else dist + term
    return predictions.agg(F.sum(dist).alias("training_cost"))


def silhouette(labelled: DataFrame, features: str = "features") -> float | None:
    """Mean silhouette with squared Euclidean distance; None with fewer than two groups."""
    groups = labelled.select("prediction").distinct().limit(2).count()
    if groups < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol="prediction",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(labelled))


def silhouette_score(scaled: DataFrame) -> DataFrame:
    """Mean silhouette of the fixed-rule grouping on the five scaled features."""
    labelled = fixed_labels(_scaled_vector(scaled))
    value = silhouette(labelled, "scaled")
    spark = SparkSession.getActiveSession() or scaled.sparkSession
    return spark.createDataFrame([(value,)], "silhouette double")


def _sweep_one(points: DataFrame, k: int, seed: int) -> tuple[int, float, float | None]:
    model = converged(kmeans(k, seed).fit(points))
    predictions = model.transform(points)
    cost = assignment_cost(predictions, model.clusterCenters(), ["pc1", "pc2"]).first()[0]
    return int(k), float(cost), silhouette(predictions)


def kmeans_sweep(projected: DataFrame, ks: Sequence[int] = range(2, 11), seed: int = 42,
                 parallelism: int = 4) -> DataFrame:
    """Cost and silhouette of k-means for each k, to choose k.

    The points are persisted once and reused by every fit.  The fits are
    independent, so up to ``parallelism`` of them are submitted at once from
    separate threads (Spark runs jobs of several threads side by side); the
    results equal a one-by-one sweep.
    """
    points = _points(projected).select("pc1", "pc2", "features").persist()
    try:
        points.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(lambda k: _sweep_one(points, k, seed), ks))
    finally:
        points.unpersist()
    spark = SparkSession.getActiveSession() or projected.sparkSession
    return spark.createDataFrame(rows, "k int, training_cost double, silhouette double")


def cluster_requests(requests: DataFrame, k: int = 4, components: int = 2,
                     seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit indexing, scaling, projection and k-means; label each request with its cluster.

    Single-valued columns tell requests apart in no way and are dropped first, unless
    too few would remain for the projection.
    The categories are indexed once: the joined feature vectors are persisted
    while the later stages are fitted, then released.  The labelled result is
    computed when the caller runs it.
    """
    numeric = _with_numeric(requests)
    varied = drop_constant_columns(requests.select(*FEATURES)).columns
    *indexers, assembler, scaler, pca = feature_stages(components, varied if len(varied) >= components else tuple(FEATURES))
    fitted = [*[indexer.fit(numeric) for indexer in indexers], assembler]
    vectors = PipelineModel(fitted).transform(numeric).select("raw_features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = vectors
        for stage in [scaler, pca, kmeans(k, seed, "pca")]:
            fitted.append(stage.fit(rows))
            rows = fitted[-1].transform(rows)
        converged(fitted[-1])
    finally:
        vectors.unpersist()
    model = PipelineModel(fitted)
    return model, label_requests(model, requests.select(*REQUEST_COLUMNS), components)


def label_requests(model: PipelineModel, requests: DataFrame, components: int = 2) -> DataFrame:
    """Add the projection and the cluster that a fitted model gives each request.

    Works on batch and streaming DataFrames.  Requests need not have been part of
    the fit: their scaled features may then lie outside 0 to 1.
    """
    arr = vector_to_array("pca")
    return model.transform(_with_numeric(requests)).select(
        *requests.columns, *[arr[i].alias(f"pc{i + 1}") for i in range(components)],
        F.col("prediction").cast("int").alias("prediction"),
    )


def cluster_centers(model: PipelineModel) -> list[list[float]]:
    """Centres of the fitted k-means stage, in PCA space."""
    km = model.stages[-1]
    assert isinstance(km, KMeansModel)
    return [list(map(float, c)) for c in km.clusterCenters()]


# Cluster profiles -------------------------------------------------------------------


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def cluster_by(labelled: DataFrame, col: str) -> DataFrame:
    """Requests per (cluster, value of ``col``) pair that occurs."""
    return labelled.groupBy("prediction", col).agg(F.count(F.lit(1)).alias("count"))


def cluster_mean_points(labelled: DataFrame, cols: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Mean of each coordinate per cluster, and the cluster size."""
    return labelled.groupBy("prediction").agg(
        *[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("size"))


def cluster_crosstab(labelled: DataFrame, col: str) -> DataFrame:
    """Every (cluster, value) combination with its count, 0 where none occur.

    The cluster ids are at most k values, so they are brought to the driver
    and paired with each distinct value by an ``explode``; the counts are
    then joined on, with no cross join.
    """
    counts = cluster_by(labelled, col)
    clusters = sorted(r[0] for r in labelled.select("prediction").distinct().collect())
    grid = labelled.select(col).distinct().select(
        F.explode(F.array(*[F.lit(c) for c in clusters])).alias("prediction"), col)
    return grid.join(counts, ["prediction", col], "left").select(
        "prediction", col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
