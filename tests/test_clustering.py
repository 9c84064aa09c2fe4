"""Clustering: PCA against NumPy, k-means invariants, silhouette by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import data_dir
from loglens.operators import clustering as cl
from loglens.plans import clusters
from loglens.sources.lines import read_table
from loglens.streaming.consumer import parse_log_stream


@pytest.fixture(scope="module")
def scaled(spark):
    return clusters.scaled_features(spark, data_dir("sf0.001")).cache()


def test_scaled_features_in_unit_range(scaled):
    arr = np.array(scaled.select(*cl.SCALED_COLUMNS).collect(), dtype=float)
    assert arr.min() >= 0.0 and arr.max() <= 1.0


def test_pca_matches_numpy(spark, scaled):
    x = np.array(scaled.select(*cl.SCALED_COLUMNS).collect(), dtype=float)
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    var = cl.pca_variance(scaled).orderBy("component").collect()
    assert np.allclose([r.explained_variance for r in var], eig / eig.sum(), atol=1e-9)
    assert abs(var[-1].cumulative_variance - 1.0) < 1e-9
    proj = cl.pca_project(scaled).select(*cl.SCALED_COLUMNS, "pc1", "pc2").collect()
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    pts = np.array([[r[c] for c in cl.SCALED_COLUMNS] for r in proj])
    pcs = np.array([[r.pc1, r.pc2] for r in proj])
    expected = pts @ top
    for j in range(2):
        sign = np.sign(np.dot(expected[:, j], pcs[:, j])) or 1.0
        assert np.allclose(pcs[:, j], sign * expected[:, j], atol=1e-7)


def test_silhouette_matches_brute_force(spark, scaled):
    got = cl.silhouette_score(scaled).first().silhouette
    rows = cl.fixed_labels(scaled).select(*cl.SCALED_COLUMNS, "prediction").collect()
    x = np.array([[r[c] for c in cl.SCALED_COLUMNS] for r in rows])
    y = np.array([r.prediction for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = y == y[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, y == c].mean() for c in set(y) if c != y[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    assert abs(got - np.mean(s)) < 1e-6


def test_kmeans_recovers_planted_groups(spark):
    rnd = np.random.default_rng(1)
    centres = np.array([[0.0, 0.0], [5.0, 0.0], [0.0, 5.0], [5.0, 5.0]])
    pts = np.vstack([c + rnd.normal(0, 0.2, size=(50, 2)) for c in centres])
    labels = np.repeat(np.arange(4), 50)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(pts, labels)],
                               "pc1 double, pc2 double, truth int")
    sweep = {r.k: r for r in cl.kmeans_sweep(df, ks=[2, 4]).collect()}
    assert sweep[4].training_cost < sweep[2].training_cost
    assert sweep[4].silhouette > 0.8
    model = cl.kmeans(4).fit(cl._points(df))
    pred = model.transform(cl._points(df)).select("truth", "prediction").collect()
    mapping = {}
    for r in pred:
        mapping.setdefault(r.truth, set()).add(r.prediction)
    assert all(len(v) == 1 for v in mapping.values()) and len({min(v) for v in mapping.values()}) == 4


def test_cluster_requests_is_a_stable_assignment(spark):
    folder = data_dir("sf0.001")
    labelled = clusters.cluster_requests(spark, folder).cache()
    assert labelled.columns == ["host", "method", "endpoint", "status", "content_size", "pc1", "pc2",
                                "prediction"]
    centres = {r.prediction: (r.pc1, r.pc2, r.size) for r in cl.cluster_mean_points(labelled).collect()}
    assert len(centres) == 4
    assert sum(c[2] for c in centres.values()) == labelled.count()
    pts = labelled.select("pc1", "pc2", "prediction").collect()
    ids = sorted(centres)
    c = np.array([centres[i][:2] for i in ids])
    for r in pts:
        d = ((c - np.array([r.pc1, r.pc2])) ** 2).sum(1)
        assert d[ids.index(r.prediction)] <= d.min() + 1e-9


def test_crosstab_is_full_grid(spark):
    df = spark.createDataFrame([(200, "GET"), (404, "POST"), (200, "POST"), (500, "GET")],
                               "status int, method string")
    grid = cl.cluster_crosstab(cl.fixed_labels(df), "status").collect()
    preds = {r.prediction for r in grid}
    statuses = {r.status for r in grid}
    assert len(grid) == len(preds) * len(statuses)
    assert sum(r["count"] for r in grid) == 4
    assert cl.silhouette(cl.fixed_labels(df.where(F.col("status") == 200).where(F.col("method") == "GET"))
                         .withColumn("features", F.array(F.lit(1.0)))) is None


def test_sweep_cost_is_sum_of_squared_distances(spark):
    rnd = np.random.default_rng(3)
    pts = rnd.uniform(0, 1, size=(120, 2))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "pc1 double, pc2 double")
    points = cl._points(df)
    row = cl.kmeans_sweep(df, ks=[3]).collect()[0]
    model = cl.kmeans(3).fit(points)
    centres = np.array([list(c) for c in model.clusterCenters()])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert abs(row.training_cost - d.min(1).sum()) < 1e-6
    assign = d.argmin(1)
    for j in range(3):
        assert np.allclose(pts[assign == j].mean(0), centres[j], atol=1e-6)


def test_kmeans_on_blocks_finds_the_same_centres_as_row_by_row(spark):
    pts = np.random.default_rng(5).uniform(0, 1, size=(400, 2)).tolist()
    points = cl._points(spark.createDataFrame(pts, "pc1 double, pc2 double"))
    assert cl.kmeans(5).getSolver() == "block"
    blocks, rows = cl.kmeans(5).fit(points), cl.kmeans(5).setSolver("row").fit(points)
    assert np.allclose(blocks.clusterCenters(), rows.clusterCenters(), atol=1e-9)
    assert blocks.summary.numIter == rows.summary.numIter


def test_saved_model_labels_unseen_requests(spark, tmp_dir):
    # Made-up requests: the last two rows hold values that were not there when fitting.
    schema = "host string, method string, endpoint string, status int, content_size bigint"
    seen = [("a", "GET", "/x", 200, 10), ("a", "GET", "/y", 404, 0), ("b", "POST", "/x", 500, 90),
            ("c", "GET", "/z", 200, 50), ("a", "GET", "/x", 200, 10)]
    known = spark.createDataFrame(seen, schema)
    model, labelled = cl.cluster_requests(known, k=2)
    model.write().save(f"{tmp_dir}/model")
    loaded = PipelineModel.load(f"{tmp_dir}/model")
    assert sorted(cl.label_requests(loaded, known).collect()) == sorted(labelled.collect())

    new = spark.createDataFrame([("new", "GET", "/x", 200, 180), (None, "PUT", "/new", 200, 0)], schema)
    rows = loaded.transform(cl._with_numeric(new)).select(*cl.INDEX_COLUMNS, "scaled", "pca", "prediction").collect()
    assert sorted(tuple(r[:3]) for r in rows) == [(3.0, 0.0, 0.0), (3.0, 2.0, 3.0)]
    assert max(r.scaled[1] for r in rows) == 2.0
    for r in rows:
        distances = [((r.pca.toArray() - c) ** 2).sum() for c in cl.cluster_centers(loaded)]
        assert r.prediction == int(np.argmin(distances))


def test_stored_and_topic_requests_go_to_the_nearest_centre(spark):
    folder = data_dir("sf0.001")
    rows = clusters.label_topic_requests(spark, folder).toPandas()
    stored, topic = rows[rows.source == "stored"], rows[rows.source == "topic"]
    assert len(stored) == clusters.requests(spark, folder).count()
    lines = parse_log_stream(read_table(spark, folder, "log_messages")).where("status is not null")
    assert len(topic) == lines.count() and stored.topic.isna().all() and topic.topic.notna().all()
    centres = stored.groupby("prediction")[["pc1", "pc2"]].mean().sort_index()
    assert len(centres) == 4
    points = rows[["pc1", "pc2"]].to_numpy()
    distances = ((points[:, None] - centres.to_numpy()[None]) ** 2).sum(-1)
    assert (distances[np.arange(len(rows)), rows.prediction] <= distances.min(1) + 1e-9).all()
