"""Cluster crash reports by call path similarity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.columns import sum_where
from tracelake.operators.traces import deduplicate_reports
from tracelake.scratch import materialize, release, store, store_measured

_PIECES_PER_PATH, _FEATURES_PER_METHOD = 4, 8
_UNBOUNDED_MAX_ITER = 2**31 - 1

# Spark's k-means collects every centroid as a dense vector on each iteration.
_MAX_DENSE_FEATURES = 1 << 14


def cluster_crash_reports(
    reports: DataFrame, families: int = 20, tolerance: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Cluster reports into ``families`` clusters by k-means on the set of methods in each stack.

    Return ``(report_id, cluster_no, cluster_reports)``. Method sets are deduplicated and weighted
    by report count, and fitting runs until no centroid moves by more than ``tolerance``. Reports
    without a stack trace are excluded.

    Several hash buckets are allocated per method to limit collisions. If that would make the dense
    centroids too large, a fit on fewer features initializes :func:`refine_clusters`, which
    continues with one dimension per method.
    """
    class_names = fields.stack_frame_field("ClassName")
    method_names = fields.stack_frame_field("MethodName")
    # Hash the long method names so that the sets are cheap to sort and shuffle.
    hashes = F.zip_with(
        class_names,
        method_names,
        lambda cls, name: F.hash(fields.qualified_method_name(cls, name)),
    )
    stacks = materialize(
        deduplicate_reports(
            reports.filter(F.size(method_names) > 0),
            methods=F.sort_array(F.array_distinct(hashes)),
        )
    )
    paths, metrics = store_measured(
        stacks.groupBy("methods").count(), mean=F.avg("count")
    )
    if metrics["mean"] is None:
        return reports.sparkSession.createDataFrame(
            [], "report_id long, cluster_no int, cluster_reports long"
        )

    # Spark's initialization ignores weights and would waste centroids on rare paths. Replicating
    # each path into rows of similar weight makes sampling roughly proportional to frequency.
    num_replicas = F.ceil(_PIECES_PER_PATH * F.col("count") / metrics["mean"]).cast(
        "int"
    )
    weights = F.explode(F.array_repeat(F.col("count") / num_replicas, num_replicas))
    required_features = (
        _FEATURES_PER_METHOD * paths.select(F.explode("methods")).distinct().count()
    )
    num_features = min(required_features, _MAX_DENSE_FEATURES)
    hashing_tf = HashingTF(
        inputCol="methods", outputCol="features", numFeatures=num_features
    )
    # The row solver keeps vectors sparse and handles having fewer distinct paths than clusters.
    k_means = KMeans(
        k=families,
        weightCol="weight",
        tol=tolerance,
        maxIter=_UNBOUNDED_MAX_ITER,
        solver="row",
    ).setSeed(seed)
    model = k_means.fit(hashing_tf.transform(paths).withColumn("weight", weights))

    def assign_clusters(df: DataFrame) -> DataFrame:
        predictions = model.transform(hashing_tf.transform(df))
        return predictions.select(*df.columns, F.col("prediction").alias("family"))

    if num_features < required_features:
        paths = refine_clusters(assign_clusters(paths), tolerance)
        stacks = stacks.join(paths.drop("count"), "methods")
    else:
        paths = assign_clusters(paths)
        stacks = assign_clusters(stacks)
    sizes = paths.groupBy("family").agg(F.sum("count").alias("reports"))
    return (
        stacks.join(
            F.broadcast(sizes), "family", "left"
        )  # Safe to broadcast: one row per cluster
        .select("report_id", "family", "reports")
        .toDF("report_id", "cluster_no", "cluster_reports")
    )


def refine_clusters(paths: DataFrame, tolerance: float) -> DataFrame:
    """Resume k-means from ``(methods, count, family)`` until centroids move at most ``tolerance``.

    Centroids are stored as a table with one row per method, which is joined and never collected or
    broadcast. Each iteration returns only a few aggregates per cluster to the driver.
    """
    paths = store(paths.withColumn("path", F.monotonically_increasing_id()))
    sizes, centroids = _compute_centroids(paths)
    while True:
        prev_paths, prev_sizes, prev_centroids = paths, sizes, centroids
        paths = store(_assign_nearest_cluster(paths, sizes, centroids))
        sizes, centroids = _compute_centroids(paths)
        squared_shifts = (
            centroids.alias("now")
            .join(prev_centroids.hint("merge").alias("then"), "method")
            .agg(
                *(
                    F.sum(
                        (
                            F.col(f"now.in_{cluster}") / size
                            - F.col(f"then.in_{cluster}") / prev_sizes[cluster]
                        )
                        ** 2
                    )
                    for cluster, size in sizes.items()
                )
            )
        ).first()
        release(prev_paths, prev_centroids)
        if max(squared_shifts) <= tolerance**2:
            release(centroids)
            return paths.drop("path")


def _compute_centroids(paths: DataFrame) -> tuple[dict[int, int], DataFrame]:
    """Return the report count per cluster, and per-method report counts as ``in_<family>``."""
    sizes = dict(paths.groupBy("family").agg(F.sum("count")).collect())
    count_exprs = (
        sum_where(F.col("family") == cluster, F.col("count")).alias(f"in_{cluster}")
        for cluster in sorted(sizes)
    )
    path_methods = paths.select("family", "count", F.explode("methods").alias("method"))
    return sizes, store(path_methods.groupBy("method").agg(*count_exprs))


def _assign_nearest_cluster(
    paths: DataFrame, sizes: dict[int, int], centroids: DataFrame
) -> DataFrame:
    clusters = sorted(sizes)
    squared_norms = centroids.agg(
        *(F.sum(F.col(f"in_{cluster}") ** 2) for cluster in clusters)
    ).first()

    def build_distance_struct(cluster: int, squared_norm: float) -> Column:
        # Squared distance minus the path's squared norm, which is the same for every centroid.
        distance = (
            squared_norm / sizes[cluster] ** 2
            - 2 * F.sum(f"in_{cluster}") / sizes[cluster]
        )
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("family"))

    nearest = F.array_min(
        F.array(*map(build_distance_struct, clusters, squared_norms))
    )["family"]
    return (
        paths.select("path", "count", F.explode("methods").alias("method"))
        .join(centroids.hint("merge"), "method")
        .groupBy("path", "count")
        .agg(
            F.sort_array(F.collect_list("method")).alias("methods"),
            nearest.alias("family"),
        )
    )
