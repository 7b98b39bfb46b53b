"""K-means clustering of areas into merchandising segments by their distribution of views across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptally.functions.areas import clean_area
from shoptally.functions.funnel import all_not_null
from shoptally.operators.counting import count_views
from shoptally.operators.joins import join_lookup
from shoptally.operators.ranking import rank_all
from shoptally.scratch import checkpoint, stage
from shoptally.sources.tables import read_events

_PROFILE_TOLERANCE = 1e-7


def area_taste_clusters(
    spark: SparkSession, data_dir: str, k: int = 6, min_views: int = 20, seed: int = 0
) -> DataFrame:
    """Return the k-means ``cluster`` and ``distance`` to its centroid for each area with at least ``min_views``.

    An area's profile is each category's share of its views. A centroid is the unweighted mean of its profiles.
    """
    events = read_events(spark, data_dir).filter(
        all_not_null("address_name", "category_id")
    )
    counts = count_views(
        events, clean_area().alias("area"), "category_id"
    ).withColumnRenamed("view_count", "views")
    counts = stage(counts, "area-categories")
    areas = _with_distances(counts, _fit_k_means(counts, k, min_views, seed))

    # k-means can leave a cluster empty. Reseed it with the area farthest from its centroid.
    used_clusters = {
        row.cluster for row in areas.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(k)) - used_clusters):
        farthest = (
            areas.filter(F.col("distance") > _PROFILE_TOLERANCE)
            .orderBy(F.desc("distance"), "area")
            .first()
        )
        if farthest is None:
            break
        new_cluster = F.when(F.col("area") == farthest.area, empty_cluster).otherwise(
            F.col("cluster")
        )
        areas = _with_distances(
            counts, areas.select("area", "view_count", new_cluster.alias("cluster"))
        )
    return areas


def _fit_k_means(counts: DataFrame, k: int, min_views: int, seed: int) -> DataFrame:
    """Fit k-means and return the ``view_count`` and ``cluster`` of each ``area`` with at least ``min_views``."""
    category_index = stage(
        rank_all(counts.select("category_id").distinct(), [], ["category_id"]),
        "dimensions",
    )
    entry = F.struct((F.col("rank") - 1).cast("int").alias("index"), "views")
    shares = F.transform("entries.views", lambda views: views / F.col("view_count"))
    features = _sparse_vector(category_index.count(), F.col("entries.index"), shares)
    profiles = checkpoint(
        counts.join(category_index, "category_id")
        .groupBy("area")
        .agg(
            F.sum("views").alias("view_count"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .filter(F.col("view_count") >= min_views)
        .sortWithinPartitions("area")
        .select("area", "view_count", features.alias("features"))
    )
    if profiles.isEmpty():
        return profiles.select("area", "view_count", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, predictionCol="cluster").fit(
        profiles
    )
    return model.transform(profiles).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, since Spark has no built-in function to create one."""
    sparse_type = F.lit(0).alias("type")
    fields = F.struct(
        sparse_type,
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector


def _with_distances(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each area's exact Euclidean distance to its cluster centroid.

    The squared distance is computed over sparse rows as |p|^2 - 2 dot(p, c) + |c|^2.
    """
    areas = stage(areas, "clusters")
    share = F.col("views") / F.col("view_count")
    centroid = F.col("centre")
    cluster_sizes = areas.groupBy("cluster").agg(F.count("*").alias("areas"))
    members = join_lookup(counts, areas, ["area"], "inner").join(
        F.broadcast(cluster_sizes), "cluster"
    )
    centroids = checkpoint(
        members.groupBy("cluster", "category_id").agg(
            F.sum(share / F.col("areas")).alias("centre")
        )
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(centroid * centroid).alias("centre_square")
    )
    squared_distance = F.sum(share * (share - 2 * centroid)) + F.max("centre_square")
    distance = F.when(
        F.max("areas") > 1, F.sqrt(F.greatest(squared_distance, F.lit(0.0)))
    ).otherwise(0.0)
    return checkpoint(
        join_lookup(members, centroids, ["cluster", "category_id"])
        .join(F.broadcast(squared_norms), "cluster")
        .groupBy("area", "view_count", "cluster")
        .agg(distance.alias("distance"))
    )
