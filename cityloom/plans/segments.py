"""Resale market segmentation: k-means clustering of resales and towns, silhouette scores and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cityloom.functions.numbers import exact_mean, finite_or_null
from cityloom.models.clusters import cluster_rows
from cityloom.models.features import InsufficientDataError, filter_finite_rows
from cityloom.models.kmeans import fit_kmeans
from cityloom.models.moments import principal_components, with_standardized
from cityloom.models.silhouette import (
    estimated_silhouettes,
    exact_silhouettes,
    overall_silhouette,
)
from cityloom.models.tracking import ModelRun
from cityloom.operators.relational import explode_entries
from cityloom.runtime import materialize, materialize_with_metrics, create_local_df
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse

_ID_COLUMN = "resale_id"
_MEASURES = ["floor_area_sqm", "lease_commence_date", "resale_price"]
_CLUSTER_SCHEMA = """
    resale_id bigint, cluster int, cluster_size bigint, mean_area double, mean_lease_year double, mean_price double
"""


def _read_complete_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_rows(read_table(spark, data_dir, "resale_flats"), _MEASURES)


def resale_kmeans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 4
) -> DataFrame:
    """Cluster resales by area, lease year and price, returning each with its cluster's size and feature means.

    Clusters are numbered by ascending mean price. ``resale_clusters`` stores a summary and sample rows for each.
    """
    run = ModelRun(warehouse or Warehouse.scratch(spark), "kmeans", "unsupervised")
    empty_result = create_local_df(spark, [], _CLUSTER_SCHEMA)
    try:
        clustered = cluster_rows(
            run,
            read_table(spark, data_dir, "resale_flats"),
            "resale_clusters",
            _MEASURES,
            k,
        )
    except InsufficientDataError:
        return empty_result
    return clustered.select(
        _ID_COLUMN, "cluster", "cluster_size", "cluster_means.*"
    ).toDF(*empty_result.columns)


def town_clusters_choose_k(
    spark: SparkSession, data_dir: str, max_k: int = 9, max_scored_k: int = 7
) -> DataFrame:
    """Cluster towns by mean price, mean area and sales count for each candidate k, with metrics for choosing k.

    Inertia supports the elbow method. The silhouette score measures cluster separation and is computed for
    k from 2 to ``max_scored_k``.
    """
    aggregations = {
        "mean_price": exact_mean("resale_price"),
        "mean_area": exact_mean("floor_area_sqm"),
        "sales": count(finite_or_null("resale_price")),
    }
    by_town = read_table(spark, data_dir, "resale_flats").groupBy("town")
    town_stats = by_town.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).dropna()
    town_stats, counts = materialize_with_metrics(town_stats, towns=count("*"))
    k_values = range(1, min(max_k + 1, counts["towns"]))
    if not k_values:
        return create_local_df(
            spark,
            [],
            "k int, town string, cluster int, inertia double, silhouette double",
        )

    towns, feature_columns = with_standardized(town_stats, list(aggregations))
    models = fit_kmeans(towns, feature_columns, k_values)
    assignment_expr = explode_entries(
        {"k": k, "cluster": model.cluster(), "cost": model.cost()}
        for k, model in models.items()
    )
    assignments = materialize(towns.select("town", *feature_columns, assignment_expr))
    inertia = assignments.groupBy("k").agg(F.sum("cost").alias("inertia"))
    scores = exact_silhouettes(
        assignments.filter(col("k").between(2, max_scored_k)),
        feature_columns,
        col("cluster"),
        col("k"),
    )
    silhouettes = scores.groupBy(col("labelling").alias("k")).agg(
        overall_silhouette().alias("silhouette")
    )
    # Safe to broadcast: there is only one row per k.
    metrics_by_k = broadcast(materialize(inertia.join(silhouettes, "k", "left")))
    return assignments.join(metrics_by_k, "k").select(
        "k", "town", "cluster", "inertia", "silhouette"
    )


def flat_type_silhouette(
    spark: SparkSession, data_dir: str, grouping: str = "flat_type"
) -> DataFrame:
    """Estimate the silhouette score (-1 to 1) of each ``grouping`` category using area, lease year and price."""
    resales, feature_columns = with_standardized(
        _read_complete_resales(spark, data_dir).filter(col(grouping).isNotNull()),
        _MEASURES,
    )
    return estimated_silhouettes(
        resales, feature_columns, col(grouping)
    ).withColumnRenamed("group", grouping)


def resale_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each resale onto the first two principal components of area, lease year and price."""
    return principal_components(
        _read_complete_resales(spark, data_dir).select(_ID_COLUMN, *_MEASURES),
        _MEASURES,
    ).drop(*_MEASURES)
