"""K-means clustering for any table: assign rows, summarize the clusters and log the silhouette score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from cityloom.functions.columns import column, measure_columns, string_columns
from cityloom.models.features import InsufficientDataError, filter_finite_rows
from cityloom.models.kmeans import fit_kmeans
from cityloom.models.moments import compute_moments
from cityloom.models.silhouette import estimated_silhouettes, overall_silhouette
from cityloom.models.tracking import ModelRun
from cityloom.operators.relational import top_per_key
from cityloom.runtime import run_concurrently, create_local_df
from cityloom.sources.warehouse import InternalTableName

DEFAULT_FEATURES = 6
EXAMPLES_PER_CLUSTER = 5
MIN_ROWS = 4
# Convergence tolerance: the fraction of rows that may end up closer to another cluster's centroid than to their own.
TOLERANCE = 0.002


def default_features(df: DataFrame) -> list[str]:
    """Return the first ``DEFAULT_FEATURES`` measure columns."""
    return measure_columns(df)[:DEFAULT_FEATURES]


def cluster_rows(
    run: ModelRun,
    df: DataFrame,
    summary_table: str,
    features: Sequence[str] | None = None,
    k: int = 4,
) -> DataFrame:
    """Cluster the rows whose features are all finite, adding ``cluster``, ``cluster_size`` and ``cluster_means``.

    Features are standardized first, and clusters are numbered by ascending mean of the last feature. Cluster
    summaries with a few example rows are written to ``summary_table``, and the silhouette score is logged to the run.
    """
    features = list(features or default_features(df))
    if len(features) < 2:
        raise InsufficientDataError("Clustering needs two numeric columns", 0)
    valid_df = filter_finite_rows(df, features)
    moments = compute_moments(valid_df, features)
    if moments.count < MIN_ROWS:
        raise InsufficientDataError(
            f"Clustering needs {MIN_ROWS} complete rows", moments.count
        )
    k, point = min(k, moments.count - 1), moments.standardized()
    assigned = valid_df.withColumn(
        "_nearest", fit_kmeans(valid_df, point, [k], tolerance=TOLERANCE)[k].cluster()
    )

    def write_summary() -> DataFrame:
        means = struct(
            *(avg(column(name)).cast("double").alias(name) for name in features)
        )
        stats_df = assigned.groupBy("_nearest").agg(
            count("*").alias("cluster_size"), means.alias("cluster_means")
        )
        sorted_stats = sorted(
            stats_df.collect(),
            key=lambda cluster: (cluster.cluster_means[-1], cluster._nearest),
        )
        schema = stats_df.select(lit(0).alias("cluster"), "*").schema.toDDL()
        clusters = create_local_df(
            df.sparkSession,
            [(i, *cluster) for i, cluster in enumerate(sorted_stats)],
            schema,
        )
        example_cols = list(
            map(
                column,
                dict.fromkeys([df.columns[0], *string_columns(df)[:2], *features]),
            )
        )
        grouped_examples = top_per_key(
            assigned, ["_nearest"], example_cols, EXAMPLES_PER_CLUSTER
        ).groupBy("_nearest")
        examples_df = grouped_examples.agg(
            sort_array(collect_list(struct(*example_cols))).alias("examples")
        )
        run.warehouse.replace(
            InternalTableName(summary_table),
            clusters.join(examples_df, "_nearest").drop("_nearest"),
        )
        return clusters

    def log_silhouette() -> None:
        silhouette = (
            estimated_silhouettes(assigned, point, col("_nearest"))
            .agg(overall_silhouette())
            .first()[0]
        )
        run.log_scores(
            {"silhouette_score": silhouette},
            {"k": k, "features": features},
            moments.count,
        )

    clusters, _ = run_concurrently(df.sparkSession, [write_summary, log_silhouette])
    return (
        assigned.drop(*clusters.drop("_nearest").columns)
        .join(broadcast(clusters), "_nearest")
        .drop("_nearest")
    )
