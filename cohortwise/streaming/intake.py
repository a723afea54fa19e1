"""Streaming jobs for newly enrolled students: cluster assignment, profiling and online k-means."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import double, extend, explode_rows, aliased_columns, text
from cohortwise.operators.groups import join_null_safe
from cohortwise.operators.labels import CELL_KEY, sum_vectors_by_cluster
from cohortwise.operators.preparation import Preparation
from cohortwise.operators.profile import TEXT_AGGREGATES, ColumnLayout
from cohortwise.operators.prototypes import Prototypes
from cohortwise.operators.segmentation import Segmentation, encode_single_cohort
from cohortwise.plans.segmentation import DEFAULT_K, segment_students
from cohortwise.sources.models import SegmentModel, load_centres, save_centres
from cohortwise.sources.stored import BatchLog, KeyedTable
from cohortwise.sources.tables import read_table, read_table_stream
from cohortwise.streaming import sinks
from cohortwise.workspace import create_local_df, materialize, resolve_output_dir

_STAT_AGGREGATES = {
    "mean": "avg",
    "std": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}
_LABEL_SCHEMA = (
    "student_id bigint, cluster bigint, squared_distance double, unseen_count int"
)


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each new student to the nearest prototype, using the cohort's frozen preprocessing."""
    base_dir = resolve_output_dir(spark, output_dir)
    preparation_log = BatchLog(spark, f"{base_dir}/frozen_preparation")
    if preparation_log.batches():
        preparation = Preparation.from_positions(preparation_log.read())
    else:
        preparation = Preparation.fit(read_table(spark, data_dir, "students"))
        preparation_log.append(0, preparation.positions.hint("rebalance"))
    prototypes = Prototypes.encode(
        read_table(spark, data_dir, "prototypes"), preparation
    )
    labels_log = BatchLog(spark, f"{base_dir}/intake_clusters")

    # Encode per micro-batch so that joins on high-cardinality columns can detect and redistribute skewed values.
    def assign_clusters(batch_df: DataFrame, version: int) -> None:
        assigned_df = prototypes.assign(preparation.encode(batch_df, "student_id"))
        labels_log.append(
            version,
            assigned_df.select(
                "student_id", "cluster", "squared_distance", "unseen_count"
            ),
        )

    intake_df = read_table_stream(spark, data_dir, "new_students")
    sinks.for_each_batch(
        intake_df, assign_clusters, f"{base_dir}/intake_clusters_checkpoint"
    )
    return (
        labels_log.read().drop("batch")
        if labels_log.batches()
        else spark.createDataFrame([], _LABEL_SCHEMA)
    )


def stream_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile of each feature column in the new student stream.

    The state holds one entry of summary statistics per numeric column and one count per text value.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    intake_df = read_table_stream(spark, data_dir, "new_students")
    layout = ColumnLayout.of(intake_df, without=["student_id", "enrolled_at"])
    unpivot_exprs = [
        {"column_name": text(name), "number": value, "text": "string(NULL)"}
        for name, value in zip(layout.numeric, layout.number_values(intake_df))
    ] + [
        {"column_name": text(name), "number": "double(NULL)", "text": value}
        for name, value in zip(layout.text, layout.text_values())
    ]
    numeric_aggs = {
        name: f"{function}(number)" for name, function in _STAT_AGGREGATES.items()
    }
    keys = ["column_name", "text"]
    running_stats = explode_rows(intake_df, [], unpivot_exprs).groupBy(*keys)
    running_stats = running_stats.agg(
        *aliased_columns(
            n="count(*)", filled="count(number) + count(text)", **numeric_aggs
        )
    )

    stats_table = KeyedTable(spark, f"{base_dir}/intake_tallies", keys)
    profile_table = KeyedTable(spark, f"{base_dir}/intake_profile", ["column_name"])
    column_types = [(name, name in layout.text) for name in layout.columns]
    columns_df = create_local_df(
        spark, column_types, "column_name string, is_text boolean"
    )

    def build_profile() -> DataFrame:
        stats_df = stats_table.read(running_stats.schema).unionByName(
            columns_df, allowMissingColumns=True
        )
        profile_aggs = aliased_columns(
            null_count="coalesce(sum(n - filled), 0)",
            non_null="coalesce(sum(filled), 0)",
            **TEXT_AGGREGATES,
            **{name: f"max({name})" for name in (*_STAT_AGGREGATES, "is_text")},
        )
        profile_df = stats_df.groupBy("column_name").agg(*profile_aggs)
        return extend(
            profile_df, distinct_values="if(is_text, distinct_values, NULL)"
        ).drop("is_text")

    def update_profile(batch_df: DataFrame, version: int) -> None:
        stats_table.upsert(version, batch_df)
        profile_table.upsert(version, build_profile())

    sinks.for_each_batch(
        running_stats, update_profile, f"{base_dir}/intake_profile_checkpoint"
    )
    return build_profile() if profile_table.version() is None else profile_table.read()


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
    decay: float = 1.0,
) -> DataFrame:
    """Update the cohort's fitted centroids with each batch of new students, without refitting.

    Each centroid becomes the weighted mean of itself and its new members. Its weight starts at its
    cluster size in the cohort and is multiplied by ``decay`` before each batch. Returns the fitted and
    current value of every feature of every centroid, with the distance the centroid has drifted.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    try:
        model = SegmentModel.load(spark, f"{base_dir}/followed_model")
    except FileNotFoundError:
        model = segment_students(read_table(spark, data_dir, "students"), k).model
        model.save(f"{base_dir}/followed_model")
    clusters = range(model.segmentation.k)

    def load_state() -> tuple[Segmentation, dict]:
        try:
            return load_centres(spark, f"{base_dir}/followed_centres")
        except FileNotFoundError:
            weights = [model.sizes.get(cluster, 0) for cluster in clusters]
            return model.segmentation, {
                "version": 0,
                "weights": weights,
                "joined": [0] * len(clusters),
            }

    def update_centroids(batch_df: DataFrame, version: int) -> None:
        segmentation, state = load_state()
        if state["version"] >= version or batch_df.isEmpty():
            return
        labelled_df = materialize(
            segmentation.label(
                encode_single_cohort(
                    model.preparation, batch_df, "student_id", outsiders=True
                )
            )
        )
        batch_counts = dict.fromkeys(clusters, 0) | dict(
            labelled_df.groupBy("cluster").count().collect()
        )
        weights = [
            state["weights"][cluster] * decay + batch_counts[cluster]
            for cluster in clusters
        ]
        learning_rates = [
            1 / weights[cluster] if batch_counts[cluster] else 0 for cluster in clusters
        ]
        previous_df = extend(
            segmentation.centres,
            share=_lookup_by_cluster(
                1 - learning_rates[cluster] * batch_counts[cluster]
                for cluster in clusters
            ),
        )
        updated = previous_df.unionByName(
            extend(
                sum_vectors_by_cluster(labelled_df),
                share=_lookup_by_cluster(learning_rates),
            )
        )
        updated = Segmentation(
            updated.groupBy(*CELL_KEY).agg(
                *aliased_columns(value="sum(value * share)")
            ),
            segmentation.k,
        )
        intake_counts = [
            state["joined"][cluster] + batch_counts[cluster] for cluster in clusters
        ]
        save_centres(
            updated,
            f"{base_dir}/followed_centres",
            version=version,
            weights=weights,
            joined=intake_counts,
        )

    intake_df = read_table_stream(spark, data_dir, "new_students")
    sinks.for_each_batch(
        intake_df, update_centroids, f"{base_dir}/followed_centres_checkpoint"
    )
    segmentation, state = load_state()
    return _build_drift_report(model, segmentation, state["joined"])


def _lookup_by_cluster(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})[cluster]"


def _build_drift_report(
    model: SegmentModel, current: Segmentation, intake_counts: list[int]
) -> DataFrame:
    clusters = range(current.k)
    preparation = model.preparation
    centroids_df = extend(model.segmentation.centres, is_now="false").unionByName(
        extend(current.centres, is_now="true")
    )
    value_aggs = aliased_columns(
        fitted_value="sum(if(is_now, 0D, value))",
        current_value="sum(if(is_now, value, 0D))",
    )
    coordinates_df = materialize(
        extend(
            centroids_df.groupBy(*CELL_KEY).agg(*value_aggs),
            is_text="isnotnull(category)",
        )
    )
    distance_aggs = aliased_columns(
        shift="sqrt(sum(pow(current_value - fitted_value, 2)))"
    )
    drift_by_cluster = dict(
        coordinates_df.groupBy("cluster").agg(*distance_aggs).collect()
    )
    coordinates_df = extend(
        coordinates_df.where("source >= 0"), column_name=preparation.layout.column_name
    )

    features_df = preparation.positions.selectExpr(
        "*", f"explode(sequence(0, {current.k - 1})) AS cluster"
    )
    report_df = join_null_safe(
        features_df, coordinates_df, ["cluster", "column_name", "category"], "left"
    )
    return model.name_clusters(report_df).selectExpr(
        "cluster",
        "interpretation",
        f"bigint({_lookup_by_cluster(model.sizes.get(cluster, 0) for cluster in clusters)}) AS cohort_count",
        f"bigint({_lookup_by_cluster(intake_counts)}) AS intake_count",
        f"{_lookup_by_cluster(map(drift_by_cluster.get, clusters))} AS centre_shift",
        "feature_no",
        "column_name",
        "category",
        "coalesce(fitted_value, 0D) AS fitted_value",
        "coalesce(current_value, 0D) AS current_value",
    )
