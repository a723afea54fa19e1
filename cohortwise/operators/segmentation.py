"""Cluster student records and assign labels, for a single cohort or many at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.errors import EmptyCohortError, InputError, TooFewStudentsError
from cohortwise.functions.centres import Centroids
from cohortwise.functions.sql import double, extend, aliased_columns, text, total
from cohortwise.functions.vectors import DENSE_WIDTH
from cohortwise.limits import collect_model
from cohortwise.operators import kmeans
from cohortwise.operators.cohort_blocks import collect_cohort_features
from cohortwise.operators.grouped_kmeans import fit_cohorts
from cohortwise.operators.groups import lookup_join
from cohortwise.operators.kmeans import SearchConfig
from cohortwise.operators.labels import sum_vectors_by_cluster, assign_nearest_centres
from cohortwise.operators.passes import CohortVectors
from cohortwise.operators.preparation import Preparation, prepare_groups
from cohortwise.operators.silhouette import SCORES_SCHEMA, SilhouetteScoringStep
from cohortwise.workspace import create_local_df, materialize, run_concurrently, spread


@dataclass(frozen=True)
class Segmentation:
    """A DataFrame of one cohort's ``k`` centres and, after a sweep, a ``SCORES_SCHEMA`` record per candidate k.

    Centres are indexed from 0. Labels use the same indices unless ``ids`` maps each centre to a custom ID.
    """

    centres: DataFrame
    k: int
    scores: Sequence[dict] = ()
    ids: Sequence[int] = ()

    def label(self, vectors: DataFrame) -> DataFrame:
        labelled = assign_nearest_centres(vectors, self.centres, self.k)
        if not self.ids:
            return labelled
        return extend(
            labelled,
            cluster=f"array({', '.join(f'{cluster_id}L' for cluster_id in self.ids)})[cluster]",
        )

    def as_stored(self) -> Centroids:
        """Return ``Centroids`` that reference these stored centres, for passes initialized from them."""
        norms = dict(
            self.centres.groupBy("cluster")
            .agg(*aliased_columns(norm="sum(value * value)"))
            .collect()
        )
        return Centroids(
            np.arange(self.k),
            np.ones(self.k),
            np.array([norms[cluster] for cluster in range(self.k)]),
        )


def encode_single_cohort(
    preparation: Preparation,
    frame: DataFrame,
    row_id: str,
    passthrough_columns: Sequence[str] = (),
    outsiders: bool = False,
) -> DataFrame:
    """Return ``row_id``, ``passthrough_columns`` and feature vectors, with an empty string as every row's cohort."""
    vectors = preparation.vectors(frame, row_id, passthrough_columns, outsiders)
    # Avoid an empty string literal, which Spark would constant-fold, leaving joins without a join key.
    return extend(
        vectors,
        cohort=f"repeat('-', hash({row_id}) & 0)",
        key=f"xxhash64({row_id})",
        weight="1D",
    )


@dataclass(frozen=True)
class PreparedCohort:
    """A cohort of ``size`` students, with the preparation that encodes them as ``width``-dimensional vectors."""

    students: DataFrame
    preparation: Preparation
    size: int
    width: int

    @classmethod
    def fit(
        cls,
        students: DataFrame,
        comparing: bool = False,
        preparation: Preparation | None = None,
    ) -> PreparedCohort:
        """Prepare ``students`` for clustering; ``comparing`` values of k requires at least three students."""
        preparation, size, distributed = run_concurrently(
            students.sparkSession,
            lambda: preparation or Preparation.fit(students),
            students.count,
            lambda: spread(students, "student_id"),
        )
        if comparing and not kmeans.candidate_ks(size):
            raise TooFewStudentsError(
                f"Choosing the number of clusters takes at least three students, not {size}."
            )
        if size == 0:
            raise EmptyCohortError()
        if distributed is not students:
            # Block boundaries may depend on row order, which is nondeterministic after a shuffle.
            distributed = distributed.sortWithinPartitions("student_id")
        return cls(distributed, preparation, size, preparation.positions.count())

    def vectors(self, passthrough_columns: Sequence[str] = ()) -> DataFrame:
        return encode_single_cohort(
            self.preparation, self.students, "student_id", passthrough_columns
        )

    def segment(
        self, k: int | None = None, search: SearchConfig = SearchConfig()
    ) -> Segmentation:
        """Fit ``k`` clusters, or select the k with the highest silhouette score if it is omitted."""
        return _fit_segmentation(self._cohorts(self.vectors(), self.size), k, search)

    def segment_on_coreset(
        self, k: int, coreset_size: int, search: SearchConfig = SearchConfig()
    ) -> Segmentation:
        """Fit on a weighted sample of about ``coreset_size`` rows.

        This is the lightweight coreset of Bachem et al. (2018): rows far from the mean get a higher
        sampling probability and a lower weight. A cohort of at most ``coreset_size`` rows is used in full.
        """
        if self.size <= coreset_size:
            return self.segment(k, search)
        distance_terms = [
            "aggregate(numbers, 0D, (sum, number) -> sum + number * number)"
        ]
        mean_squared_distance = sum(
            bool(row.deviation) for row in self.preparation.numeric.values()
        )
        for column_index, categories in enumerate(self.preparation.categories.values()):
            frequencies = {
                row.category: row.category_count / self.size for row in categories
            }
            remaining_frequency = 1 - sum(frequencies.values())
            frequencies[categories[0].category] += (
                0
                if self.preparation.is_wide(categories[0].column_name)
                else remaining_frequency
            )
            map_entries = ", ".join(
                f"{text(category)}, {double(frequency)}"
                for category, frequency in frequencies.items()
            )
            squared_norm = sum(frequency**2 for frequency in frequencies.values())
            distance_terms.append(
                f"({double(1 + squared_norm)} - 2 * coalesce(map({map_entries})[texts[{column_index}]], 0D))"
            )
            mean_squared_distance += 1 - squared_norm
        probability = f"least(1D, {double(coreset_size / self.size / 2)} * (1 + {total(distance_terms)} / {double(max(mean_squared_distance, 1e-9))}))"
        sample = extend(self.vectors(), weight=f"1 / {probability}")
        sample = materialize(
            sample.where(f"pmod(xxhash64(key), {2**52}) * weight < {2**52}")
        )
        return _fit_segmentation(self._cohorts(sample, sample.count()), k, search)

    def around(self, prototypes: DataFrame) -> Segmentation:
        """Use the prototype vectors as centres, labelled by prototype ID and in ascending ID order."""
        ids = sorted(
            row.prototype_id
            for row in collect_model(prototypes.select("prototype_id"), "prototypes")
        )
        if not ids:
            raise InputError("There are no prototypes to use as centres.")
        cluster_indices = create_local_df(
            prototypes.sparkSession, enumerate(ids), "cluster int, prototype_id bigint"
        )
        vectors = encode_single_cohort(
            self.preparation, prototypes, "prototype_id", outsiders=True
        )
        return Segmentation(
            materialize(
                sum_vectors_by_cluster(vectors.join(cluster_indices, "prototype_id"))
            ),
            len(ids),
            ids=ids,
        )

    def around_members(self, labels: DataFrame) -> Segmentation:
        """Compute the centre of each ``cluster`` in previous ``labels`` with members in this cohort, keeping its ID."""
        # Both sides have one row per student. Spark sizes an array as one element and would broadcast all vectors.
        labels = labels.select("student_id", "cluster").hint("merge")
        sizes = (
            self.students.select("student_id")
            .join(labels, "student_id")
            .groupBy("cluster")
            .count()
        )
        sizes = dict(sorted(collect_model(sizes, "segments")))
        if not sizes:
            raise InputError(
                "No student of the earlier segments remains, so they cannot be carried on."
            )
        cluster_indices = [
            (cluster, size, index)
            for index, (cluster, size) in enumerate(sizes.items())
        ]
        cluster_indices = create_local_df(
            labels.sparkSession,
            cluster_indices,
            "cluster bigint, size bigint, place int",
        )
        sums = sum_vectors_by_cluster(self.vectors().join(labels, "student_id")).join(
            cluster_indices, "cluster"
        )
        means = sums.selectExpr(
            "cohort", "place AS cluster", "source", "category", "value / size AS value"
        )
        return Segmentation(materialize(means), len(sizes), ids=list(sizes))

    def refine(
        self, start: Segmentation, max_iterations: int
    ) -> tuple[Segmentation, int, bool]:
        """Run up to ``max_iterations`` from ``start``; return the segmentation, iteration count and convergence flag."""
        step_factory = partial(kmeans.RefinementStep, start.as_stored(), max_iterations)
        fitted = self._cohorts(self.vectors(), self.size).run(
            step_factory, start.k + 1, start.centres
        )
        _, metrics = fitted.only()
        return (
            replace(start, centres=fitted.centres),
            metrics["iterations"],
            metrics["at_rest"],
        )

    def score(self, segmentation: Segmentation, ks: Sequence[int]) -> dict:
        """Return ``SilhouetteScoringStep`` metrics for the first k centres of ``segmentation``, for each k in ``ks``."""
        ks = np.array(ks)
        scoring_step = SilhouetteScoringStep(
            segmentation.as_stored()[np.concatenate([np.arange(k) for k in ks])], ks, ks
        )
        cohorts = self._cohorts(self.vectors(), self.size)
        return cohorts.run(
            lambda size, width: scoring_step,
            segmentation.k + int(ks.sum()),
            segmentation.centres,
        ).only()[1]

    def _cohorts(self, vectors: DataFrame, size: int) -> CohortVectors:
        shapes = create_local_df(
            vectors.sparkSession, [(size, self.width)], "size bigint, width bigint"
        )
        return CohortVectors(
            extend(vectors, size=f"{size}L", width=f"{self.width}L"), shapes
        )


def _fit_segmentation(
    cohort: CohortVectors, k: int | None, search: SearchConfig
) -> Segmentation:
    fitted = cohort.run(partial(search.begin, k), search.most_centres(k))
    cluster_count, metrics = fitted.only()
    return Segmentation(
        fitted.centres, cluster_count, metrics["scores"] if metrics else ()
    )


def segment_groups(
    records: DataFrame,
    group_column: str,
    row_id: str,
    k: int | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Prepare and cluster ``records`` with one cohort per ``group_column`` value, all in the same passes.

    ``records`` must contain the arrays ``numbers`` and ``texts``; its other columns are returned with
    ``cluster`` and ``squared_distance``. If ``k`` is omitted, the best k is selected per group,
    groups with fewer than three rows are dropped, and ``feature_count`` and ``scores`` are added.
    A group's labels depend only on its own rows.
    """
    passthrough_columns = [
        name for name in records.columns if name not in ("numbers", "texts")
    ]
    records = extend(
        records,
        cohort=f"coalesce('=' || string({group_column}), '')",
        key=f"xxhash64({row_id})",
        weight="1D",
    )
    *prepared, features = prepare_groups(records)
    vectors, shapes = (frame.where(f"size >= {1 if k else 3}") for frame in prepared)
    is_narrow = f"width <= {DENSE_WIDTH}"
    fit_results = [
        fit_cohorts(
            vectors.where(is_narrow),
            collect_cohort_features(shapes.where(is_narrow), features),
            k,
            search,
        )
    ]
    if not (wide_shapes := shapes.where(f"NOT {is_narrow}")).isEmpty():
        fit_results.append(
            _fit_wide_cohorts(
                CohortVectors(vectors.where(f"NOT {is_narrow}"), wide_shapes), k, search
            )
        )
    centres, scores = zip(*fit_results)
    labelled = assign_nearest_centres(
        vectors, reduce(DataFrame.unionByName, centres), k or kmeans.MAX_K
    )
    if k:
        return labelled.select(*passthrough_columns, "cluster", "squared_distance")
    scored = lookup_join(
        labelled, reduce(DataFrame.unionByName, scores), ["cohort"], "key", like=vectors
    )
    return scored.selectExpr(
        *passthrough_columns,
        "cluster",
        "squared_distance",
        "int(width) AS feature_count",
        "scores",
    )


def _fit_wide_cohorts(
    cohorts: CohortVectors, k: int | None, search: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Fit cohorts with too many categories for dense centres, returning centres and scores like ``fit_cohorts``."""
    fitted = cohorts.run(partial(search.begin, k), search.most_centres(k))
    scores_expr = (
        f"from_json(facts, 'scores array<struct<{SCORES_SCHEMA}>>').scores AS scores"
    )
    return fitted.centres, fitted.facts.selectExpr("cohort", scores_expr)
