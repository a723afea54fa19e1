"""Persistence for fitted models and cohort statistics, so other jobs can apply them without refitting."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import extend, case_when, text
from cohortwise.operators.features import CohortStatistics
from cohortwise.operators.preparation import Preparation
from cohortwise.operators.rule_learning import LearnedRule, RuleModel
from cohortwise.operators.segmentation import Segmentation, encode_single_cohort
from cohortwise.sources.exports import replace_table
from cohortwise.sources.files import VersionedDocumentStore


def _save_version(spark: SparkSession, path: str, document: object) -> None:
    store = VersionedDocumentStore(spark, path)
    store.add(max(store.numbers(), default=0) + 1, document)


def _load_latest(spark: SparkSession, path: str) -> object:
    store = VersionedDocumentStore(spark, path)
    if not (versions := store.numbers()):
        raise FileNotFoundError(f"Nothing has been saved at {path}.")
    return store.read(versions[-1])


def save_statistics(
    spark: SparkSession, statistics: CohortStatistics, path: str
) -> None:
    _save_version(spark, path, vars(statistics))


def load_statistics(spark: SparkSession, path: str) -> CohortStatistics:
    return CohortStatistics(**_load_latest(spark, path))


def save_rule_model(spark: SparkSession, model: RuleModel, path: str) -> None:
    """Save a new version at ``path`` as one document, so rules and statistics always come from the same cohort."""
    _save_version(
        spark,
        path,
        {
            "statistics": vars(model.statistics),
            "rules": [r._asdict() for r in model.rules],
        },
    )


def load_rule_model(spark: SparkSession, path: str) -> RuleModel:
    document = _load_latest(spark, path)
    return RuleModel(
        CohortStatistics(**document["statistics"]),
        [LearnedRule(**rule) for rule in document["rules"]],
    )


def save_preparation(preparation: Preparation, path: str) -> DataFrame:
    """Write the preparation's feature positions table and return a DataFrame that reads from it."""
    return replace_table(preparation.positions.hint("rebalance"), path)


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    return Preparation.from_positions(spark.read.parquet(path))


def save_centres(segmentation: Segmentation, path: str, **notes: Any) -> None:
    """Save a new version of the centres at ``path``, committing it only after its table is fully written."""
    table_subdir = f"_tables/{uuid.uuid4().hex}"
    replace_table(segmentation.centres.hint("rebalance"), f"{path}/{table_subdir}")
    manifest = {
        "table": table_subdir,
        "k": segmentation.k,
        "ids": segmentation.ids,
        "notes": notes,
    }
    _save_version(segmentation.centres.sparkSession, path, manifest)


def load_centres(spark: SparkSession, path: str) -> tuple[Segmentation, dict[str, Any]]:
    """Load the latest cluster centres at ``path`` and the metadata saved with them."""
    manifest = _load_latest(spark, path)
    centres = spark.read.parquet(f"{path}/{manifest['table']}")
    return (
        Segmentation(centres, manifest["k"], ids=manifest.get("ids", ())),
        manifest["notes"],
    )


@dataclass(frozen=True)
class SegmentModel:
    """Fitted preprocessing and centres, with each cluster's interpretation and size in the training cohort."""

    preparation: Preparation
    segmentation: Segmentation
    interpretations: Mapping[int, str]
    sizes: Mapping[int, int]

    def name_clusters(self, labelled: DataFrame) -> DataFrame:
        branches = (
            (f"cluster = {cluster}", text(name))
            for cluster, name in self.interpretations.items()
        )
        return extend(labelled, interpretation=case_when(branches))

    def place(self, students: DataFrame) -> DataFrame:
        """Predict each student's ``cluster``, with its ``squared_distance`` and ``interpretation``."""
        vectors = encode_single_cohort(
            self.preparation, students, "student_id", outsiders=True
        )
        labelled = self.segmentation.label(vectors)
        return self.name_clusters(
            labelled.select("student_id", "cluster", "squared_distance")
        )

    def save(self, path: str) -> None:
        """Save a new version at ``path``. A single manifest references all its artifacts to keep them consistent."""
        positions_subdir = f"_tables/{uuid.uuid4().hex}"
        save_preparation(self.preparation, f"{path}/{positions_subdir}")
        segments = [
            (cluster, name, self.sizes[cluster])
            for cluster, name in self.interpretations.items()
        ]
        save_centres(
            self.segmentation, path, positions=positions_subdir, segments=segments
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        segmentation, metadata = load_centres(spark, path)
        clusters, names, sizes = zip(*metadata["segments"])
        preparation = load_preparation(spark, f"{path}/{metadata['positions']}")
        return cls(
            preparation,
            segmentation,
            dict(zip(clusters, names)),
            dict(zip(clusters, sizes)),
        )


class SegmentStore:
    """A versioned store of models and their cluster labels. The latest version supersedes all earlier ones.

    A version is committed only after both are fully written, so readers never see labels from a different model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._markers = VersionedDocumentStore(spark, f"{path}/_commits")

    def versions(self) -> list[int]:
        return self._markers.numbers()

    def add(
        self, model: SegmentModel, labelled: DataFrame, trained_on: str | None = None
    ) -> None:
        """Write and commit the next version. ``trained_on`` is any string identifying the training cohort."""
        version = len(self.versions())
        labels = model.name_clusters(
            labelled.select("student_id", "cluster", "squared_distance")
        )
        model.save(f"{self.path}/model/{version}")
        replace_table(labels, f"{self.path}/labels/{version}")
        self._markers.add(version, {"trained_on": trained_on})

    def trained_on(self) -> str | None:
        return self._markers.read(self.versions()[-1])["trained_on"]

    def model(self, version: int = -1) -> SegmentModel:
        return SegmentModel.load(
            self.spark, f"{self.path}/model/{self.versions()[version]}"
        )

    def labels(self, version: int = -1) -> DataFrame:
        """Read each student's stored ``cluster``, ``squared_distance`` and ``interpretation``."""
        return self.spark.read.parquet(f"{self.path}/labels/{self.versions()[version]}")
