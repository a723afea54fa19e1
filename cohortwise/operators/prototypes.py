"""Assigning students to given prototype students, with native expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cohortwise.errors import InputError
from cohortwise.functions.sql import count_true, double, extend, identifier, text, total
from cohortwise.limits import collect_model
from cohortwise.operators.preparation import UNSEEN, Preparation

# Up to this many distances are written out for code generation; more are computed in a loop.
UNROLLED_PROTOTYPES = 24


@dataclass(frozen=True)
class Prototypes:
    """Prototypes as fixed centres: rows of ``prototype_id``, filled numbers, then filled texts.

    A text that no student of the cohort holds has no position, and is null here.
    """

    preparation: Preparation
    centres: Sequence[Row]

    @classmethod
    def encode(cls, prototypes: DataFrame, preparation: Preparation) -> Prototypes:
        slots = preparation.slots.items()
        texts = (
            f"if({slot} = {UNSEEN}, NULL, {identifier(name)})" for name, slot in slots
        )
        columns = ["prototype_id", *map(identifier, preparation.numeric), *texts]
        encoded = preparation.encode(prototypes, "prototype_id").selectExpr(*columns)
        if not (centres := sorted(collect_model(encoded, "prototypes"))):
            raise InputError("There are no prototypes to assign students to.")
        return cls(preparation, centres)

    def with_distances(self, prepared: DataFrame) -> DataFrame:
        """Add ``unseen_count`` and the array of squared ``distances`` to students, as for ``assign``."""
        centres = list(map(self._as_sql, self.centres))
        if len(centres) <= UNROLLED_PROTOTYPES:
            distances = f"array({', '.join(map(self._distance, centres))})"
        else:
            table = ", ".join(f"struct({', '.join(values)})" for values in centres)
            fields = [f"centre.col{index + 1}" for index in range(len(centres[0]))]
            distances = f"transform(array({table}), centre -> {self._distance(fields)})"
        slots = [
            slot for slot in self.preparation.slots.values() if slot in prepared.columns
        ]
        unseen = count_true(f"{slot} = {UNSEEN}" for slot in slots)
        return extend(extend(prepared, unseen_count=unseen), distances=distances)

    def _as_sql(self, centre: Row) -> list[str]:
        """A centre's numbers, its texts and how many it holds; unseen ones match no student's."""
        split = 1 + len(self.preparation.numeric)
        texts = [
            "string(NULL)" if value is None else text(value) for value in centre[split:]
        ]
        held = sum(value is not None for value in centre[split:])
        return [*map(double, centre[1:split]), *texts, str(held)]

    def _distance(self, centre: Sequence[str]) -> str:
        """The squared distance in the feature matrix, without building one-hot vectors.

        Numbers are subtracted before they are scaled, so equal gaps give exactly equal distances.
        Two sets of texts differ in as many positions as they hold, less twice those they share.
        """
        numeric = self.preparation.numeric
        texts = list(map(identifier, self.preparation.categories))
        gaps = [
            f"({identifier(name)} - {value})" for name, value in zip(numeric, centre)
        ]
        weights = [double((row.deviation or 1.0) ** -2) for row in numeric.values()]
        squares = total(
            f"{gap} * {gap} * {weight}" for gap, weight in zip(gaps, weights)
        )
        held = f"{len(texts)} - unseen_count + {centre[-1]}"
        shared = count_true(
            f"{own} <=> {other}" for own, other in zip(texts, centre[len(numeric) :])
        )
        return f"double({squares} + ({held} - 2 * {shared}))"

    def nearest(self, first: int | None = None) -> dict[str, str]:
        """Expressions for the nearest of all centres, or of the ``first`` few by id."""
        distances = "distances" if first is None else f"slice(distances, 1, {first})"
        ids = ", ".join(f"{row.prototype_id}L" for row in self.centres[:first])
        least = f"array_min({distances})"
        place = f"int(array_position({distances}, {least}))"
        return {
            "cluster": f"element_at(array({ids}), {place})",
            "squared_distance": least,
        }

    def assign(self, prepared: DataFrame) -> DataFrame:
        """Add ``cluster``, ``squared_distance`` and ``unseen_count``; the lowest id wins a tie.

        Students of the cohort need only be ``prepared`` by ``Preparation.impute``, which takes no
        join. Others need ``Preparation.encode``, to find their unseen texts.
        """
        return extend(self.with_distances(prepared), **self.nearest())
