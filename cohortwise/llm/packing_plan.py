"""Plans how to pack chunks into sequences, using only the histogram of their lengths (Krell et al., 2021).

A pattern fills a sequence exactly with up to three lengths. There are about capacity**2 / 12 patterns and a good
plan uses few of them, so they are added by column generation: each round prices all patterns against the current
residuals and adds the most promising to the fit. The size of a plan does not depend on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Gradient steps between pricing rounds, and candidate patterns that may be added for each longest length.
_STEPS, _ENTERING = 100, 4
# The fit has converged when a round reduces the loss by less than this fraction, or all residuals are this small.
_LEAST_GAIN, _LEAST_ERROR = 5e-3, 0.05


class PackingLayout(NamedTuple):
    """A group of ``repeats`` sequences with the same ``contents``, given as (length, copies) pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(histogram: np.ndarray) -> list[PackingLayout]:
    """Return layouts with exactly ``histogram[n]`` slots of length n. The capacity is the histogram's last index.

    Rounds the fitted repeats in three ways, packs the leftover chunks, and picks the plan with the fewest sequences.
    Cumulative rounding loses the least, but on small inputs it may use up short chunks that are needed elsewhere.
    """
    patterns, repeats = fit_repeats(histogram)
    roundings = [
        np.diff(np.rint(np.cumsum(repeats)), prepend=0),
        np.floor(repeats),
        np.floor(repeats) - 1,
    ]
    plans = (
        _complete_plan(histogram, patterns, rounded.astype(np.int64))
        for rounded in roundings
    )
    return min(plans, key=lambda layouts: sum(layout.repeats for layout in layouts))


def _complete_plan(
    histogram: np.ndarray, patterns: np.ndarray, rounded_repeats: np.ndarray
) -> list[PackingLayout]:
    """Apply each pattern up to its rounded repeats while chunks remain, then pack the rest by best-fit decreasing."""
    remaining = [0, *histogram[1:].tolist()]
    layouts = []
    for pattern, target_repeats in zip(
        patterns[rounded_repeats > 0].tolist(),
        rounded_repeats[rounded_repeats > 0].tolist(),
    ):
        contents = Counter(filter(None, pattern)).items()
        repeats = min(
            target_repeats,
            *(remaining[length] // copies for length, copies in contents),
        )
        for length, copies in contents:
            remaining[length] -= repeats * copies
        layouts.append(PackingLayout(repeats, tuple(contents)))
    return [
        layout for layout in layouts + best_fit_decreasing(remaining) if layout.repeats
    ]


def enumerate_exact_patterns(histogram: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all patterns made of lengths that occur in the histogram, in one block per longest length.

    Lengths within a pattern are in descending order, and 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    for longest in np.flatnonzero(
        usable & (3 * np.arange(capacity + 1) >= capacity)
    ).tolist():
        remainder = capacity - longest
        middle = np.arange((remainder + 1) // 2, min(remainder, longest) + 1)
        middle = middle[usable[middle] & usable[remainder - middle]]
        yield np.array([np.full(len(middle), longest), middle, remainder - middle]).T


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, longest first, and their repeats, fitted to the histogram by non-negative least squares.

    Each length's squared residual is divided by its number of slots across all patterns, which favours long chunks.
    """
    slot_counts = np.zeros(len(histogram))
    for block in enumerate_exact_patterns(histogram):
        np.add.at(slot_counts, block.ravel(), 1.0)
    weights = np.append(0, (slot_counts[1:] > 0) / slot_counts[1:].clip(min=1))
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    residuals = -histogram.astype(float)
    while np.abs(residuals[weights > 0]).max(initial=0) > _LEAST_ERROR:
        candidates = list(_select_candidate_patterns(histogram, weights * residuals))
        patterns, inverse = np.unique(
            np.concatenate([patterns, *candidates]), axis=0, return_inverse=True
        )
        initial_repeats = np.bincount(inverse[: len(repeats)], repeats, len(patterns))
        previous_loss = weights @ residuals**2
        repeats, residuals = _projected_gradient_descent(
            patterns, initial_repeats, weights, histogram
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
        if weights @ residuals**2 > (1 - _LEAST_GAIN) * previous_loss:
            break
    return patterns[::-1], repeats[::-1]


def _select_candidate_patterns(
    histogram: np.ndarray, length_gradients: np.ndarray
) -> Iterator[np.ndarray]:
    """From each block, yield the pattern that reduces the loss most steeply and a few others that also reduce it."""
    for block in enumerate_exact_patterns(histogram):
        reduced_costs = length_gradients[block].sum(axis=1)
        if len(improving := np.flatnonzero(reduced_costs < 0)):
            yield block[
                [reduced_costs.argmin(), *improving[:: len(improving) // _ENTERING + 1]]
            ]


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    weights: np.ndarray,
    histogram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent with a safe step size per pattern. Return repeats and residuals."""
    slot_lengths = patterns.T.copy()

    def count_by_length(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(slot_lengths.ravel(), np.tile(repeats, 3), len(histogram))

    # Patterns with a length in common split its step size. Those with more repeats need larger updates.
    step_shares = 1 + len(repeats) * repeats / max(repeats.sum(), 1)
    step_sizes = step_shares / (weights * count_by_length(step_shares))[
        slot_lengths
    ].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS):
        gradient = (weights * (count_by_length(lookahead) - histogram))[
            slot_lengths
        ].sum(axis=0)
        repeats, previous = np.maximum(lookahead - step_sizes * gradient, 0), repeats
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats, count_by_length(repeats) - histogram


def best_fit_decreasing(histogram: list[int]) -> list[PackingLayout]:
    """Pack chunks by best-fit decreasing, processing equal-length chunks and identically filled sequences in bulk."""
    capacity = len(histogram) - 1
    layouts_by_free_space: dict[int, list[PackingLayout]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if layouts_by_free_space.get(space)
                ),
                capacity,
            )
            target = (
                layouts_by_free_space[free_space].pop()
                if free_space < capacity
                else PackingLayout(remaining, ())
            )
            copies = min(free_space // length, remaining)
            repeats = min(target.repeats, remaining // copies)
            layouts_by_free_space[free_space - copies * length].append(
                PackingLayout(repeats, (*target.contents, (length, copies)))
            )
            if target.contents and target.repeats > repeats:
                layouts_by_free_space[free_space].append(
                    PackingLayout(target.repeats - repeats, target.contents)
                )
            remaining -= repeats * copies
    return [layout for layouts in layouts_by_free_space.values() for layout in layouts]
