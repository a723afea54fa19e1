"""Run k-means with restarts on any number of low-dimensional cohorts at once, using iterative grouped aggregations.

All state lives in a DataFrame with one row per run, keyed by (cohort, k, start). In each iteration, every block
assigns its rows to the centres of its cohort's runs, and Spark aggregates the partial sums by run. A window function
then finds the best runs and prunes those that converged to a worse inertia. Only counts are collected to the driver,
and converged cohorts are excluded from later iterations.

For a small cohort, the centres of all runs are larger than the data: 700 centres for a class of 30. Such a cohort
fits in one block and has no partial sums to merge, so the same iterations run locally on that block.
"""

from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.centres import (
    ArgmaxSelector,
    find_farthest_rows,
    compute_cluster_totals,
    centroid_set_offsets,
    score_and_sample_candidates,
)
from cohortwise.functions.lists import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
)
from cohortwise.functions.sql import double, extend, aliased_columns
from cohortwise.functions.vectors import (
    ROUNDING_TOLERANCE,
    FeatureBlock,
    augment_points,
    squared_norms,
)
from cohortwise.operators.cohort_blocks import (
    PLACE,
    CohortBlocks,
    pack_blocks,
    vector_max_expr,
    vector_sum_expr,
)
from cohortwise.operators.grouped_silhouette import block_silhouettes, mean_silhouettes
from cohortwise.operators.kmeans import (
    INERTIA_TIE_RATIO,
    MAX_K,
    SearchConfig,
    argmin_with_tolerance,
)
from cohortwise.workspace import materialize, materialize_without_stats

# Iterations between checkpoints. Converged cohorts are only removed at a checkpoint.
ROUNDS_PER_CHECKPOINT = 4
# Single-block cohorts with at most this many rows are fitted locally, to avoid shuffling their runs.
SMALL_COHORT_ROWS = 2_000

# A candidate row, serialized by ``FeatureBlock.records``, and its sampling key. The highest key is selected.
_CLAIM = "struct<claim: double, point: binary>"
_START = f"start int, seeds array<binary>, candidates array<binary>, inertias array<double>, draws array<{_CLAIM}>"
# A run's next centres are its sums divided by its sizes. The inertia is measured against the previous centres.
_RUN = f"""k int, start int, sizes array<double>, sums array<array<double>>, farthest {_CLAIM},
    inertia double, norms double"""
# Each block of a cohort checks convergence on its own copy of these totals, so all must be summed in the same order.
_RUN_TOTALS = {
    "sizes": vector_sum_expr("sizes"),
    "sums": vector_sum_expr("sums", depth=2),
    "farthest": "max(farthest)",
    "inertia": vector_sum_expr("inertia", depth=0),
    "norms": vector_sum_expr("norms", depth=0),
}
_INERTIA_ABOUT_MEANS = """aggregate(
    zip_with(sums, sizes, (sum, size) -> try_divide(aggregate(sum, 0D, (total, value) -> total + value * value), size)),
    norms, (rest, explained) -> rest - coalesce(explained, 0D))"""
_RIVALS = f"PARTITION BY {', '.join(PLACE)}, k"
_CLUSTERING = "k int, centres array<array<double>>, sizes array<double>, inertia double, silhouette_score double"
_OUT_OF_REACH = 1e300


def fit_cohorts(
    vectors: DataFrame, cohorts: DataFrame, k: int | None, search: SearchConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Fit ``k`` centres to each cohort of prepared ``vectors``, or select k by silhouette score if ``k`` is None.

    ``cohorts`` is the output of ``collect_cohort_features`` for ``vectors``. Returns the centres as rows of
    (cohort, cluster, source, category, value) and, if k was selected automatically, each cohort's ``scores``.
    A cohort with fewer than k distinct vectors gets fewer centres.
    """
    packed = pack_blocks(vectors, cohorts)
    ks = f"array({k})" if k else f"sequence(2, int(least({MAX_K}, size - 1)))"
    cohort_ks = cohorts.selectExpr("cohort", f"{ks} AS ks")
    is_small = f"(parts = 1 AND size <= {SMALL_COHORT_ROWS})"
    with CohortBlocks.holding(packed.where(is_small)) as blocks:
        replicated = blocks.send(
            cohorts.where(is_small).selectExpr("cohort", "parts", f"{ks} AS ks")
        )
        lots = [search.lots(step, k or MAX_K) for step in range((k or MAX_K) + 1)]
        fitted = blocks.visit(
            replicated, partial(_fit_block, search, lots, not k), _CLUSTERING, []
        )
        best = materialize(fitted.drop("part", "parts"))
    if not (large_cohorts := cohorts.where(f"NOT {is_small}")).isEmpty():
        with CohortBlocks.holding(packed := packed.where(f"NOT {is_small}")) as blocks:
            seeds = _init_centres(blocks, large_cohorts, k or MAX_K, search).join(
                cohort_ks, "cohort"
            )
            fitted = _summarize_runs(blocks, _run_lloyd(blocks, packed, seeds, search))
            if not k:
                fitted = materialize(
                    fitted.join(
                        mean_silhouettes(blocks, fitted), ["cohort", "k"], "left"
                    )
                )
        best = best.unionByName(fitted, allowMissingColumns=True)
    if not k:
        best = _select_best_by_silhouette(best)
    return _explode_centres(best.join(cohorts.hint("merge"), "cohort")), (
        None if k else best.select("cohort", "scores")
    )


def _init_centres(
    blocks: CohortBlocks, cohorts: DataFrame, count: int, search: SearchConfig
) -> DataFrame:
    """Pick ``count`` ``seeds`` per cohort and restart with greedy k-means++. The first k initialize k clusters."""
    empty_arrays = [
        f"CAST(array() AS array<binary>) AS {name}" for name in ("seeds", "candidates")
    ]
    starts = cohorts.selectExpr(
        "cohort",
        "parts",
        f"explode(sequence(0, {search.starts - 1})) AS start",
        *empty_arrays,
    )
    passthrough = {name: f"first({name})" for name in ("seeds", "candidates")}
    replicated = blocks.send(starts)
    is_min = f"transform(inertias, each -> each <= array_min(inertias) * {double(INERTIA_TIE_RATIO)})"
    best = f"int(array_position({is_min}, true))"
    for step in range(count + 1):
        lots = search.lots(step, count)
        partials = blocks.visit(
            replicated, partial(_evaluate_seed_candidates, lots), _START, ["start"]
        )
        totals = blocks.total(
            partials,
            ["start"],
            **passthrough,
            inertias=vector_sum_expr("inertias"),
            draws=vector_max_expr("draws"),
        )
        sampled = f"slice(draws.point, 1 + ({best} - 1) * {lots.shape[1]}, {lots.shape[1]}) AS candidates"
        replicated = totals.selectExpr(
            *PLACE,
            "start",
            f"concat(seeds, slice(candidates, {best}, 1)) AS seeds",
            sampled,
        )
        if step and (count - step) % ROUNDS_PER_CHECKPOINT == 0:
            replicated = blocks.send(
                starts := materialize_without_stats(replicated.where("part = 0"))
            )
    return starts.select("cohort", "parts", "start", "seeds")


def _run_lloyd(
    blocks: CohortBlocks, packed: DataFrame, seeds: DataFrame, search: SearchConfig
) -> DataFrame:
    """Run Lloyd's algorithm to convergence or the iteration limit. Return the lowest-inertia run per cohort and k."""
    finished, runs = [], seeds
    with ExitStack() as stack:
        for iteration in range(0, search.max_iterations, ROUNDS_PER_CHECKPOINT):
            replicated, remaining = blocks.send(runs), search.max_iterations - iteration
            for _ in range(min(ROUNDS_PER_CHECKPOINT, remaining)):
                replicated = _prune_runs(
                    _run_lloyd_iteration(blocks, replicated), search
                )
            is_active = f"{remaining > ROUNDS_PER_CHECKPOINT} AND bool_or(moving) OVER ({_RIVALS})"
            checkpoint = materialize_without_stats(
                extend(replicated.where("part = 0"), contested=is_active)
            )
            finished.append(checkpoint.where("leads AND NOT contested"))
            active_cohorts = (
                (runs := checkpoint.where("contested"))
                .select("cohort", "parts")
                .distinct()
            )
            if not (
                num_active_blocks := active_cohorts.selectExpr("sum(parts)").first()[0]
            ):
                break
            if (
                blocks.count > 2 * num_active_blocks
                and blocks.bundles > 2 * blocks.tasks
            ):
                blocks = stack.enter_context(
                    CohortBlocks.holding(
                        packed.join(active_cohorts, "cohort", "left_semi")
                    )
                )
    return materialize(reduce(DataFrame.union, finished).hint("rebalance"))


def _run_lloyd_iteration(blocks: CohortBlocks, replicated: DataFrame) -> DataFrame:
    """Advance the runs by one assignment step. In the first iteration, each restart is sent once for all its ``ks``."""
    kernel, sort_keys = (
        (_assign_to_seeds, ["start"])
        if "seeds" in replicated.columns
        else (_assign_to_means, ["k", "start"])
    )
    return blocks.total(
        blocks.visit(replicated, kernel, _RUN, sort_keys), ["k", "start"], **_RUN_TOTALS
    )


def _prune_runs(replicated: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep the unconverged runs (``moving``) and the lowest-inertia run for each k (``leads``)."""
    # Rank in single precision so that inertias differing only by rounding error tie.
    rank = f"row_number() OVER ({_RIVALS} ORDER BY float(inertia), start)"
    runs = replicated.selectExpr(
        "*", f"inertia - {_INERTIA_ABOUT_MEANS} AS gain", f"{rank} = 1 AS leads"
    )
    tolerance = (
        f"if(leads, {double(search.least_leading_gain)}, {double(search.least_gain)})"
    )
    is_improving = (
        f"gain > {tolerance} * inertia + {double(ROUNDING_TOLERANCE)} * (1 + norms)"
    )
    runs = runs.selectExpr(
        "*", f"{is_improving} OR inertia > 0 AND array_contains(sizes, 0D) AS moving"
    )
    return runs.where("moving OR leads")


def _summarize_runs(blocks: CohortBlocks, runs: DataFrame) -> DataFrame:
    """Return the ``centres`` and ``sizes`` of each run's non-empty clusters, and the ``inertia`` about their means."""
    runs = extend(runs, farthest=f"CAST(NULL AS {_CLAIM})")
    means = "zip_with(sums, sizes, (sum, size) -> transform(sum, value -> try_divide(value, size))) AS means"
    totals = _run_lloyd_iteration(blocks, blocks.send(runs)).where("part = 0")
    columns = aliased_columns(
        centres="filter(means, (mean, cluster) -> sizes[cluster] > 0)",
        sizes="array_remove(sizes, 0D)",
        inertia=f"least(inertia, greatest({_INERTIA_ABOUT_MEANS}, 0D))",
    )
    joined = totals.join(runs.selectExpr("cohort", "k", means), ["cohort", "k"])
    return materialize(joined.select("cohort", "k", *columns))


def _select_best_by_silhouette(scored: DataFrame) -> DataFrame:
    """Return each cohort's ``centres`` with the highest silhouette (smallest k on a tie) and the ``scores`` per k."""
    rank = "row_number() OVER (PARTITION BY cohort ORDER BY silhouette_score DESC NULLS LAST, k)"
    scores = "sort_array(collect_list(struct(k, size(sizes) AS occupied, inertia, silhouette_score, chosen)))"
    by_cohort = extend(scored, chosen=f"{rank} = 1").groupBy("cohort")
    return materialize(
        by_cohort.agg(
            *aliased_columns(centres="max_by(centres, chosen)", scores=scores)
        )
    )


def _explode_centres(fitted: DataFrame) -> DataFrame:
    """Explode dense ``centres`` into rows. Zeros are omitted, but every cluster gets a sentinel row with source -1."""
    to_entry = "(feature, value) -> struct(feature.source AS source, feature.category AS category, value AS value)"
    sentinel = "struct(-1 AS source, string(NULL) AS category, 0D AS value)"
    entries = f"concat(array({sentinel}), filter(zip_with(features, centre, {to_entry}), cell -> cell.value != 0))"
    clusters = fitted.selectExpr(
        "cohort", "features", "posexplode(centres) AS (cluster, centre)"
    )
    return clusters.selectExpr("cohort", "cluster", f"inline({entries})")


def _pack_sampling_keys(
    block: FeatureBlock, selector: ArgmaxSelector
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [selector.claims.ravel(), block.records(selector.rows.ravel())],
        ["claim", "point"],
    )


def _evaluate_seed_candidates(
    lots: np.ndarray, block: FeatureBlock, starts: pa.RecordBatch
) -> dict:
    """For each candidate seed, compute the block's partial inertia and its top sampling keys for the next draws."""
    passthrough = {name: starts[name] for name in ("seeds", "candidates")}
    seeds, candidates = (
        _to_dense_points(block, record_lists) for record_lists in passthrough.values()
    )
    targets = augment_points(np.vstack(np.hstack([seeds, candidates])))
    inertias, selector = score_and_sample_candidates(
        block, targets, seeds.shape[1], lots
    )
    draws = to_list_array(
        _pack_sampling_keys(block, selector),
        np.full(len(starts), selector.rows[0].size),
    )
    return {
        "start": starts["start"],
        **passthrough,
        "inertias": matrix_to_list_array(inertias),
        "draws": draws,
    }


def _to_dense_points(block: FeatureBlock, record_lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists of records to a dense array indexed by (list, position, feature)."""
    return block.expand(record_lists.flatten()).reshape(
        len(record_lists), len(record_lists[0]), len(block.features)
    )


def _assign_to_seeds(block: FeatureBlock, starts: pa.RecordBatch) -> dict:
    seeds = _to_dense_points(block, starts["seeds"])
    ks = starts["ks"][0].values.to_numpy()
    seed_indices = np.arange(len(seeds) * seeds.shape[1]).reshape(len(seeds), -1)
    centres = augment_points(np.vstack(seeds))[
        np.concatenate([seed_indices[:, :k].ravel() for k in ks])
    ]
    return _assign_to_centres(
        block,
        centres,
        np.repeat(ks, len(starts)),
        np.tile(starts["start"].to_numpy(), len(ks)),
    )


def _assign_to_means(block: FeatureBlock, runs: pa.RecordBatch) -> dict:
    return _assign_to_centres(
        block,
        _compute_centres(block, runs),
        runs["k"].to_numpy(),
        runs["start"].to_numpy(),
    )


def _assign_to_centres(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray, starts: np.ndarray
) -> dict:
    """Compute the block's partial sums for each run, plus the farthest row for runs with an empty cluster."""
    sums, (sizes, costs, norms) = compute_cluster_totals(block, centres, ks)
    offsets = centroid_set_offsets(ks)
    has_empty = np.logical_or.reduceat(sizes == 0, offsets)
    farthest = pa.nulls(
        len(ks), pa.struct({"claim": pa.float64(), "point": pa.binary()})
    )
    if has_empty.any():
        selector = find_farthest_rows(
            block, centres[np.repeat(has_empty, ks)], ks[has_empty]
        )
        farthest = _pack_sampling_keys(block, selector).take(
            pa.array(has_empty.cumsum() - 1, mask=~has_empty)
        )
    return {
        "k": ks,
        "start": starts,
        "sizes": to_list_array(sizes, ks),
        "sums": to_list_array(matrix_to_list_array(sums), ks),
        "farthest": farthest,
        "inertia": np.add.reduceat(costs, offsets),
        "norms": np.add.reduceat(norms, offsets),
    }


def _compute_centres(block: FeatureBlock, runs: pa.RecordBatch) -> np.ndarray:
    """Compute the cluster means, relocating each run's first empty cluster to the run's farthest row.

    Any other empty clusters are left for later iterations.
    """
    sizes = runs["sizes"].flatten().to_numpy()
    has_centre = sizes > 0
    means = (
        list_array_to_matrix(runs["sums"].flatten(), len(block.features))
        / np.where(has_centre, sizes, 1)[:, None]
    )
    empty_clusters = np.flatnonzero(~has_centre)
    run_indices, first_empty = np.unique(
        runs["sizes"].value_parent_indices().to_numpy()[empty_clusters],
        return_index=True,
    )
    _, points = runs["farthest"].take(run_indices).flatten()
    relocated = empty_clusters[first_empty][
        points.is_valid().to_numpy(zero_copy_only=False)
    ]
    means[relocated], has_centre[relocated] = block.expand(points.drop_null()), True
    return _build_distance_targets(means, has_centre)


def _fit_block(
    search: SearchConfig,
    lots: list[np.ndarray],
    scoring: bool,
    block: FeatureBlock,
    cohort: pa.RecordBatch,
) -> dict:
    """Fit a single-block cohort locally. Return the ``_summarize_runs`` columns, with silhouettes if ``scoring``."""
    ks = cohort["ks"][0].values.to_numpy()
    rows = block.extended(slice(None))[:, :-2]
    seeds = _init_block_centres(block, augment_points(rows), lots)
    initial_means = rows[np.concatenate([seeds[:, :k].ravel() for k in ks])]
    means, has_centre = _run_block_lloyd(
        block, rows, initial_means, np.repeat(ks, search.starts), search
    )
    _, sizes, (inertias, _, updated_inertias) = _run_block_iteration(
        block, _build_distance_targets(means, has_centre), ks
    )
    counts = np.add.reduceat(sizes > 0, centroid_set_offsets(ks), dtype=int)
    means, sizes = means[sizes > 0], sizes[sizes > 0]
    scores = (
        block_silhouettes(block, augment_points(means), counts, sizes)
        if scoring
        else np.full(len(ks), np.nan)
    )
    return {
        "k": ks,
        "centres": to_list_array(matrix_to_list_array(means), counts),
        "sizes": to_list_array(sizes, counts),
        "inertia": np.minimum(inertias, updated_inertias.clip(0)),
        "silhouette_score": pa.array(scores, mask=np.isnan(scores)),
    }


def _init_block_centres(
    block: FeatureBlock, targets: np.ndarray, lots: list[np.ndarray]
) -> np.ndarray:
    """Run the local equivalent of ``_init_centres``. Return row indices as a (start, seed) array."""
    starts = np.arange(len(lots[0]))
    seeds = candidates = np.empty((len(starts), 0), int)
    for step, step_lots in enumerate(lots):
        inertias, selector = score_and_sample_candidates(
            block,
            targets[np.hstack([seeds, candidates]).ravel()],
            seeds.shape[1],
            step_lots,
        )
        best = argmin_with_tolerance(inertias)
        if step:
            seeds = np.hstack([seeds, candidates[starts, best, None]])
        candidates = selector.rows[starts, best]
    return seeds


def _run_block_lloyd(
    block: FeatureBlock,
    rows: np.ndarray,
    means: np.ndarray,
    ks: np.ndarray,
    search: SearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the local equivalent of ``_run_lloyd`` and ``_prune_runs``.

    Returns the means of the best run for each k, and a mask of the non-empty clusters.
    """
    finished = {}
    has_centre = np.ones(len(means), bool)
    for iteration in range(1, search.max_iterations + 1):
        centres = _build_distance_targets(means, has_centre)
        offsets = centroid_set_offsets(ks)
        means, sizes, (inertias, norms, updated_inertias) = _run_block_iteration(
            block, centres, ks
        )
        has_centre = sizes > 0
        is_best = np.zeros(len(ks), bool)
        is_best[
            np.lexsort([inertias.astype(np.float32), ks])[np.diff(ks, prepend=0) > 0]
        ] = True
        tolerances = np.where(is_best, search.least_leading_gain, search.least_gain)
        has_empty = ~np.logical_and.reduceat(has_centre, offsets)
        is_improving = (
            inertias - updated_inertias
            > tolerances * inertias + ROUNDING_TOLERANCE * (1 + norms)
        )
        unconverged = is_improving | (inertias > 0) & has_empty
        keep_mask = unconverged | is_best
        if iteration % ROUNDS_PER_CHECKPOINT == 0 or iteration == search.max_iterations:
            keep_mask &= np.isin(ks, ks[unconverged]) & (
                iteration < search.max_iterations
            )
            for offset, k in zip(
                offsets[is_best & ~keep_mask], ks[is_best & ~keep_mask]
            ):
                finished[k] = (
                    means[offset : offset + k],
                    has_centre[offset : offset + k],
                )
        if not keep_mask.any():
            break
        if (needs_relocation := has_empty & keep_mask).any():
            empty_clusters = np.flatnonzero(~has_centre)
            relocated = empty_clusters[
                empty_clusters.searchsorted(offsets[needs_relocation])
            ]
            farthest = find_farthest_rows(
                block, centres[np.repeat(needs_relocation, ks)], ks[needs_relocation]
            )
            means[relocated], has_centre[relocated] = rows[farthest.rows], True
        means = means[np.repeat(keep_mask, ks)]
        has_centre = has_centre[np.repeat(keep_mask, ks)]
        ks = ks[keep_mask]
    means, has_centre = zip(*(finished[k] for k in sorted(finished)))
    return np.vstack(means), np.concatenate(has_centre)


def _run_block_iteration(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated means and sizes, and each run's inertia, total squared norm and inertia about the new means."""
    sums, (sizes, costs, norms) = compute_cluster_totals(block, centres, ks)
    safe_sizes = np.where(sizes > 0, sizes, 1)
    totals = np.add.reduceat(
        [costs, norms, norms - squared_norms(sums) / safe_sizes],
        centroid_set_offsets(ks),
        axis=1,
    )
    return sums / safe_sizes[:, None], sizes, totals


def _build_distance_targets(means: np.ndarray, has_centre: np.ndarray) -> np.ndarray:
    return augment_points(
        means, np.where(has_centre, squared_norms(means), _OUT_OF_REACH)
    )
