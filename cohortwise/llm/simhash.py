"""Near-duplicate detection using SimHash fingerprints and an index of deletion variants.

When split into d // 2 + 1 segments, two fingerprints within Hamming distance d have a segment that differs in
at most one bit. They therefore match on that segment once the right bit is masked as a wildcard. Each fingerprint
is indexed under its 64 single-wildcard variants; an equi-join finds the candidate pairs to compare in full.

Exact duplicates share a fingerprint and are indexed once. A hot bucket (a variant shared by many fingerprints, as
with templated pages) is first linked within small tiles, in linear time. That connects most of its fingerprints,
and a second round compares only pairs that are still in different components. Matching pairs are reduced to
spanning star graphs before they are emitted as rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.limits import Limit
from cohortwise.llm.components import find_component_roots
from cohortwise.llm.hamming import Crowds, HammingLinker
from cohortwise.llm.skew import skew_aware_left_join, sparse_left_join
from cohortwise.llm.tasks import (
    Columns,
    apply_text_kernel,
    release_memory,
    unique_column_name,
    with_struct_fields,
)
from cohortwise.llm.texts import Texts, slice_by_weight
from cohortwise.operators.groups import lookup_join
from cohortwise.workspace import map_partitions, materialize

# Average number of a bucket's fingerprints collected into one row (a tile) in the first round.
TILE_ROWS = Limit("spark.cohortwise.llm.tileRows", 256)

SEED = 42
# A bucket with more fingerprints than this is treated as hot.
_SMALL_BUCKET_SIZE = 8
_FINGERPRINTS_PER_TASK = 20_000
_MEMBER_BATCH_SIZE = 2**18
_BUCKET_KEYS = ["wildcard", "variant"]
_MEMBER_TYPE = pa.struct({"fingerprint": pa.int64(), "label": pa.int64()})


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle`` words joined by a space, with A-Z lowercased, and is weighted by its frequency.
    A shorter text forms a single shingle. A null text, or one without words, has the fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_struct_fields(
        docs,
        apply_text_kernel(partial(_compute_fingerprints, shingle), "fingerprint long"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping all other columns.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    id in the connected component. Texts without words are linked like any others. A row with a null id can connect
    other rows but never supplies the id, so ``component_id`` is null only if all ids in the component are null.

    Duplicate rows are preserved. Long texts are processed in full, in chunks. Empty input gives empty
    output, and other columns do not affect the result.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle).select("doc_id", "fingerprint")
    )
    representatives = _select_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    component_id = F.coalesce("leader", "doc_id").alias("component_id")
    return skew_aware_left_join(fingerprints, representatives, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and among rows with
    the same id and text an arbitrary one is kept. Only those exact duplicates always require a shuffle.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprints = materialize(
        with_fingerprints(docs, shingle).select(
            row_key.alias("identity"), "fingerprint"
        )
    )
    key_col = unique_column_name(docs, "identity")
    action_col = unique_column_name(docs, "fate")
    clustered = skew_aware_left_join(
        fingerprints,
        _select_representatives(fingerprints, F.col("identity"), max_distance),
        ["fingerprint"],
    ).where("leader IS NOT NULL")
    actions = F.expr(
        "CASE WHEN any(identity != leader) THEN 'goes' WHEN count(*) > 1 THEN 'repeats' END"
    ).alias(action_col)
    actions = materialize(
        clustered.groupBy(F.col("identity").alias(key_col)).agg(actions).dropna()
    )
    flagged = sparse_left_join(
        docs.withColumn(key_col, row_key),
        actions,
        key_col,
        like=fingerprints.select(F.col("identity").alias(key_col)),
    )
    deduplicated = flagged.where(F.isnull(action_col))
    if not (duplicate_keys := actions.where(F.col(action_col) == "repeats")).isEmpty():
        exact_duplicates = sparse_left_join(
            docs.withColumn(key_col, row_key), duplicate_keys, key_col
        ).where(F.isnotnull(action_col))
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col, action_col)


def _select_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each fingerprint to the minimum ``sort_key`` in its component, omitting single-row components."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("rows")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    roots = roots.union(roots.select("root", "root").distinct())
    clustered = distinct_fingerprints.join(roots, "fingerprint", "left").where(
        "rows > 1 OR root IS NOT NULL"
    )
    clustered = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        clustered.groupBy("root").agg(F.min("own").alias("leader"))
    )
    return materialize(
        skew_aware_left_join(clustered, representatives, ["root"]).select(
            "fingerprint", "leader"
        )
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return edges that form the same connected components as linking all pairs within ``max_distance`` would.

    Comparisons made in hot buckets are counted in the ``comparisons`` accumulator, if given.
    """
    spark = distinct_fingerprints.sparkSession
    tile_rows = TILE_ROWS.get(distinct_fingerprints.sparkSession)
    masks = _variant_masks(max_distance).view(np.int64).tolist()
    variants = F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    ).alias(*_BUCKET_KEYS)
    # Each fingerprint explodes into 64 index rows, so partitions must be far smaller than the input size suggests.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        distinct_fingerprints.count() // _FINGERPRINTS_PER_TASK,
    )
    fingerprints = distinct_fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    index = fingerprints.select("fingerprint", variants)
    hot_buckets = (
        index.groupBy(_BUCKET_KEYS).count().where(F.col("count") > _SMALL_BUCKET_SIZE)
    )
    hot_buckets = materialize(
        hot_buckets.select(
            *_BUCKET_KEYS, F.ceil(F.col("count") / tile_rows).alias("tiles")
        )
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        return map_partitions(
            candidates,
            partial(_verify_candidates, max_distance, comparisons),
            "node long, parent long",
        )

    small_bucket_rows = lookup_join(
        index, hot_buckets, _BUCKET_KEYS, "fingerprint", "left_anti"
    )
    pairs = (
        small_bucket_rows.toDF("node", *_BUCKET_KEYS)
        .hint("merge")
        .join(small_bucket_rows.toDF("parent", *_BUCKET_KEYS), _BUCKET_KEYS)
    )
    matched_pairs = pairs.where(
        f"node > parent AND bit_count(node ^ parent) <= {max_distance}"
    ).select("node", "parent")
    members = lookup_join(
        index, hot_buckets, _BUCKET_KEYS, "fingerprint", "inner"
    ).withColumn("label", F.col("fingerprint"))
    edges = matched_pairs.union(
        build_edges(_intra_tile_candidates(members, max_distance))
    )
    if (
        multi_tile_buckets := hot_buckets.where("tiles > 1").select(_BUCKET_KEYS)
    ).isEmpty():
        return edges

    roots = find_component_roots(edges).toDF("node", "parent")
    labelled = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    labelled = labelled.select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("label"), variants
    )
    members = materialize(
        lookup_join(labelled, multi_tile_buckets, _BUCKET_KEYS, "fingerprint", "inner")
    )
    return roots.union(
        build_edges(
            _cross_label_candidates(members, tile_rows**2, max_distance).repartition(
                num_partitions
            )
        )
    )


def _group_into_tiles(members: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition each key's fingerprints into ``tiles`` tiles and collect each tile into one row."""
    members = members.withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint", *keys), "tiles")
    )
    # Force a shuffle; Spark would otherwise reuse the join's partitioning and keep a bucket's tiles in one partition.
    members = members.withColumn("spread", F.xxhash64(*keys, "tile")).repartition(
        "spread"
    )
    member_list = F.collect_list(F.struct("fingerprint", "label")).alias("members")
    return members.groupBy("spread", *keys, "tile").agg(member_list).drop("spread")


def _is_segment_start(max_distance: int) -> Column:
    """Check whether the wildcard is the first bit of its segment.

    Fingerprints in a bucket that agree on the wildcard bit share all variants of that segment, so they are
    compared only under the first.
    """
    return F.col("wildcard").isin(_segment_bounds(max_distance))


def _intra_tile_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per tile, with ``members`` to compare against ``others``, or with each other if that is null."""
    is_segment_start = _is_segment_start(max_distance)
    zeros, ones = (
        F.expr(f"filter(members, each -> getbit(each.fingerprint, wildcard) = {bit})")
        for bit in (0, 1)
    )
    candidate_cols = F.when(is_segment_start, F.col("members")).otherwise(zeros).alias(
        "members"
    ), F.when(~is_segment_start, ones).alias("others")
    return _group_into_tiles(members, _BUCKET_KEYS).select(*candidate_cols)


def _cross_label_candidates(
    members: DataFrame, tile_rows: int, max_distance: int
) -> DataFrame:
    """Return ``members``/``others`` candidate rows that cover all pairs with different labels in each bucket.

    Tiles of a bucket's most frequent label are already connected, so they are not compared with each other.
    """
    label_counts = members.groupBy(*_BUCKET_KEYS, "label").count().groupBy(_BUCKET_KEYS)
    label_stats = label_counts.agg(
        F.max(F.struct("count", "label")).label.alias("commonest"),
        F.count("*").alias("labels"),
    )
    members = lookup_join(
        members,
        materialize(label_stats.where("labels > 1")),
        _BUCKET_KEYS,
        "fingerprint",
        "inner",
    )
    members = members.selectExpr(
        "*", "getbit(fingerprint, wildcard) AS side", "label = commonest AS joined"
    )
    group_keys = [*_BUCKET_KEYS, "side", "joined"]
    tile_counts = materialize(
        members.groupBy(group_keys).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    )
    tile_id = F.struct(*group_keys, "tile").alias("name")
    tiles = materialize(
        _group_into_tiles(
            lookup_join(members, tile_counts, group_keys, "fingerprint", "inner"),
            group_keys,
        ).select(tile_id, "members")
    )

    tile_ids = tile_counts.withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    ).select(*_BUCKET_KEYS, tile_id)
    tile_pairs = tile_ids.toDF(*_BUCKET_KEYS, "one").join(
        tile_ids.toDF(*_BUCKET_KEYS, "other"), _BUCKET_KEYS
    )
    tile_pairs = tile_pairs.where("one <= other AND NOT (one.joined AND other.joined)")
    tile_pairs = tile_pairs.where(
        _is_segment_start(max_distance) | (F.col("one.side") != F.col("other.side"))
    )
    tile_pairs = tile_pairs.join(tiles.toDF("one", "members"), "one").join(
        tiles.toDF("other", "others"), "other"
    )
    return tile_pairs.selectExpr("members", "if(one = other, NULL, others) AS others")


def _segment_bounds(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [64 * i // num_segments for i in range(num_segments + 1)]


def _variant_masks(max_distance: int) -> np.ndarray:
    """Return one mask per bit, selecting the other bits of its segment."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    segments = pairwise(_segment_bounds(max_distance))
    masks = [
        (1 << high) - (1 << low) - (1 << bit)
        for low, high in segments
        for bit in range(low, high)
    ]
    return np.array(masks, np.uint64)


def _verify_candidates(
    max_distance: int,
    comparisons: Accumulator | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield edges between labels by comparing each row's ``members`` with ``others``, or each other if that is null."""
    for batch in batches:
        sizes = np.array(
            [column.value_lengths().fill_null(0).to_numpy() for column in batch.columns]
        )
        has_others = batch["others"].is_valid().to_numpy(zero_copy_only=False)
        for row_slice in slice_by_weight(sizes.sum(axis=0), _MEMBER_BATCH_SIZE):
            member_rows, other_rows = (
                np.repeat(np.arange(len(lengths)), lengths)
                for lengths in sizes[:, row_slice]
            )
            sides = np.append(
                2 * has_others[row_slice][member_rows], np.full(len(other_rows), 3)
            )
            all_members = pa.concat_arrays(
                [
                    column[row_slice].flatten().cast(_MEMBER_TYPE)
                    for column in batch.columns
                ]
            )
            linker = HammingLinker(
                *(field.to_numpy() for field in all_members.flatten()), max_distance
            )
            linker.connect(
                Crowds(
                    np.arange(len(all_members)),
                    np.append(member_rows, other_rows),
                    sides,
                )
            )
            if comparisons is not None:
                comparisons.add(linker.comparisons)
            yield pa.record_batch(list(linker.links()), names=["node", "parent"])
        release_memory()


def _compute_fingerprints(shingle: int, texts: Texts) -> Columns:
    bit_counts = np.zeros((64, len(texts)), np.uint64)
    shingle_counts = np.zeros(len(texts), np.int64)
    for chunk in texts.stretches(overlap=shingle - 1):
        words = chunk.texts.lower().words()
        starts, lengths = words.windows(shingle)
        hashes = map(
            xxhash.xxh64_intdigest, words.phrases(starts, lengths), repeat(SEED)
        )
        hashes = np.fromiter(hashes, np.uint64, len(starts))
        bounds = np.searchsorted(starts, words.bounds)
        nonempty_rows = np.flatnonzero(words.counts)
        shingle_counts[chunk.rows] += np.diff(bounds)
        for bit in range(64):
            bit_counts[bit, chunk.rows.start + nonempty_rows] += np.add.reduceat(
                hashes >> bit & 1, bounds[nonempty_rows]
            )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > shingle_counts, axis=0, bitorder="little"
        )
        .T.copy()
        .view("<i8")
        .ravel()
    }
