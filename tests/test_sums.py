"""Tests that sparse feature sums match dense matrices and serialize to far fewer bytes for rare categories."""

import pickle

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortwise.functions.sums import FeatureSums

FEATURES = [(0, None), (0, "a"), (0, "b"), (1, "a"), (1, "")]
IDS = np.array([0, 3, 2**40])
VALUES = arrays(
    float,
    (len(IDS), len(FEATURES)),
    elements=st.sampled_from([0, 0, 1, 2, 200, 255, 256, -1, 0.5]),
)


@given(
    st.lists(
        st.tuples(
            VALUES, arrays(bool, len(IDS)), st.lists(st.integers(0, 4), unique=True)
        ),
        max_size=4,
    )
)
def test_merged_partial_sums_match_dense_for_any_ids_and_features(parts):
    dense = np.zeros((len(IDS), len(FEATURES)))
    sparse_parts = []
    for values, id_mask, columns in parts:
        index = np.ix_(id_mask, np.array(columns, int))
        dense[index] += values[index]
        sparse_parts.append(
            FeatureSums.of_matrix(
                IDS[id_mask], [FEATURES[column] for column in columns], values[index]
            ).sparse()
        )
    total = FeatureSums.total(list(map(FeatureSums.of_sparse, sparse_parts)), IDS)
    for sums in (total, FeatureSums.of_cells(total.cells())):
        assert np.array_equal(
            sums.at(IDS[::-1], [*FEATURES, (9, "unseen")]),
            np.pad(dense[::-1], [(0, 0), (0, 1)]),
        )
    assert np.array_equal(total.squared_norms(), (dense**2).sum(axis=1))


def test_rare_categories_serialize_to_under_five_percent_of_dense_size():
    assignments = (
        np.random.default_rng(1).integers(5, size=(140, 1, 5_000))
        == np.arange(5)[:, None]
    )
    values = assignments.reshape(700, -1).astype(float)
    sums = FeatureSums.of_matrix(
        np.arange(700), [(0, str(category)) for category in range(5_000)], values
    )
    assert len(pickle.dumps(sums.sparse())) < values.nbytes / 20
