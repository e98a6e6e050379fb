"""Tests for summing per-task vectors."""

import numpy as np
import pyarrow as pa

from hazecast.llm.batches import PACKED_BLOCK_SCHEMA, to_packed_blocks, sum_vectors


def test_packed_vectors_are_compact_and_sum_exactly(spark):
    vector_a, vector_b = np.random.default_rng(0).integers(-(2**14), 2**14, (2, 40_000))
    vector_a[:2] = 2**55, -(2**55)
    blocks = pa.concat_tables(
        [to_packed_blocks(vector_a, 3), to_packed_blocks(vector_b, 1001)]
    )
    assert blocks.nbytes < 2.1 * (len(vector_a) + len(vector_b))
    total = sum_vectors(
        spark.createDataFrame(blocks, PACKED_BLOCK_SCHEMA), len(vector_a)
    )
    np.testing.assert_array_equal(total, 3 * vector_a + 1001 * vector_b)
