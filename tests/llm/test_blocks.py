from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tracelake.llm.blocks import (
    KEY_BITS,
    _pack_columns,
    _unpack_columns,
    count_keys,
    pack_blocks,
    read_block,
    read_key_counts,
)


@pytest.mark.parametrize("fan_out", [3, 6, 100])
def test_key_counts_are_independent_of_fan_out(spark, monkeypatch, fan_out):
    def read_keys(row):
        return np.frombuffer(read_block(row)[0], np.int64)

    monkeypatch.setattr("tracelake.llm.blocks.FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    key_pool = rng.integers(2**KEY_BITS, size=3000)
    key_pool[:1000] = key_pool[0]
    key_arrays = [
        rng.choice(key_pool, size) for size in [0, *rng.integers(200, size=60)]
    ]
    contents = [(i, keys.tobytes()) for i, keys in enumerate(key_arrays)]
    blocks = pack_blocks(
        spark.createDataFrame(contents, "id long, content binary"), 1000
    )

    counts = count_keys(
        blocks, read_keys, bytes_per_key=8, range_keys=blocks.size // 8 // 24
    )
    rows = blocks.table.join(counts.by_block(), "block", "left").toArrow().to_pylist()
    expected = Counter(np.concatenate(key_arrays).tolist())
    assert len(counts.sizes) >= 24
    assert len(rows) == blocks.count
    for row in rows:
        assert read_key_counts(row, read_keys(row)).tolist() == [
            expected[key] for key in read_keys(row)
        ]
        assert len(row["replies"] or ()) <= fan_out


@given(
    arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(0, 200))),
    st.integers(0, 4),
)
def test_column_packing_round_trips_any_integers(columns, num_sorted):
    columns[:num_sorted].sort()
    assert np.array_equal(_unpack_columns(_pack_columns(columns)), columns)
