"""Tests for varint and fixed-width binary encoding of integers."""

import numpy as np

from freshet.llm.binary import pack_fixed, pack_varints, unpack_varints


def test_varints_use_one_byte_per_seven_bits():
    values = np.array([0, 127, 128, 300, 2**14 - 1, 2**14, 2**53])
    packed = pack_varints(values, np.arange(len(values) + 1)).to_pylist()
    assert [len(value) for value in packed] == [1, 1, 2, 2, 2, 3, 8]
    assert packed[3] == b"\xac\x02"


def test_segments_round_trip_individually_and_concatenated():
    rng = np.random.default_rng(0)
    values = rng.integers(2**53, size=1000) >> rng.integers(54, size=1000)
    offsets = np.array([0, 0, 1, 400, 400, 1000])
    segments = np.split(values, offsets[1:-1])
    packed = pack_varints(values, offsets).to_pylist()
    assert [unpack_varints(seg).tolist() for seg in packed] == [
        seg.tolist() for seg in segments
    ]
    assert unpack_varints(b"".join(packed)).tolist() == values.tolist()
    assert pack_fixed(values, offsets).to_pylist() == [
        seg.tobytes() for seg in segments
    ]


def test_empty_array_round_trips_as_single_empty_value():
    assert pack_varints(np.empty(0, np.int64)).to_pylist() == [b""]
    assert unpack_varints(b"").tolist() == []
