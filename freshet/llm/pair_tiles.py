"""Count pairs of frequency-ranked ids.

Ranking by frequency concentrates most pairs in one corner of the co-occurrence matrix, which is
split into square tiles. Dense tiles are counted by direct addressing, with one array cell per pair.
Pairs in the remaining tiles are sorted and run-length counted, as in a sparse COO matrix.
"""

import numpy as np

from freshet.llm.arrays import run_starts

_SIDE_BITS = 7
_SIDE = 1 << _SIDE_BITS
_CELLS = 1 << 2 * _SIDE_BITS

# Number of tiles per axis checked for density. Higher ids are too rare to fill a tile.
_DENSE_CORNER_SIZE = 256

# A dense tile has at least one pair per this many cells, which bounds counter memory by input size.
_CELLS_PER_PAIR = 4


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a single integer key. Ids must be below 2^31."""
    return left << 32 | right


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from ``encode_pair_keys`` into left and right ids."""
    return keys >> 32, keys & 0xFFFF_FFFF


def find_dense_tiles(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense tile ids and each pair's index into them, or -1 if its tile is sparse."""
    tile_row = left >> _SIDE_BITS
    tile_col = right >> _SIDE_BITS
    tile_ids = np.where(
        np.maximum(tile_row, tile_col) < _DENSE_CORNER_SIZE,
        tile_row * _DENSE_CORNER_SIZE + tile_col,
        _DENSE_CORNER_SIZE**2,
    )
    dense_tiles = np.flatnonzero(
        np.bincount(tile_ids)[: _DENSE_CORNER_SIZE**2] * _CELLS_PER_PAIR >= _CELLS
    )
    dense_index = np.full(_DENSE_CORNER_SIZE**2 + 1, -1)
    dense_index[dense_tiles] = np.arange(len(dense_tiles))
    return dense_tiles, dense_index[tile_ids]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``encode_pair_keys`` key and occurrence count of each distinct pair."""
    dense_tiles, dense_index = find_dense_tiles(left, right)
    is_dense = dense_index >= 0
    addresses = (
        dense_index[is_dense] * _CELLS
        + left[is_dense] % _SIDE * _SIDE
        + right[is_dense] % _SIDE
    )
    cell_counts = np.bincount(addresses)
    nonzero_cells = np.flatnonzero(cell_counts)
    (tile_row, tile_col), (cell_row, cell_col) = divmod(
        dense_tiles[nonzero_cells // _CELLS], _DENSE_CORNER_SIZE
    ), divmod(nonzero_cells, _SIDE)
    dense_keys = encode_pair_keys(
        tile_row * _SIDE + cell_row % _SIDE, tile_col * _SIDE + cell_col
    )

    sparse_keys = np.sort(encode_pair_keys(left[~is_dense], right[~is_dense]))
    starts = run_starts(sparse_keys)
    return (
        np.append(dense_keys, sparse_keys[starts]),
        np.append(cell_counts[nonzero_cells], np.diff(starts, append=len(sparse_keys))),
    )
