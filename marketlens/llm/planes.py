"""A file format for token ids: blocks split into zstandard-compressed bit or byte planes.

The high bits of ids are mostly zero and the low bits nearly random. Grouping the same bit or byte
position across a block's ids lets each plane be compressed according to its own distribution.

    planes        each block's compressed planes, least significant first
    chunk index   the end offset of each plane, as unsigned 64-bit integers
    trailer       the number of ids (u64), ids per block (u32), bits per plane (u32), MAGIC

All numbers are little-endian. Every block except the last is full, which allows random access to
any range of ids. This module does not depend on Spark, so training data loaders can use it as is.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANE1"
ID_BITS = 32
_TRAILER_FORMAT = "<QII8s"


@dataclass(frozen=True)
class PlaneLayout:
    """Encoding settings: ids per block, plane width (1 or 8 bits) and compression level."""

    block_ids: int = 65_536
    plane_bits: int = 8
    compression_level: int = 1

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a block holds at least one id, and a plane 1 or 8 bits of each"
            )


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose a block of ids into a byte matrix with one row per plane."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    """Reconstruct `count` ids from their planes. Inverse of `to_planes`."""
    if len(planes) == ID_BITS:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view("<u4").ravel()


class PlaneWriter:
    """Appends ids to an open file, buffering any partial block. Call `finish` to finalize it."""

    def __init__(self, file: BinaryIO, layout: PlaneLayout) -> None:
        self.count = 0
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(
            layout.compression_level, write_checksum=True
        )
        self._waiting = np.empty(0, np.uint32)
        self._plane_ends = [0]

    def append(self, ids: np.ndarray) -> None:
        if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**ID_BITS:
            raise ValueError("ids must fit an unsigned 32-bit integer")
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids.astype(np.uint32)])
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        layout = self._layout
        self._file.write(np.array(self._plane_ends[1:], "<u8").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, self.count, layout.block_ids, layout.plane_bits, MAGIC
            )
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._layout.plane_bits):
            compressed = self._compressor.compress(plane)
            self._file.write(compressed)
            self._plane_ends.append(self._plane_ends[-1] + len(compressed))


class PlaneReader:
    """Reads any range of ids from an open, seekable file. Corrupt planes raise an error."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_start = file.seek(-struct.calcsize(_TRAILER_FORMAT), 2)
        self.count, self._block_ids, plane_bits, magic = struct.unpack(
            _TRAILER_FORMAT, file.read()
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of token ids")
        self._planes = ID_BITS // plane_bits
        index_bytes = 8 * self._planes * -(-self.count // self._block_ids)
        file.seek(trailer_start - index_bytes)
        self._plane_offsets = [
            0,
            *np.frombuffer(file.read(index_bytes), "<u8").tolist(),
        ]
        self._decompressor = zstandard.ZstdDecompressor()
        self._block_number, self._block = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        stop, block_size = start + count, self._block_ids
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"ids {start} to {stop} of a file with {self.count}")
        slices = [
            self._read_block(index)[
                max(start - index * block_size, 0) : stop - index * block_size
            ]
            for index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, np.uint32), *slices])

    def _read_block(self, index: int) -> np.ndarray:
        if index != self._block_number:
            offsets = self._plane_offsets[
                index * self._planes : (index + 1) * self._planes + 1
            ]
            self._file.seek(offsets[0])
            compressed = [
                self._file.read(end - start) for start, end in pairwise(offsets)
            ]
            planes = [
                np.frombuffer(self._decompressor.decompress(p), np.uint8)
                for p in compressed
            ]
            count = min(self._block_ids, self.count - index * self._block_ids)
            self._block_number, self._block = index, from_planes(
                np.stack(planes), count
            )
        return self._block
