"""Read and write a file of token ids in the Zstandard seekable format.

    one frame per document   token ids as little-endian unsigned integers
    skippable frame          bytes per token id, document ids as signed 64-bit integers, and a checksum of both
    seek table               compressed size, uncompressed size and checksum per frame, then the frame count

Any Zstandard decoder skips the last two sections and returns the concatenated token ids. Checksums are the low
32 bits of the XXH64 hash of the uncompressed bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from accountlens.llm.ragged import lengths_to_offsets, run_offsets

# Magic numbers and struct layouts from the Zstandard and seekable format specifications.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"

_BYTES_PER_READ = 1 << 21


class DamagedFileError(ValueError):
    """Raised when a token file is corrupt or does not match its seek table."""


class FrameWriter:
    """Appends documents to an open file. The file is not readable until :meth:`finish` is called."""

    def __init__(self, sink: pa.NativeFile, id_format: np.dtype, level: int) -> None:
        self._sink, self._id_format = sink, id_format
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        uncompressed = ids.astype(self._id_format, copy=False).tobytes()
        self._put(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.tokens += len(ids)

    def finish(self) -> None:
        directory = (
            bytes([self._id_format.itemsize]) + np.array(self.doc_ids, "<i8").tobytes()
        )
        self._put(
            _pack_skippable_frame(
                _DIRECTORY_MAGIC, directory + _checksum(directory).to_bytes(4, "little")
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _put(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads the metadata at the end of an open file, then reads only the requested frames."""

    def __init__(self, source: pa.NativeFile, name: str) -> None:
        self._source, self._name = source, name
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        table_end = source.size() - footer_size
        self._require(table_end >= 0, "it is cut off")
        num_frames, _, magic = struct.unpack(
            _FOOTER, source.read_at(footer_size, table_end)
        )
        self._require(
            magic == _FOOTER_MAGIC and 0 < num_frames * entry_size <= table_end,
            "it ends in no seek table",
        )
        table_start = table_end - num_frames * entry_size
        seek_table = np.frombuffer(
            source.read_at(num_frames * entry_size, table_start), "<u4"
        ).reshape(num_frames, 3)
        self._bounds = lengths_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]

        header_size = struct.calcsize(_SKIPPABLE_HEADER)
        self._require(
            self._bounds[-1] + header_size == table_start, "its frames do not add up"
        )
        directory = self._read(num_frames - 1, num_frames)[header_size:]
        directory, checksum = directory[:-4], int.from_bytes(directory[-4:], "little")
        self._require(
            _checksum(directory) == checksum, "its list of documents fails the checksum"
        )
        self._id_format = np.dtype(f"<u{directory[0]}")
        self.doc_ids = np.frombuffer(directory[1:], "<i8")
        self.token_offsets = lengths_to_offsets(
            seek_table[:-1, 1] // self._id_format.itemsize
        )

    def read(
        self, frame_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield frame indices and token ids per contiguous range, one read each. Indices must be ascending."""
        decompressor = zstandard.ZstdDecompressor()
        run_ids = frame_indices - np.arange(len(frame_indices))
        chunk_ids = (
            self.token_offsets[frame_indices]
            * self._id_format.itemsize
            // _BYTES_PER_READ
        )
        for range_start, range_end in pairwise(run_offsets(run_ids + chunk_ids)):
            frame_range = frame_indices[range_start:range_end]
            data = self._read(frame_range[0], frame_range[-1] + 1)
            payloads = []
            byte_offsets = (
                self._bounds[frame_range[0] : frame_range[-1] + 2]
                - self._bounds[frame_range[0]]
            )
            for frame, (start, stop) in zip(
                frame_range.tolist(), pairwise(byte_offsets.tolist())
            ):
                try:
                    payloads.append(decompressor.decompress(data[start:stop]))
                except zstandard.ZstdError as error:
                    raise DamagedFileError(
                        f"{self._name} is damaged: frame {frame} cannot be decoded."
                    ) from error
                self._require(
                    _checksum(payloads[-1]) == self._checksums[frame],
                    f"frame {frame} fails its checksum",
                )
            yield frame_range, np.frombuffer(b"".join(payloads), self._id_format)

    def _read(self, start: int, end: int) -> bytes:
        return self._source.read_at(
            int(self._bounds[end] - self._bounds[start]), int(self._bounds[start])
        )

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise DamagedFileError(f"{self._name} is damaged: {message}.")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload
