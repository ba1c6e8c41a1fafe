"""TFRecord framing: length-prefixed payloads, with a masked CRC-32C on both the length and the payload."""

import functools
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_UINT32_MASK = 0xFFFFFFFF
_BLOCK_BYTES = 256
_BLOCKS_PER_BATCH = 256
_TABLE_OFFSETS = np.arange(0, 256 * _BLOCK_BYTES, 256).astype(np.uint16)
_READ_CHUNK_BYTES = 16 << 20


class CorruptFileError(ValueError):
    """Raised when a record is corrupt or truncated, which makes all later record offsets unreliable."""


def encode_frame(payload: bytes) -> bytes:
    return b"".join((_encode_header(len(payload)), payload, _masked_crc(payload)))


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """Yield payloads in order, verifying each record's length and payload checksums."""
    while header := stream.read(12):
        if len(header) < 12:
            raise CorruptFileError("cut_short")
        size = int.from_bytes(header[:8], "little")
        if header != _encode_header(size):
            raise CorruptFileError("bad_length_checksum")
        payload = _read_exactly(stream, size)
        if _masked_crc(payload) != _read_exactly(stream, 4):
            raise CorruptFileError("bad_payload_checksum")
        yield payload


def crc32c(data: bytes) -> int:
    """Compute CRC-32C. The CRC is linear, so block lookups are vectorized in NumPy and only combined in Python."""
    position_table, byte_table, (table0, table1, table2, table3) = _build_crc_tables()
    if len(data) <= 64:
        crc = _UINT32_MASK
        for byte in data:
            crc = byte_table[(crc ^ byte) & 255] ^ (crc >> 8)
        return crc ^ _UINT32_MASK

    # Inverting the first four bytes is equivalent to applying the initial value, so leading zero padding has no effect.
    padded = (
        bytes(-len(data) % _BLOCK_BYTES)
        + bytes(byte ^ 255 for byte in data[:4])
        + data[4:]
    )
    blocks = np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES)
    crc = 0
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        terms = position_table.take(
            blocks[start : start + _BLOCKS_PER_BATCH] + _TABLE_OFFSETS, mode="wrap"
        )
        for block_crc in np.bitwise_xor.reduce(terms, axis=1).tolist():
            crc = (
                block_crc
                ^ table0[crc & 255]
                ^ table1[crc >> 8 & 255]
                ^ table2[crc >> 16 & 255]
                ^ table3[crc >> 24]
            )
    return crc ^ _UINT32_MASK


@functools.lru_cache(maxsize=4096)
def _encode_header(size: int) -> bytes:
    length = struct.pack("<Q", size)
    return length + _masked_crc(length)


def _masked_crc(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + MASK_DELTA) & _UINT32_MASK)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in chunks, so that an oversized length fails at EOF instead of exhausting memory."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise CorruptFileError("cut_short")
        size -= len(chunks[-1])
    return b"".join(chunks)


@functools.cache
def _build_crc_tables() -> tuple[np.ndarray, list[int], list[list[int]]]:
    """Return the flattened CRC lookup table by block position and byte value, plus its last and first four rows."""
    byte_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte_table = np.where(
            byte_table & 1, byte_table >> 1 ^ np.uint32(POLYNOMIAL), byte_table >> 1
        )
    rows = [byte_table]
    while len(rows) < _BLOCK_BYTES:
        rows.append(byte_table[rows[-1] & 255] ^ rows[-1] >> 8)
    position_table = np.stack(rows[::-1])
    return position_table.ravel(), byte_table.tolist(), position_table[:4].tolist()
