"""Byte-level reference encoders and decoders for the file formats, sharing no code with the library."""

import csv
import functools
import io
import struct
import zlib

import numpy as np


@functools.cache
def _crc_step(value):
    for _ in range(8):
        value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value


def reference_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _crc_step((crc ^ byte) & 255) ^ crc >> 8
    return crc ^ 0xFFFFFFFF


def masked_crc(data):
    crc = reference_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def encode_tfrecords(*payloads):
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return b"".join(
        size + masked_crc(size) + payload + masked_crc(payload)
        for size, payload in zip(lengths, payloads)
    )


def decode_tfrecords(data):
    """Return the payloads before the first corrupt or truncated record, and whether unparsed bytes remain."""
    payloads = []
    while len(data) >= 16:
        payload = data[12:][: int.from_bytes(data[:8], "little")]
        if not data.startswith(encode_tfrecords(payload)):
            break
        payloads.append(payload)
        data = data[16 + len(payload) :]
    return payloads, bool(data)


def varint(number):
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + varint(number >> 7)
    )


def encode_length_delimited(number, payload):
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def _read_varint(stream):
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)


def _to_signed_int64(number):
    return (number + 2**63) % 2**64 - 2**63


def fields(message, field_number):
    """Return all values of a protobuf field: integers for varints, bytes for other wire types."""
    stream, values = io.BytesIO(message), []
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            _read_varint(stream)
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
        )
        if number == field_number:
            values.append(value)
    return values


def encode_example(features):
    def encode_feature(values):
        if values and isinstance(values[0], float):
            return encode_length_delimited(
                2, encode_length_delimited(1, struct.pack(f"<{len(values)}f", *values))
            )
        if values and isinstance(values[0], int):
            return encode_length_delimited(
                3, encode_length_delimited(1, b"".join(map(varint, values)))
            )
        return encode_length_delimited(
            1, b"".join(encode_length_delimited(1, value) for value in values)
        )

    entries = (
        encode_length_delimited(1, name.encode())
        + encode_length_delimited(2, encode_feature(values))
        for name, values in features.items()
    )
    return encode_length_delimited(
        1, b"".join(encode_length_delimited(1, entry) for entry in entries)
    )


def parse_example(payload):
    features = {}
    for entry in fields(b"".join(fields(payload, 1)), 1):
        feature = b"".join(fields(entry, 2))
        bytes_values, float_chunks, int_chunks = (
            fields(b"".join(fields(feature, kind)), 1) for kind in (1, 2, 3)
        )
        packed = io.BytesIO(b"".join(int_chunks))
        int_values = [
            _to_signed_int64(_read_varint(packed))
            for byte in packed.getvalue()
            if byte < 128
        ]
        features[fields(entry, 1)[0].decode()] = (
            bytes_values
            + np.frombuffer(b"".join(float_chunks), "<f4").tolist()
            + int_values
        )
    return features


def encode_event(step, values=None, wall_time=1.74e9):
    """Encode a TensorBoard event from (tag, number) pairs. A None number produces a non-scalar summary value."""
    message = (
        b"\x09"
        + struct.pack("<d", wall_time)
        + (b"\x10" + varint(step) if step else b"")
    )
    if values is None:
        return message + encode_length_delimited(3, b"version 2")
    encoded_values = (
        (encode_length_delimited(1, tag.encode()) if tag else b"")
        + (
            encode_length_delimited(4, b"")
            if number is None
            else struct.pack("<Bf", 21, number)
        )
        for tag, number in values
    )
    return message + encode_length_delimited(
        5, b"".join(encode_length_delimited(1, encoded) for encoded in encoded_values)
    )


def parse_event(payload):
    values = [
        (
            b"".join(fields(value, 1)).decode(),
            next((struct.unpack("<f", raw)[0] for raw in fields(value, 2)), None),
        )
        for value in fields(b"".join(fields(payload, 5)), 1)
    ]
    return _to_signed_int64(sum(fields(payload, 2))), values


def encode_csv(*rows, line_end="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def parse_csv_rows(content):
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def encode_png(pixels, filters=(0,)):
    """Encode an 8-bit PNG, cycling through the given filter types for successive scanlines."""

    def encode_chunk(chunk_type, body):
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    neighbours = left, above, upper_left = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        abs(neighbours - (left + above - upper_left)).argmin(axis=0), neighbours
    )
    residuals = (
        padded[1:, 1:] - np.stack([0 * left, left, above, (left + above) // 2, paeth])
    ).astype(np.uint8)
    filter_types = np.resize(filters, height)
    scanlines = b"".join(
        bytes([filter_type]) + residuals[filter_type, row].tobytes()
        for row, filter_type in enumerate(filter_types)
    )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )


def encode_bmp(pixels, top_down=False):
    height, width, _ = pixels.shape
    rows = b"".join(
        row[:, ::-1].tobytes() + bytes(width % 4)
        for row in (pixels if top_down else pixels[::-1])
    )
    header = struct.pack("<IiiHH24x", 40, width, -height if top_down else height, 1, 24)
    return b"BM" + struct.pack("<I4xI", 54 + len(rows), 54) + header + rows


def reference_parse_header(content):
    """Return ``(format, width, height)``, or None if the image header is invalid or unsupported."""
    try:
        if content.startswith(b"\x89PNG\r\n\x1a\n"):
            header = "PNG", *struct.unpack_from(">II", content, 16)
        elif content.startswith((b"GIF87a", b"GIF89a")):
            header = "GIF", *struct.unpack_from("<HH", content, 6)
        elif content.startswith(b"BM"):
            width, height = struct.unpack_from("<ii", content, 18)
            header = "BMP", width, abs(height)
        elif content.startswith(b"\xff\xd8"):
            offset = 2
            while content[offset + 1] not in (0xC0, 0xC1, 0xC2):
                offset += 2 + struct.unpack_from(">H", content, offset + 2)[0]
            header = "JPEG", *reversed(struct.unpack_from(">HH", content, offset + 5))
        else:
            return None
    except (struct.error, IndexError):
        return None
    return header if min(header[1:]) > 0 else None
