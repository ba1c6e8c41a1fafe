"""Parse image format and dimensions from file headers in the JVM, to avoid serializing image bytes to Python."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JPEG start-of-frame (SOF) markers: C0 to CF, excluding Huffman tables, extensions and arithmetic coding.
_FRAME_MARKERS = ", ".join(
    f"X'FF{code:X}'" for code in range(0xC0, 0xD0) if code not in (0xC4, 0xC8, 0xCC)
)


def _big_endian_sql(position: int | str, size: int) -> str:
    return f"bigint(conv(hex(substring(data, {position}, {size})), 16, 10))"


def _little_endian_sql(position: int, size: int) -> str:
    return (
        "("
        + " + ".join(
            f"{_big_endian_sql(position + index, 1)} * {256**index}"
            for index in range(size)
        )
        + ")"
    )


def _to_signed_sql(unsigned: str) -> str:
    return f"(({unsigned} + {2**31}) % {2**32} - {2**31})"


def _header_struct_sql(format_name: str, width: str, height: str) -> str:
    return (
        f"named_struct('format', '{format_name}', 'width', {width}, 'height', {height})"
    )


# Advance to the next JPEG segment, skipping any embedded thumbnail. The offset is negated on reaching the
# frame header, and becomes 0 or null if there is none.
_NEXT_SEGMENT_SQL = f"""
    CASE WHEN at <= 0 THEN at
         WHEN substring(data, at, 2) IN ({_FRAME_MARKERS}) THEN -at
         WHEN substring(data, at, 2) < X'FF01' OR substring(data, at, 2) IN (X'FFD9', X'FFDA') THEN 0
         WHEN substring(data, at, 2) = X'FFFF' THEN at + 1
         WHEN substring(data, at, 2) = X'FF01' OR substring(data, at, 2) BETWEEN X'FFD0' AND X'FFD8' THEN at + 2
         ELSE at + 2 + int({_big_endian_sql("at + 2", 2)})
    END"""

# aggregate() cannot exit early, so scan a few segments first and continue only if the frame header is not yet found.
_JPEG_HEADER_SQL = f"""
    aggregate(
        array(8, 128, length(data)),
        3,
        (start, hops) -> if(start > 0, aggregate(sequence(1, hops), start, (at, hop) -> {_NEXT_SEGMENT_SQL}), start),
        at -> if(at < 0 AND length(data) >= 8 - at,
                 {_header_struct_sql("JPEG", _big_endian_sql("7 - at", 2), _big_endian_sql("5 - at", 2))}, NULL))"""

_IMAGE_HEADER_SQL = f"""
    CASE WHEN substring(data, 1, 2) = X'FFD8' THEN {_JPEG_HEADER_SQL}
         WHEN substring(data, 1, 8) = X'89504E470D0A1A0A' AND substring(data, 13, 4) = binary('IHDR')
              AND length(data) >= 24
         THEN {_header_struct_sql("PNG", _big_endian_sql(17, 4), _big_endian_sql(21, 4))}
         WHEN substring(data, 1, 6) IN (binary('GIF87a'), binary('GIF89a'))
         THEN {_header_struct_sql("GIF", _little_endian_sql(7, 2), _little_endian_sql(9, 2))}
         WHEN substring(data, 1, 2) = binary('BM') AND substring(data, 15, 4) = X'0C000000'
         THEN {_header_struct_sql("BMP", _little_endian_sql(19, 2), _little_endian_sql(21, 2))}
         WHEN substring(data, 1, 2) = binary('BM')
         THEN {_header_struct_sql("BMP", _to_signed_sql(_little_endian_sql(19, 4)), f"abs({_to_signed_sql(_little_endian_sql(23, 4))})")}
    END"""


def parse_image_header(content_col: str = "content") -> Column:
    """Return ``(format, width, height)`` of a PNG, JPEG, GIF or BMP, or null unless both dimensions are positive."""
    headers_sql = f"transform(array(`{content_col}`), data -> {_IMAGE_HEADER_SQL})"
    return F.expr(
        f"get(filter({headers_sql}, header -> header.width > 0 AND header.height > 0), 0)"
    )
