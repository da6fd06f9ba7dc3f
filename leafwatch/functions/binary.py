"""Little-endian integer reads from BinaryType columns.

Spark has no byte accessor for binary values, so each read takes the hex text
of the payload, picks the two hex digits of every byte (most significant byte
first) and converts base 16 to base 10.  All of it is whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_byte(hex_text: Column, offset: int) -> Column:
    return F.substring(hex_text, 2 * offset + 1, 2)


def _unsigned(payload: Column, offsets_msb_first: list[int]) -> Column:
    hex_text = F.hex(payload)
    digits = F.concat(*[_hex_byte(hex_text, o) for o in offsets_msb_first])
    return F.conv(digits, 16, 10).cast("bigint")


def uint8(payload: Column, offset: int) -> Column:
    """Byte ``offset`` as 0..255."""
    return _unsigned(payload, [offset]).cast("int")


def uint16_le(payload: Column, offset: int) -> Column:
    """Bytes ``offset``..``offset+1`` as an unsigned little-endian 16-bit value."""
    return _unsigned(payload, [offset + 1, offset]).cast("int")


def int16_le(payload: Column, offset: int) -> Column:
    """Bytes ``offset``..``offset+1`` as a two's complement little-endian value."""
    raw = uint16_le(payload, offset)
    return F.when(raw >= 32768, raw - 65536).otherwise(raw)


def uint32_le(payload: Column, offset: int) -> Column:
    """Bytes ``offset``..``offset+3`` as an unsigned little-endian 32-bit value."""
    return _unsigned(payload, [offset + 3, offset + 2, offset + 1, offset])
