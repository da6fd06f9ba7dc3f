"""Golden payloads and a property test of the byte decoding."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leafwatch.operators import payloads

# Hand-written data payloads (hex) and their values: temperature, lux, moisture, fertility.
GOLDEN = [
    ("EA0000D20400002A5E01023C00FB349B", 23.4, 1234, 42, 350),      # trailing bytes ignored
    ("0102FF03040506070809", 51.3, 100992003, 7, 2312),               # byte order, byte 2 skipped
    ("00000000000000000000", 0.0, 0, 0, 0),
    ("FFFFFFFFFFFFFFFFFFFF", 6553.5, 4294967295, 255, 65535),         # lux needs 64 bits
    ("F6FF00000000000F0000", 6552.6, 0, 15, 0),                       # unsigned temperature
    ("EA0000D20400002A5E", None, None, None, None),                   # nine bytes: too short
]


def _decode(spark, rows, signed=False):
    df = spark.createDataFrame([(i, bytes.fromhex(h) if h is not None else None)
                                for i, h in enumerate(rows)], "id INT, data BINARY")
    values = payloads.measurements(F.col("data"), signed)
    return [tuple(r)[1:] for r in
            df.select("id", *[c.alias(n) for n, c in values.items()]).orderBy("id").collect()]


def test_golden_payloads(spark):
    got = _decode(spark, [g[0] for g in GOLDEN])
    assert got == [g[1:] for g in GOLDEN]


def test_signed_temperature(spark):
    got = _decode(spark, ["F6FF00000000000F0000", "FFFF0000000000000000", "EA000000000000000000"],
                  signed=True)
    assert [g[0] for g in got] == [-1.0, -0.1, 23.4]


def test_battery_reads_first_byte_only(spark):
    df = spark.createDataFrame([(bytes.fromhex("572b332e33"),), (b"",), (None,)], "fw BINARY")
    got = [r[0] for r in df.select(payloads.battery(F.col("fw"))).collect()]
    assert got == [0x57, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(min_size=10, max_size=16), min_size=1, max_size=40))
def test_decoding_equals_struct_unpack(spark, blobs):
    got = _decode(spark, [b.hex() for b in blobs])
    want = []
    for b in blobs:
        t, = struct.unpack_from("<H", b, 0)
        lux, = struct.unpack_from("<I", b, 3)
        fert, = struct.unpack_from("<H", b, 8)
        want.append((t / 10, lux, b[7], fert))
    assert got == want
