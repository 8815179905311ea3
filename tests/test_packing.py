import gzip
import json
import os

import pytest

from csvlake.operators.packing import pack_records
from csvlake.sinks.packed import lookup_packed, parts_with, read_packed, write_packed


def test_fixed_width_records(spark):
    df = spark.createDataFrame([(1, 1.5, True), (-2, 0.0, False)], "k bigint, v double, b boolean")
    packed, layout = pack_records(df, ["k", "v", "b"], keep=["k"])
    assert layout.width == 17
    got = {r["k"]: bytes(r["record"]).hex().upper() for r in packed.collect()}
    assert got == {
        1: "0100000000000000000000000000F83F01",
        -2: "FEFFFFFFFFFFFFFF000000000000000000",
    }


def test_null_double_is_nan_and_strings_pad(spark):
    df = spark.createDataFrame([(None, "ab"), (2.0, None)], "v double, `s.1` string")
    packed, layout = pack_records(df, ["v", "s.1"], string_widths={"s.1": 3})
    recs = sorted(bytes(r["record"]).hex().upper() for r in packed.collect())
    assert recs == sorted(["000000000000F87F616200", "0000000000000040000000"])


def test_unpackable_inputs(spark):
    df = spark.createDataFrame([(None, "abcd")], "k bigint, s string")
    with pytest.raises(ValueError):
        pack_records(df, ["k", "s"])  # no width for s
    packed, _ = pack_records(df, ["k"])
    with pytest.raises(Exception):
        packed.collect()  # NULL bigint
    packed, _ = pack_records(df.fillna(0), ["k", "s"], string_widths={"s": 2})
    with pytest.raises(Exception):
        packed.collect()  # wider than declared


def test_packed_gzip_round_trip(spark, tmp):
    df = spark.createDataFrame([(1, 1.5, True), (-2, 0.0, False)], "k bigint, v double, b boolean")
    packed, layout = pack_records(df.repartition(2), ["k", "v", "b"])
    out = os.path.join(tmp, "packed")
    manifest = write_packed(packed, out, layout, level=9)
    assert manifest["n_records"] == 2 and manifest["n_bytes"] == 34
    assert json.load(open(os.path.join(out, "_layout.json")))["record_width"] == 17
    stream = b"".join(open(os.path.join(out, p), "rb").read() for p in manifest["parts"])
    assert len(gzip.decompress(stream)) == 34
    assert not [d for d in os.listdir(out) if d.startswith("_temporary")]
    back = sorted(tuple(r) for r in read_packed(spark, out).collect())
    assert back == [(-2, 0.0, False), (1, 1.5, True)]
    with pytest.raises(FileExistsError):
        write_packed(packed, out, layout)
    write_packed(packed, out, layout, mode="overwrite")
    assert read_packed(spark, out).count() == 2


def test_trailing_partial_record_fails(spark, tmp):
    df = spark.createDataFrame([(1,)], "k bigint")
    packed, layout = pack_records(df, ["k"])
    out = os.path.join(tmp, "bad")
    manifest = write_packed(packed, out, layout)
    part = os.path.join(out, manifest["parts"][0])
    with open(part, "ab") as f:
        f.write(gzip.compress(b"\x01\x02\x03"))
    with pytest.raises(Exception):
        read_packed(spark, out).collect()


def test_lookup_reads_only_parts_that_can_hold_a_value(spark, tmp):
    stored = [0, 1, 2, 2, 3, 2**63 - 1, 50, 51, 52, 53, -9, -(2**63)]
    df = spark.createDataFrame([(k, float(k)) for k in stored], "k bigint, v double")
    packed, layout = pack_records(df.coalesce(1).repartitionByRange(4, "k"), ["k", "v"])
    out = os.path.join(tmp, "ranged")
    manifest = write_packed(packed, out, layout)
    assert len(manifest["parts"]) == 4
    for wanted in ([2, 2, 7], [], [None], [2**63 - 1, -(2**63)], [51, 1], [4, 49]):
        ids = spark.createDataFrame([(w,) for w in wanted], "id bigint")
        holding = [p for p, r in manifest["ranges"].items() if any(w is not None and r["k"][0] <= w <= r["k"][1] for w in wanted)]
        assert sorted(parts_with(spark, out, "k", ids)) == sorted(holding)
        assert sorted(r.k for r in lookup_packed(spark, out, "k", ids).collect()) == sorted(k for k in stored if k in wanted)
    # A part outside the range isn't opened, so its damage goes unnoticed.
    (first,) = [p for p, r in manifest["ranges"].items() if r["k"][0] == -(2**63)]
    with open(os.path.join(out, first), "wb") as f:
        f.write(b"damaged")
    assert lookup_packed(spark, out, "k", spark.createDataFrame([(52,)], "id bigint")).count() == 1


def test_failed_attempts_leave_no_part(spark, tmp):
    df = spark.createDataFrame([(1,), (2,)], "k bigint").repartition(1)
    packed, layout = pack_records(df, ["k"])
    out = os.path.join(tmp, "failed")
    short = packed.unionAll(spark.createDataFrame([(bytearray(b"123"),)], "record binary")).coalesce(1)
    with pytest.raises(Exception):
        write_packed(short, out, layout)
    assert not [p for p in os.listdir(out) if p.startswith("part-")]
    write_packed(packed, out, layout)
    write_packed(packed, out, layout, mode="append")
    assert sorted(r.k for r in read_packed(spark, out).collect()) == [1, 1, 2, 2]
