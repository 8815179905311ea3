"""Fixed-width binary records: layout, packing and decoding.

A record holds its fields in column order with no header, separator or
padding, little-endian: ``bigint`` as 8-byte two's complement, ``double`` as an
8-byte IEEE 754 value (NULL packs as NaN), ``boolean`` as one byte 0 or 1 and
``string`` as UTF-8 zero-padded to a declared byte width (NULL is all zeros).
A NULL ``bigint`` or ``boolean`` has no encoding and fails the task.

Packing runs per Arrow batch with NumPy structured arrays, so it costs one
memory copy per batch rather than per-value Python work.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED = {"bigint": 8, "double": 8, "boolean": 1}
_SPARK_TYPE = {"long": "bigint", "bigint": "bigint", "double": "double", "boolean": "boolean",
               "string": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    offset: int
    width: int


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]

    @property
    def width(self) -> int:
        return sum(f.width for f in self.fields)

    def to_json(self) -> str:
        return json.dumps(
            {
                "byte_order": "little",
                "record_width": self.width,
                "fields": [
                    {"name": f.name, "type": f.type, "offset": f.offset, "width": f.width}
                    for f in self.fields
                ],
            },
            indent=2,
        )

    @staticmethod
    def from_json(text: str) -> Layout:
        doc = json.loads(text)
        if doc.get("byte_order", "little") != "little":
            raise ValueError("only little-endian layouts are supported")
        return Layout(tuple(Field(f["name"], f["type"], f["offset"], f["width"]) for f in doc["fields"]))

    def numpy_dtype(self) -> np.dtype:
        formats = []
        for f in self.fields:
            formats.append({"bigint": "<i8", "double": "<f8", "boolean": "u1"}.get(f.type, f"S{f.width}"))
        return np.dtype(
            {
                "names": [f"f{i}" for i in range(len(self.fields))],
                "formats": formats,
                "offsets": [f.offset for f in self.fields],
                "itemsize": self.width,
            }
        )


def make_layout(
    df: DataFrame, columns: Sequence[str], string_widths: Mapping[str, int] | None = None
) -> Layout:
    """The layout of ``columns`` of ``df``; string columns need a byte width."""
    string_widths = dict(string_widths or {})
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    fields = []
    offset = 0
    for name in columns:
        t = _SPARK_TYPE.get(types[name])
        if t is None:
            raise TypeError(f"column {name!r} of type {types[name]} cannot be packed")
        if t == "string":
            if name not in string_widths:
                raise ValueError(f"string column {name!r} needs a declared byte width")
            width = int(string_widths[name])
        else:
            width = _FIXED[t]
        fields.append(Field(name, t, offset, width))
        offset += width
    return Layout(tuple(fields))


def pack_batch(batch: pa.RecordBatch, layout: Layout, names: Sequence[str] | None = None) -> pa.Array:
    """Pack the layout's columns of one Arrow batch into a binary array.

    ``names`` gives the batch column holding each layout field (default: the
    field names).
    """
    n = batch.num_rows
    arr = np.zeros(n, dtype=layout.numpy_dtype())
    names = list(names) if names is not None else [f.name for f in layout.fields]
    for i, (f, src) in enumerate(zip(layout.fields, names)):
        col = batch.column(src)
        key = f"f{i}"
        if f.type == "double":
            arr[key] = col.fill_null(float("nan")).to_numpy(zero_copy_only=False)
        elif f.type in ("bigint", "boolean"):
            if col.null_count:
                raise ValueError(f"NULL in {f.type} column {f.name!r} cannot be packed")
            arr[key] = col.to_numpy(zero_copy_only=False).astype(arr.dtype[key])
        else:
            values = [b"" if v is None else v.encode("utf-8") for v in col.to_pylist()]
            if any(len(v) > f.width for v in values):
                raise ValueError(f"a value of {f.name!r} is longer than {f.width} bytes")
            if values:
                arr[key] = np.array(values, dtype=f"S{f.width}")
    fixed = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(layout.width), n, [None, pa.py_buffer(arr.tobytes())]
    )
    return pc.cast(fixed, pa.binary())


def pack_records(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    string_widths: Mapping[str, int] | None = None,
) -> tuple[DataFrame, Layout]:
    """Encode ``columns`` of each row as one binary ``record``; ``keep`` columns pass through.

    Columns travel to the Arrow function under positional names, so any
    column name (dots, spaces) works.
    """
    layout = make_layout(df, columns, string_widths)
    keep = list(keep)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    kin = [f"k{i}" for i in range(len(keep))]
    fin = [f"f{i}" for i in range(len(columns))]
    src = df.select(
        *[F.col(f"`{c}`").alias(a) for c, a in zip(keep, kin)],
        *[F.col(f"`{c}`").alias(a) for c, a in zip(columns, fin)],
    )
    out_schema = ", ".join([f"{a} {types[c]}" for c, a in zip(keep, kin)] + ["record binary"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack_batch(batch, layout, fin)
            cols = [batch.column(a) for a in kin] + [packed]
            yield pa.RecordBatch.from_arrays(cols, names=kin + ["record"])

    packed = src.mapInArrow(fn, out_schema)
    return packed.select(*[F.col(a).alias(c) for c, a in zip(keep, kin)], "record"), layout


def decode_batch(data: bytes, layout: Layout) -> pa.RecordBatch:
    """Decode concatenated records into typed Arrow columns."""
    if len(data) % layout.width:
        raise ValueError(
            f"{len(data)} bytes is not a whole number of {layout.width}-byte records"
        )
    arr = np.frombuffer(data, dtype=layout.numpy_dtype())
    cols = []
    for i, f in enumerate(layout.fields):
        v = arr[f"f{i}"]
        if f.type == "bigint":
            cols.append(pa.array(v.astype("int64")))
        elif f.type == "double":
            cols.append(pa.array(v.astype("float64")))
        elif f.type == "boolean":
            cols.append(pa.array(v != 0))
        else:
            cols.append(pa.array([s.decode("utf-8") for s in v.tolist()], pa.string()))
    return pa.RecordBatch.from_arrays(cols, names=[f.name for f in layout.fields])


def spark_schema(layout: Layout) -> str:
    return ", ".join(f"`{f.name}` {f.type}" for f in layout.fields)
