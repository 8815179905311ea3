import math

from csvlake.functions.missing import DEFAULT_NA
from csvlake.operators.columns import (
    infer_schema,
    inference_blockers,
    missing_value_report,
    normalize_missing,
    table_shape,
    type_columns,
)


def _types(spark, rows, cols):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return {r["column_name"]: (r["data_type"], r["n_values"]) for r in infer_schema(normalize_missing(df), cols).collect()}


def test_type_inference_rules(spark):
    cols = ["i", "ina", "f", "b", "d", "z", "sfx", "big", "inf", "empty", "pad"]
    rows = [
        ("1", "1", "1.5", "True", "2024-01-01", "01001", "1d", "9223372036854775808", "inf", "", " 7 "),
        ("2", "NA", "2e3", "false", "2024-01-02", "02013", "2f", "1", "-Infinity", None, "+8"),
    ]
    t = _types(spark, rows, cols)
    assert t == {
        "i": ("bigint", 2), "ina": ("bigint", 1), "f": ("double", 2), "b": ("boolean", 2),
        "d": ("string", 2), "z": ("bigint", 2), "sfx": ("string", 2), "big": ("string", 2),
        "inf": ("double", 2), "empty": ("double", 0), "pad": ("bigint", 2),
    }


def test_one_stray_value_decides(spark):
    rows = [(str(i),) for i in range(50)] + [("n.a.",)]
    assert _types(spark, rows, ["x"])["x"] == ("string", 51)


def test_normalize_tokens_only_exact(spark):
    lookalikes = ["Null", "na", "none", "-", " NA ", "nan ", "NaN"]
    df = spark.createDataFrame([(t,) for t in list(DEFAULT_NA) + lookalikes] + [(None,)], "v string")
    out = [r["v"] for r in normalize_missing(df).collect()]
    assert out[: len(DEFAULT_NA)] == [None] * len(DEFAULT_NA)
    assert out[len(DEFAULT_NA):] == ["Null", "na", "none", "-", " NA ", "nan ", None, None]


def test_shape_and_missing_report(spark):
    df = spark.createDataFrame([("a", "NA"), ("a", None), ("", "x")], "p string, q string")
    assert table_shape(df).first().asDict() == {"n_rows": 3, "n_cols": 2}
    rep = {r["column_name"]: r.asDict() for r in missing_value_report(df, ["p", "q"]).collect()}
    assert rep["p"]["n_null"] == 0 and rep["p"]["n_token"] == 1 and rep["p"]["n_missing"] == 1
    assert rep["q"]["n_null"] == 1 and rep["q"]["n_token"] == 1 and rep["q"]["n_missing"] == 2


def test_inference_blockers(spark):
    rows = [("1", "a"), ("2", "b"), ("1,234", "c"), ("99999999999999999999", "1"), ("?", "2")]
    df = spark.createDataFrame(rows, "n string, s string")
    got = sorted(tuple(r) for r in inference_blockers(df, ["n", "s"]).collect())
    assert got == [("n", "1,234", 1), ("n", "?", 1)]


def test_type_columns_quarantine(spark):
    df = spark.createDataFrame(
        [("1", " 2.5 ", "TRUE"), ("x", "1", "false"), (None, "Infinity", None), ("3", "1d", "yes")],
        "p string, a string, m string",
    )
    typed, quarantine = type_columns(df, {"p": "bigint", "a": "double", "m": "boolean"})
    rows = sorted(typed.collect(), key=lambda r: str(r["p"]))
    assert [tuple(r) for r in rows] == [(1, 2.5, True), (None, math.inf, None)]
    bad = sorted((r["p"], tuple(r["bad_columns"])) for r in quarantine.collect())
    assert bad == [("3", ("a", "m")), ("x", ("p",))]
