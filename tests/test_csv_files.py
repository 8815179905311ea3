import gzip
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from reference_parser import parse

from csvlake.sources.csv_files import CsvFileError, _parsed_lines, csv_to_parquet, read_csv
from csvlake.sources.csv_splits import read_records


def _write(tmp, name, data: bytes):
    path = os.path.join(tmp, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


# An invented stand-in for a county table, with the usual dirt.
COUNTIES = (
    "state,county,fips,population,area\n"
    "AL,Alder,01001,55000,594.4\n"
    "NM,Doña Sol,35013,NA,3807.5\n"
    'VA,"Birch, City of",51510,159000,\n'
).encode("utf-8")


def test_counties(spark, tmp):
    p = _write(tmp, "c/counties.csv", COUNTIES)
    df = read_csv(spark, p)
    assert df.schema.simpleString() == (
        "struct<state:string,county:string,fips:bigint,population:bigint,area:double>"
    )
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("AL", "Alder", 1001, 55000, 594.4),
        ("NM", "Doña Sol", 35013, None, 3807.5),
        ("VA", "Birch, City of", 51510, 159000, None),
    ]
    typed = read_csv(spark, p, schema={"fips": "string"})
    assert sorted(r["fips"] for r in typed.collect()) == ["01001", "35013", "51510"]


def test_headers_renamed_and_bom_crlf(spark, tmp):
    p = _write(tmp, "h/a.csv", b"\xef\xbb\xbfa,a,,B,b\r\n1,2,3,4,5\r\n")
    assert read_csv(spark, p).columns == ["a", "a.1", "Unnamed: 2", "B", "b.1"]


def test_ragged_rows(spark, tmp):
    p = _write(tmp, "r/a.csv", b'a,b,c\n4,5\n"4,,,",5\n')
    assert sorted(tuple(r) for r in read_csv(spark, p, infer=False).collect()) == [
        ("4", "5", None), ("4,,,", "5", None)
    ]
    bad = _write(tmp, "r2/a.csv", b"a,b,c\n6,7,8,9\n")
    with pytest.raises(CsvFileError, match="1 record\\(s\\) longer than its header"):
        read_csv(spark, bad)


def test_degenerate_files(spark, tmp):
    head = _write(tmp, "d/h.csv", b"a,b\n")
    df = read_csv(spark, head)
    assert df.count() == 0 and df.columns == ["a", "b"]
    with pytest.raises(CsvFileError, match="no non-empty files"):
        read_csv(spark, _write(tmp, "d2/e.csv", b""))
    with pytest.raises(CsvFileError, match="blank.csv is empty"):
        read_csv(spark, _write(tmp, "d4/blank.csv", b"\n\r\n\n"))
    # Invalid UTF-8 made up for the test: the bad byte becomes U+FFFD.
    weird = _write(tmp, "d3/w.csv", b"a\nDo\xf1a\n")
    assert [r["a"] for r in read_csv(spark, weird).collect()] == ["Do�a"]


def test_reordered_headers_raise(spark, tmp):
    _write(tmp, "m/1.csv", b"a,b\n1,2\n")
    _write(tmp, "m/2.csv", b"b,a\n3,4\n")
    with pytest.raises(CsvFileError, match="different headers"):
        read_csv(spark, os.path.join(tmp, "m"))


def test_large_files_are_split(spark, tmp):
    # Rows made up for the test: CRLF, blank lines, quotes, short records and a bad byte.
    lines = [f'{i},"a ""b"", {i}",{i / 4}\r\n' if i % 7 else f"{i},x\n\n" for i in range(3000)]
    data = b"\xef\xbb\xbf\n" + ("id,name,id\n" + "".join(lines)).encode() + b"3000,Do\xf1a,1"
    for name in ("a", "b"):
        _write(tmp, f"split/{name}.csv", data)
    _write(tmp, "split/c.csv.gz", gzip.compress(data))
    path = os.path.join(tmp, "split")
    whole = read_csv(spark, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert _parsed_lines(spark, path).rdd.getNumPartitions() > 8
        split = read_csv(spark, path, multi_line=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split.schema == whole.schema and split.columns == ["id", "name", "id.1"]
    rows = Counter(tuple(r) for r in split.collect())
    assert rows == Counter(tuple(r) for r in whole.collect()) and set(rows.values()) == {3}
    assert len(rows) == 3001


@pytest.mark.parametrize("size", [25, 10_000_000])
def test_line_breaks_in_quotes_for_any_split_size(spark, tmp, size):
    # Text made up for the test: quotes, commas and breaks in every place, and no last newline.
    rng = random.Random(3)
    pieces = ['"', '""', ",", "\n", "\r\n", "a", "é", ' "', '"x', '"\n\n"', "b,c", '","']
    small = 'id,"te\nxt",n\n' + "".join(f'{i},"{rng.choice(["", "x", "l1\nl2", "q""\"\"\n,", "long " * 9])}",{i}\n' for i in range(12))
    texts = [small, *("h1,h2\n" + "".join(rng.choice(pieces) for _ in range(60)) for _ in range(2))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        for i, text in enumerate(texts):
            _write(tmp, f"any/{i}.csv", text.encode())
        found = {}
        for r in read_records(spark, f"{tmp}/any", f"{tmp}/stage").orderBy("path", "line_no").collect():
            found.setdefault(int(r.path[-5]), []).append(r)
        assert {i: [r.fields for r in rows] for i, rows in found.items()} == {i: parse(text)[0] for i, text in enumerate(texts)}
        starts = [1, *(3 + sum(r.fields[1].count("\n") + 1 for r in found[0][1:k]) for k in range(1, len(found[0])))]
        assert [r.line_no for r in found[0]] == starts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_gzip_file_is_parsed_in_many_pieces(spark, tmp):
    # Rows made up for the test: long stretches without quotes, then values over several lines.
    rows = [f'{i},"a\n\n{i}",' if i % 1000 > 900 else f"{i},b{i % 7},\r" if i % 3 else f"{i},,c\n" for i in range(5000)]
    text = "\ufeffid,name,x\n" + "\n".join(rows) + "\n"
    _write(tmp, "gz/a.csv.gz", gzip.compress(text.encode()))
    sizes = {"spark.sql.files.maxPartitionBytes": "5000", "parquet.block.size": "5000"}
    before = {k: spark.conf.get(k, None) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        for empty in ("", None):
            found = read_records(spark, f"{tmp}/gz", f"{tmp}/stage{empty}", empty).orderBy("line_no").collect()
            assert [[f or "" for f in r.fields] for r in found] == parse(text.removeprefix("\ufeff"))[0]
            assert {f for r in found for f in r.fields if not f} == {empty}
            assert spark.read.parquet(f"{tmp}/stage{empty}/pieces").count() > 3
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_quoted_empty_values_and_line_numbers(spark, tmp):
    path = _write(tmp, "q/a.csv", b'a,b\n"",\n,"x\n"\nNA,""\n')
    rows = read_csv(spark, path, tokens=(), quoted_empty=True, line_numbers="line").orderBy("line").collect()
    assert [tuple(r) for r in rows] == [("", None, 2), (None, "x\n", 3), ("NA", "", 5)]


def test_checks_of_split_files(spark, tmp):
    for name, data, message in [
        ("long", b"a,b\n1,2,3\n1,2,3\n", "2 record\\(s\\) longer"),
        ("open", b'a,b\n1,"two\nlines"\n', "line break inside quotes"),
        ("blank", b"\n\r\n\n", "blank.csv is empty"),
        ("none", b"", "no non-empty files"),
    ]:
        with pytest.raises(CsvFileError, match=message):
            read_csv(spark, _write(tmp, f"checks/{name}.csv", data), multi_line=False)


def test_csv_to_parquet(spark, tmp):
    src = _write(tmp, "s/counties.csv", COUNTIES)
    dst = os.path.join(tmp, "out")
    assert tuple(csv_to_parquet(spark, src, dst).first()) == (3, 5)
    for f in os.listdir(dst):
        if f.endswith(".parquet"):
            assert pq.ParquetFile(os.path.join(dst, f)).metadata.row_group(0).column(0).compression == "GZIP"
    with pytest.raises(Exception):
        csv_to_parquet(spark, src, dst)
    assert tuple(csv_to_parquet(spark, src, dst, mode="overwrite").first()) == (3, 5)
