"""Small landing tables written as Parquet for the landing tests.

All objects, keys and values are made up for the tests.
"""

import datetime as dt
import os

T0 = dt.datetime(2024, 1, 1)

OBJECTS = [
    # object_id, dataset_id, key, minutes after T0, body
    (10, 1, "landing/a/k1.csv", 0, b"state,county,fips,population\nAL,Alder,01001,55000\nNM,Sol,35013,NA\n"),
    (11, 1, "landing/a/k1.csv", 5,
     b'state,county,fips,population\nAL,Alder,01001,55000\nNM,"Do\xc3\xb1a Sol",35013,NA\nVA,"Birch, City of"\n'),
    (12, 1, "landing/a/k2.csv", 1,
     b'\xef\xbb\xbfstate,county,fips,population\r\nTX,"Multi\r\nLine",48001,1\r\n\r\nNA,Null,00002,2\r\n'),
    (13, 1, "landing/a/k3.csv", 2, b""),
    (14, 1, "landing/a/k4.csv", 3, b"state,county,fips,population\nAL,A,1,2\nAL,B,1,2,3\n"),
    (15, 1, "landing/a/k5.csv", 4, b"county,state,fips,population\nX,AL,3,4\n"),
    (20, 2, "landing/b/x.csv", 0, b"id,id,,Code,code\n1,2,x,A,bb\n"),
    (21, 2, "landing/b/x.CSV", 0, b"id,id,,Code,code\n3,4,,\xff,c"),
]
COPIES = [11]  # listed twice, identically


def write_landing(spark, base):
    rows = []
    for oid, did, key, minutes, body in OBJECTS:
        row = (oid, did, "bucket-1", key, T0 + dt.timedelta(minutes=minutes), len(body),
               f"etag{oid}", "text/csv", bytearray(body))
        rows.append(row)
        if oid in COPIES:
            rows.append(row)
    spark.createDataFrame(
        rows,
        "object_id bigint, dataset_id bigint, bucket string, object_key string, "
        "last_modified timestamp, size_bytes bigint, etag string, content_type string, body binary",
    ).coalesce(1).write.parquet(os.path.join(base, "landed_objects.parquet"))
    spark.createDataFrame(
        [
            (1, "a", "landing/a/", "lake/a/", "raw_a", ["state"], True),
            (2, "b", "landing/b/", "lake/b/", "raw_b", [], False),
            (3, "c", "landing/c/", "lake/c/", "raw_c", [], False),
        ],
        "dataset_id bigint, dataset_name string, source_prefix string, target_folder string, "
        "table_name string, partition_columns array<string>, multi_line boolean",
    ).write.parquet(os.path.join(base, "datasets.parquet"))
    spark.createDataFrame(
        [(1, "fips", "string"), (1, "Population", "bigint"), (3, "x", "double")],
        "dataset_id bigint, column_name string, data_type string",
    ).write.parquet(os.path.join(base, "schema_overrides.parquet"))
