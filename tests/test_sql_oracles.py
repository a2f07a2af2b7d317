"""Jobs against their plain-SQL statements, run by DuckDB on the same tables."""

import duckdb
import pandas as pd
import pytest

from adpair.plans import feeds, index, sql

JOBS = {
    "index_duplicates": index.index_duplicates,
    "index_compact": index.index_compact,
    "partition_offsets": feeds.partition_offsets,
    "retry_copies": feeds.retry_copies,
    "topic_read_from_offsets": feeds.topic_read_from_offsets,
}


def _norm(df, cols):
    df = df[cols].copy()
    for c in cols:
        if str(df[c].dtype).startswith("datetime"):
            s = pd.to_datetime(df[c], utc=True)
            df[c] = s.dt.tz_convert(None).astype("datetime64[us]").astype("int64")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return sorted(map(tuple, df.astype(object).where(df.notna(), None).values.tolist()), key=repr)


@pytest.mark.parametrize("name", sorted(sql.ORACLES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_dir, name, sf):
    path = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.sql("set timezone='UTC'")
    for t in ("click_records", "gateway_records", "index_docs"):
        con.sql(f"create view {t} as select * from '{path}/{t}.parquet'")
    expected = con.sql(sql.ORACLES[name]).df()
    got = JOBS[name](spark, path).toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols
    assert _norm(got, cols) == _norm(expected, cols)
