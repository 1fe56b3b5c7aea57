"""Staging table rows as a sequence of files for streaming tests."""

from __future__ import annotations

import os

import duckdb


def stage_chunks(src_parquet: str, folder: str, order: str, chunks: int, first: int = 0,
                 last: int | None = None) -> None:
    """Write rows of ``src_parquet`` into ``chunks`` files by ranges of
    ``order`` (chunk k holds the k-th range); only chunks first..last are
    written now, so a test can add the rest later."""
    os.makedirs(folder, exist_ok=True)
    last = chunks - 1 if last is None else last
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for k in range(first, last + 1):
        path = os.path.join(folder, f"part-{k:04d}.parquet")
        con.execute(f"""
            COPY (SELECT * EXCLUDE (_k) FROM (
                    SELECT *, ntile({chunks}) OVER (ORDER BY {order}) - 1 AS _k
                    FROM read_parquet('{src_parquet}')) WHERE _k = {k})
            TO '{path}' (FORMAT PARQUET)""")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
