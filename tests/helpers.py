"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(tables_dir: str, sql: str, tables=("liquor_sales", "sales_drop_files", "declared_columns", "store_licenses")):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql)


def split_csv(body: str):
    """Independent character-by-character CSV splitter used as a brute-force reference.

    Returns (record_text, fields) pairs; fields is None for a record cut off inside quotes.
    """
    if body.startswith("﻿"):
        body = body[1:]
    out = []
    i, n = 0, len(body)
    while i < n:
        start = i
        fields, cur, inq, at_start = [], [], False, True
        while i < n:
            ch = body[i]
            if inq:
                if ch == '"':
                    if i + 1 < n and body[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    inq = False
                    i += 1
                    continue
                cur.append(ch)
                i += 1
                continue
            if ch == '"' and at_start:
                inq, at_start = True, False
                i += 1
                continue
            if ch == ",":
                fields.append("".join(cur))
                cur, at_start = [], True
                i += 1
                continue
            if ch == "\n":
                break
            cur.append(ch)
            at_start = False
            i += 1
        text = body[start:i]
        if i < n and body[i] == "\n":
            i += 1
        if inq:
            out.append((text, None))
            continue
        if text.endswith("\r"):
            text = text[:-1]
            if cur and cur[-1] == "\r":
                cur.pop()
        fields.append("".join(cur))
        if text:
            out.append((text, fields))
    return out
