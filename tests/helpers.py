"""Small helpers to build input frames and compare results."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd

from marginkit.sources.tables import COST_OVERRIDES, DELIVERIES, STOCK_LEDGER


def ts(day, hms="00:00:00"):
    return dt.datetime.fromisoformat(f"{day} {hms}")


def delivery(spark_rows):
    """Rows given as dicts with any subset of delivery columns; the rest are filled."""
    out = []
    for i, r in enumerate(spark_rows):
        row = {
            "delivery_no": r.get("delivery_no", f"DO/{i:05d}"), "line_no": r.get("line_no", 1),
            "planned_date": r.get("planned_date"), "delivery_ts": r.get("delivery_ts"),
            "buyer": r.get("buyer"), "brand": r.get("brand"), "item_code": r.get("item_code"),
            "description": r.get("description", "desc " + str(r.get("item_code"))),
            "type2": r.get("type2", "Radial"), "type3": r.get("type3", "PCR"),
            "qty": None if r.get("qty") is None else Decimal(str(r["qty"])),
            "amount_idr": None if r.get("amount_idr") is None else Decimal(str(r["amount_idr"])),
            "amount_usd": None if r.get("amount_usd") is None else Decimal(str(r["amount_usd"])),
            "source_file": r.get("source_file", "export-1"), "exported_at": r.get("exported_at", ts("2026-07-02")),
        }
        out.append(tuple(row[f.name] for f in DELIVERIES.fields))
    return out


def deliveries_df(spark, rows):
    return spark.createDataFrame(delivery(rows), DELIVERIES)


def ledger_df(spark, rows):
    """Rows as dicts: row_no, snapshot, currency, item_code and measure texts."""
    out = []
    for r in rows:
        out.append(tuple(r.get(f.name) if f.name not in ("snapshot", "currency") else
                         r.get(f.name, {"snapshot": "2026-06", "currency": "IDR"}[f.name])
                         for f in STOCK_LEDGER.fields))
    return spark.createDataFrame(out, STOCK_LEDGER)


def overrides_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in COST_OVERRIDES.fields) for r in rows], COST_OVERRIDES)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def frames_equal(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    """Compare a Spark result with a pandas frame as unordered multisets of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda row: tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v))
                            for v in row)
    a = sorted([tuple(_norm(v) for v in r) for r in got.itertuples(index=False)], key=key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
