"""Write small hand-built tables as a dataset root for the jobs.

Device ids in these tests (d1, d2, ...) and all names are made up.
"""

from __future__ import annotations

import datetime as dt
import os

from segmentry.sources.schemas import DDL, schema_of

T0 = dt.datetime(2021, 1, 5, 10, 0, 0)


def app(bundle, asn=None, brq=10, first=T0, minutes=60):
    last = None if first is None else first + dt.timedelta(minutes=minutes)
    return (bundle, asn, brq, first, last)


def conn(carrier, kind="Cellular", code=6):
    return (carrier, kind, code)


def device(name="Phone", model="M1", grade="1"):
    return (name, model, "Vendor", "Maker", "OS", "2020", grade)


def activity_row(ifa, period="202101", apps=(), conns=(), cities=(), dev=None, country="QZ"):
    return (ifa, list(apps) if apps is not None else None,
            list(conns) if conns is not None else None,
            [(c,) for c in cities] if cities is not None else None,
            dev if dev is not None else device(), country, period)


_EMPTY: dict[str, str] = {}


def _empty(spark, name: str, folder: str) -> str:
    if name not in _EMPTY:
        path = os.path.join(folder, f"empty-{name}.parquet")
        spark.createDataFrame([], schema_of(name)).coalesce(1).write.parquet(path)
        _EMPTY[name] = path
    return _EMPTY[name]


def write_root(spark, folder: str, **tables) -> str:
    """Write each given table (a list of tuples in declared column order);
    every other dataset is an empty table."""
    os.makedirs(folder, exist_ok=True)
    for name in DDL:
        target = os.path.join(folder, f"{name}.parquet")
        if name in tables:
            df = spark.createDataFrame(tables[name], schema_of(name))
            df.coalesce(1).write.mode("overwrite").parquet(target)
        else:
            os.symlink(_empty(spark, name, os.path.dirname(folder)), target)
    return folder


def taxonomy(*entries):
    """``entries`` of (bundle, level_id, l1, l2, lifestage) -> the three
    lookup tables."""
    master, level, stage, seen_level, seen_stage = [], [], [], set(), set()
    for bundle, level_id, l1, l2, life in entries:
        stage_id = None if life is None else f"s-{life}"
        master.append((bundle, level_id, stage_id))
        if level_id not in seen_level:
            level.append((level_id, l1, l2, "l3"))
            seen_level.add(level_id)
        if life is not None and stage_id not in seen_stage:
            stage.append((stage_id, life))
            seen_stage.add(stage_id)
    return {"app_master": master, "app_level": level, "app_lifestage": stage}
