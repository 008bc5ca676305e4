"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "tweet_raw", "account_timeline", "contenders", "state_aliases",
    "state_weights", "tone_lexicon", "emotion_lexicon", "reply_links",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), places)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in con.sql(sql).fetchall())


def near(a, b) -> bool:
    """Equal up to the last digits of floating-point numbers."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(near, a, b))
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def only_rounded_apart(got: Counter, want: Counter, places: int) -> bool:
    """Whether rows differ only since equal numbers lie on either side of a rounding border."""
    extra, missing = (sorted((rows - others).elements(), key=lambda r: str(norm(r, places - 1))) for rows, others in ((got, want), (want, got)))
    return len(extra) == len(missing) and all(map(near, extra, missing))


def assert_same(df, con, sql: str, places: int = 6) -> None:
    exact, wanted = rows_of_spark(df, 15), rows_of_duck(con, sql, 15)
    got, want = (Counter(norm(r, places) for r in rows.elements()) for rows in (exact, wanted))
    missing = want - got
    extra = got - want
    if missing and extra and only_rounded_apart(exact, wanted, places):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    names = [f.name for f in df.schema.fields]
    duck_names = list(con.sql(sql).columns)
    assert names == duck_names, (names, duck_names)
