import math

import duckdb

TABLES = ["left_cells", "right_cells", "matrix_lines", "employees", "departments", "measurements", "vector_cells"]


def normalise(value):
    """A comparable form of a collected value: rounded floats, NaN as text, tuples for rows."""
    import datetime

    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows):
    return sorted((normalise(tuple(r)) for r in rows), key=repr)


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
