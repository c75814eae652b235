"""Helpers shared by the query functions."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reference_sql(name: str) -> str:
    """Reference SQL of a query, stated over the feeds as views."""
    return resources.files("gridform.plans").joinpath(f"sql/{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    root = resources.files("gridform.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select the published columns in order, cast to their types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def cols(spec: str) -> list[tuple[str, str]]:
    """Parse ``"a int, b string"`` into [(a, int), (b, string)]."""
    out = []
    for part in spec.split(","):
        name, typ = part.strip().rsplit(" ", 1)
        out.append((name.strip(), typ.strip()))
    return out
