"""Feature groups as aggregate expressions.

A feature group contributes aggregate expressions (evaluated in one
``groupBy(donor_id)``) and named final expressions over their results.
Groups on the same source share one aggregation, so a full snapshot reads
and shuffles each fact table once, however many groups it asks for. Every
aggregate is algebraic or has a partial form, so Spark combines map-side
before the shuffle and a very large donor never sits in one buffer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Final = tuple[str, Column, str]  # (output name, expression, Spark SQL type)


@dataclass(frozen=True)
class Group:
    """One feature group: aggregates plus finals that read the aggregates by name.

    ``gate`` names an aggregate that counts the group's scope rows; when it
    is 0 every output of the group is NULL (a donor without rows in the
    relevant window gets NULL, never 0).
    """

    name: str
    aggs: Sequence[Column]
    finals: Sequence[Final]
    gate: str | None = None

    @property
    def columns(self) -> list[str]:
        return [n for n, _, _ in self.finals]


def final_columns(groups: Iterable[Group]) -> list[Column]:
    out: list[Column] = []
    for g in groups:
        for name, expr, dtype in g.finals:
            if g.gate:
                expr = F.when(F.col(g.gate) > 0, expr)
            out.append(expr.cast(dtype).alias(name))
    return out


_FIXED_WIDTH = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp",
                "timestamp_ntz")


def _kind(expr_text: str, dtype: str) -> str:
    """Which physical aggregate an expression needs.

    'object': percentiles (typed imperative buffers, object hash aggregate);
    'sort': string or nested buffers (sort-based aggregate);
    'hash': fixed-width buffers (code-generated hash aggregate).
    """
    low = expr_text.lower()
    if "percentile" in low or "median(" in low:
        return "object"
    if "max_by(" in low or "min_by(" in low:
        return "sort"
    if dtype.startswith("decimal") or dtype in _FIXED_WIDTH:
        return "hash"
    return "sort"


def run_groups(rows: DataFrame, groups: Iterable[Group], key: str | Sequence[str] = "donor_id",
               base_aggs: Sequence[Column] = (), having: Column | None = None, split_min: int = 24) -> DataFrame:
    """Evaluate the groups with one aggregation pass over ``rows`` keyed by ``key``.

    Wide aggregations are split by buffer kind so the fixed-width bulk runs
    in Spark's code-generated hash aggregate instead of falling back to a
    sort-based aggregate because of a few string, struct or percentile
    buffers; the parts are joined on the key (each is already partitioned
    by it). Narrow aggregations stay in one piece.
    """
    groups = list({g.name: g for g in groups}.values())
    keys = [key] if isinstance(key, str) else list(key)
    aggs: list[Column] = list(base_aggs)
    for g in groups:
        aggs.extend(g.aggs)
    if len(aggs) < split_min:
        agg = rows.groupBy(*keys).agg(*aggs)
    else:
        types = rows.groupBy(*keys).agg(*aggs).dtypes[len(keys):]
        parts: dict[str, list[Column]] = {"hash": [], "sort": [], "object": []}
        for a, (_, dtype) in zip(aggs, types):
            parts[_kind(a._jc.toString(), dtype)].append(a)
        pieces = [rows.groupBy(*keys).agg(*cols) for cols in parts.values() if cols]
        agg = pieces[0]
        for piece in pieces[1:]:
            agg = agg.join(piece, keys)
    if having is not None:
        agg = agg.where(having)
    return agg.select(*keys, *final_columns(groups))
