"""Report measures evaluated under slicers and groupings, with filter overrides.

A *measure* is a formula over additive *parts* (row counts, sums, non-null
counts).  A part may override columns: its own predicate on a column replaces
any slicer or grouping on that column, while slicers on other columns still
apply.  A part may instead clear every slicer and grouping.

Evaluation, for ``by`` groupings and ``filters`` slicers:

1. The input is aggregated once to the grain of ``by``, the sliced columns and
   every overridden column (a *cube*).  When more than one branch below reads
   the cube, it is checkpointed to the shared folder first.  Only parts that
   clear all filters are summed up from the input by themselves.
2. For each distinct set of overridden columns, the cube rows pass the
   slicers on other columns, are grouped by the ``by`` columns not overridden,
   and the parts are conditional sums over them.
3. Those results are joined back to the base groups null-safely (or, when no
   grouping column remains, attached to every group as a scalar subquery), and
   the measure formulas run last.

Output rows are the groups that have input rows under all slicers; with no
``by`` there is always exactly one row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import shared_dir

Predicate = Callable[[Column], Column]


@dataclass(frozen=True)
class Part:
    """An additive aggregate: ``count`` of rows, ``sum`` of a value, or ``count_value`` (non-null values)."""

    kind: str
    value: str | None = None
    where: tuple[tuple[str, Predicate], ...] = ()
    clear_all: bool = False

    @property
    def overrides(self) -> frozenset[str]:
        return frozenset(c for c, _ in self.where)


def part(kind: str, value: str | None = None, clear_all: bool = False, **where: Predicate) -> Part:
    return Part(kind, value, tuple(sorted(where.items(), key=lambda kv: kv[0])), clear_all)


@dataclass(frozen=True)
class Measure:
    """A named formula over parts; ``formula`` maps part columns to the measure column."""

    name: str
    parts: Mapping[str, Part]
    formula: Callable[[Mapping[str, Column]], Column]
    columns: tuple[str, ...] = field(default=())


def _cube_columns(p: Part) -> str:
    return "_n" if p.kind == "count" else (f"_s_{p.value}" if p.kind == "sum" else f"_c_{p.value}")


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    if not on:
        # One row: attach its columns as a single scalar subquery.
        one = right.select(F.struct(*right.columns)).scalar()
        return left.select("*", *[one[c].alias(c) for c in right.columns])
    renamed = right.select(*[F.col(c).alias(f"_j_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_j_{c}"]) for c in on])
    return left.join(renamed, cond, "left").drop(*[f"_j_{c}" for c in on])


def cube_of(frame: DataFrame, grain: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows (``_n``), sums (``_s_<value>``) and non-null counts (``_c_<value>``) per ``grain``, of rows or of a finer cube."""
    fresh = {"_n": F.count(F.lit(1))} | {f"_s_{v}": F.sum(v) for v in values} | {f"_c_{v}": F.count(v) for v in values}
    return frame.groupBy(*grain).agg(*[(F.sum(c) if "_n" in frame.columns else part).alias(c) for c, part in fresh.items()])


def evaluate(
    frame: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Predicate] | None = None,
) -> DataFrame:
    """``by`` columns plus one column per measure, for the groups present under ``filters``.

    ``frame`` has rows, or is a cube of :func:`cube_of` that keeps every column needed.
    """
    filters = dict(filters or {})
    by = list(by)
    parts: dict[str, Part] = {}
    for m in measures:
        for name, p in m.parts.items():
            if parts.setdefault(name, p) != p:
                raise ValueError(f"part {name!r} defined twice differently")
    override_cols = sorted({c for p in parts.values() for c in p.overrides})
    grain = list(dict.fromkeys(by + sorted(filters) + override_cols))
    values = sorted({p.value for p in parts.values() if p.value})
    cube = cube_of(frame, grain, values)

    def sliced(rows: DataFrame, keep: frozenset[str] | None) -> DataFrame:
        for c, pred in filters.items():
            if keep is None or c not in keep:
                rows = rows.where(F.coalesce(pred(F.col(c)), F.lit(False)))
        return rows

    def conditional(name: str, p: Part) -> Column:
        cond = reduce(lambda a, b: a & b, [F.coalesce(pred(F.col(c)), F.lit(False)) for c, pred in p.where], F.lit(True))
        return F.sum(F.when(cond, F.col(_cube_columns(p)))).alias(name)

    # An override only matters where it meets a grouping or slicer column; parts
    # whose overrides touch neither share the base aggregation.
    scope = set(by) | set(filters)
    groups: dict[tuple[bool, frozenset[str]], list[str]] = {}
    for name, p in parts.items():
        effective = frozenset() if p.clear_all else frozenset(p.overrides & scope)
        groups.setdefault((p.clear_all, effective), []).append(name)

    base_parts = groups.pop((False, frozenset()), [])
    if not all(clear for clear, _ in groups):
        # Several branches read the cube: write it once to the shared checkpoint
        # folder so the fact is scanned and shuffled a single time.
        shared_dir(frame.sparkSession)
        cube = cube.checkpoint(eager=True)
    base_rows = sliced(cube, frozenset())
    base_aggs = [conditional(n, parts[n]) for n in base_parts] or [F.count(F.lit(1)).alias("_rows")]
    result = base_rows.groupBy(*by).agg(*base_aggs)
    for (clear, overridden), names in groups.items():
        keys = [] if clear else [c for c in by if c not in overridden]
        # what all customers share comes from a small sum of its own, as the cube may be almost as large as the fact
        everything = sorted({c for n in names for c in parts[n].overrides}) if clear else []
        rows = cube_of(frame, everything, values) if clear else sliced(cube, overridden)
        part_result = rows.groupBy(*keys).agg(*[conditional(n, parts[n]) for n in names])
        result = _null_safe_join(result, part_result, keys)

    cols = {}
    for name, p in parts.items():
        c = F.col(name)
        cols[name] = F.coalesce(c, F.lit(0)).cast("long") if p.kind in ("count", "count_value") else c
    return result.select(*by, *[m.formula(cols).alias(m.name) for m in measures])
