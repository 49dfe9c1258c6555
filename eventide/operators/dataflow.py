"""Dataflow shapes: unions, connected streams, side outputs, layout and callbacks.

A stream job can merge streams, map two streams of different types into one,
copy rows to tagged side outputs or lay a table out by key before a write.
On DataFrames these are projections and unions, so they stay inside the
optimizer and keep their filters and column pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge frames of one shape by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_map(left: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
                right: DataFrame, right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs, each with its own function, into one output."""
    return left_fn(left).unionByName(right_fn(right))


def split_outputs(df: DataFrame, rules: Sequence[tuple[str, Column]],
                  main: str = "main") -> dict[str, DataFrame]:
    """Tag rows by the first matching rule; ``main`` keeps every row.

    Returns one frame per tag. Each output is a filter on the same tagged
    plan, so Spark prunes and pushes each one separately.
    """
    tag = None
    for name, cond in rules:
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    tagged = df.withColumn("_tag", tag if tag is not None else F.lit(None).cast("string"))
    outs = {main: tagged.drop("_tag")}
    for name, _ in rules:
        outs[name] = tagged.where(F.col("_tag") == name).drop("_tag")
    return outs


def redistribute(df: DataFrame, how: str = "even", num: int | None = None,
                 keys: Sequence[str] = (), by: Column | None = None) -> DataFrame:
    """Lay a table out before a write: ``even`` (round robin), ``key`` (hash of
    ``keys``), ``range`` (ranges of ``keys``) or ``custom`` (partition id ``by``)."""
    n = num or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if how == "even":
        return df.repartition(n)
    if how == "key":
        return df.repartition(n, *keys)
    if how == "range":
        return df.repartitionByRange(n, *keys)
    if how == "custom":
        return df.repartition(n, F.pmod(by, F.lit(n)))
    raise ValueError(how)


def process_rows(df: DataFrame, fn: Callable, schema: str, setup: Callable | None = None,
                 teardown: Callable | None = None) -> DataFrame:
    """Run a per-row callback with setup and teardown in each task.

    ``fn(row_dict, state)`` returns an iterable of output tuples (zero or
    more). ``setup(task_index)`` builds the task's state and ``teardown(state)``
    always runs, even when a row fails. Rows travel in Arrow batches.
    """
    import pandas as pd

    cols = [c.strip().split()[0] for c in schema.split(",")]

    def run(batches: Iterable[pd.DataFrame]):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        state = setup(ctx.partitionId() if ctx else 0) if setup else None
        try:
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    out.extend(fn(rec, state))
                yield pd.DataFrame(out, columns=cols)
        finally:
            if teardown:
                teardown(state)

    return df.mapInPandas(run, schema)


def process_keyed(df: DataFrame, keys: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """Run a callback that reads its current key over each key's rows.

    ``fn(key_tuple, pandas_frame)`` returns a pandas frame. Rows arrive sorted by key in Arrow
    batches of many keys; only a key that goes on in the next batch is held back. Each group is
    handed over whole, so callers should pre-aggregate hot keys first.
    """
    import pandas as pd

    keys = list(keys)

    def run(batches: Iterable[pd.DataFrame]):
        held: list[pd.DataFrame] = []
        for pdf in batches:
            if not len(pdf):
                continue
            groups = [g for _, g in pdf.groupby(keys, sort=False, dropna=False)]
            if held and not _key(held[0]) == _key(groups[0]):
                yield fn(_key(held[0]), pd.concat(held, ignore_index=True))
                held = []
            groups[0] = pd.concat([*held, groups[0]], ignore_index=True) if held else groups[0]
            done = [fn(_key(g), g.reset_index(drop=True)) for g in groups[:-1]]
            if done:
                yield pd.concat(done, ignore_index=True)
            held = [groups[-1]]
        if held:
            yield fn(_key(held[0]), pd.concat(held, ignore_index=True))

    def _key(group: pd.DataFrame) -> tuple:
        return tuple(None if pd.isna(v) else v for v in group[keys].iloc[0])

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)
