"""Run one named job: ``python -m eventide <job> <data_dir> [--out PATH] [--master URL]``.

Jobs are the public ``(spark, data_dir)`` functions of ``eventide.plans``.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import activity, behavior, catalog, chat, goods, staff, tables
from eventide.session import build_session

MODULES = [goods, chat, activity, behavior, staff, catalog, tables]


def jobs() -> dict:
    out = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="eventide")
    ap.add_argument("job", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--master")
    ap.add_argument("--list", action="store_true")
    a = ap.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(table)))
        return
    spark = build_session(a.master, app_name=f"eventide-{a.job}")
    df = table[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
