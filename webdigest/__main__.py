"""Run one job and save its result: ``python -m webdigest JOB TABLES_DIR OUTPUT``.

``JOB`` is the name of any job in :mod:`webdigest.plans` (for example
``html_to_text``, ``crawl``, ``newsletter``); its ``(spark, tables_dir)``
result is written to ``OUTPUT`` as Parquet (``--format`` changes that).
``--set name=value`` gives a job's other parameters; a value ``module:name``
is imported, such as a model client::

    python -m webdigest newsletter /data/tables /out/letters --set client_factory=mymodels:Client
    python -m webdigest load_inbox /data/tables /out/outcomes --set root=s3a://newsroom-lake \\
        --set news_path=s3a://lake/news --set rejects_path=s3a://lake/news_rejects --set create=True

``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import re
import sys

from webdigest.plans import counters, crawl, digest, inbox, links, load, news, pages, provenance, responses, status

MODULES = (pages, links, crawl, inbox, responses, news, digest, status, counters, load, provenance)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def parameter(text: str) -> tuple:
    """``name, value`` of ``name=value``: an imported object, a Python literal or plain text."""
    name, _, value = text.partition("=")
    if named := re.fullmatch(r"([A-Za-z_][\w.]*):([A-Za-z_]\w*)", value):
        return name, getattr(importlib.import_module(named[1]), named[2])
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="webdigest", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in available:
        parser.print_usage()
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"webdigest-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir, **dict(args.set)).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
