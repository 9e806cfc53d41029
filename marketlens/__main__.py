"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files marketlens.zip marketlens/__main__.py JOB ROOT OUT [--partition-by COL ...]
    python -m marketlens JOB ROOT OUT [--partition-by COL ...]

JOB is a job name (for example ``deal_report`` or ``overview``), ROOT the
folder of input tables and OUT the folder to write.  With ``--partition-by``
only the partitions present in the result are replaced.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens.jobs import dashboards, facts, history, live, platform, reports, streams, summaries
from marketlens.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from marketlens.sources.sinks import overwrite_partitions

MODULES = [facts, history, summaries, reports, platform, dashboards, live, streams]


def jobs() -> dict:
    """Every job function taking ``(spark, root)``, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root")
    parser.add_argument("out")
    parser.add_argument("--partition-by", nargs="*", default=[])
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"marketlens-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    df = jobs()[args.job](spark, args.root)
    if args.partition_by:
        overwrite_partitions(df, args.out, args.partition_by)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
