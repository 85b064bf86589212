"""Run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files wordloom.zip -m wordloom.cli top_words /data/tables /data/out/top

or, with PySpark installed locally, ``python -m wordloom.cli JOB TABLES OUT``.
Some jobs read text files instead of tables, and parameters of a job's function
are set by name:

    python -m wordloom.cli word_count_text_files "/data/texts/*.txt" /data/out/words --set profile_name=ascii
    python -m wordloom.cli incremental_word_count /data/tables /data/out/words --set state_root=/data/state

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.plans import (
    corpus,
    documents,
    exports,
    facts,
    features,
    files,
    generate,
    neighbours,
    releases,
    runs,
    sinks,
    vocabulary,
)
from wordloom.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name."""
    modules = (corpus, documents, exports, facts, features, files, generate, neighbours, releases, runs, sinks, vocabulary)
    found: dict[str, Job] = {}
    for module in (*modules, streaming_jobs):
        for name in (*getattr(module, "JOBS", ()), *getattr(module, "TEXT_JOBS", ())):
            found[name] = getattr(module, name)
    return found


def parameters(job: Job, settings: list[str]) -> dict[str, object]:
    """Keyword arguments of ``job`` from ``name=value`` settings; numbers become numbers."""
    known = list(inspect.signature(job).parameters)[2:]
    found: dict[str, object] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has {known}")
        try:
            number = float(value)
            found[name] = int(value) if value.lstrip("-").isdigit() else number
        except ValueError:
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table, or text files")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    try:
        settings = parameters(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = SparkSession.builder.appName(f"wordloom-{args.job}").getOrCreate()
    result = job(spark, args.tables, **settings)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
