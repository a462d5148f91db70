"""Run a job on a directory of input tables and write its result.

python -m quaytally shipment_report DATA_DIR OUTPUT_DIR
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from quaytally.folders import reserve_next_version, retry_on_conflict
from quaytally.operators import (
    bookings,
    containers,
    documents,
    estimates,
    groups,
    ledger_checks,
    listings,
    predictions,
    terminals,
)
from quaytally.plans import exports, history, ledgers, reports, retention, runs
from quaytally.sources import downloads, pages, pdfs
from quaytally.streaming import arrivals, ingest, releases

JOB_MODULES = [
    runs,
    reports,
    ledgers,
    exports,
    history,
    retention,
    pages,
    downloads,
    pdfs,
    listings,
    ledger_checks,
    documents,
    terminals,
    bookings,
    containers,
    groups,
    estimates,
    predictions,
    ingest,
    releases,
    arrivals,
]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SESSION_SETTINGS = {
    # AQE picks broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Even a few rows can fan out to hundreds of directories, so keep small stages on all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Longer jobs and streaming queries reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Captures can arrive arbitrarily late, so streaming state must be kept on disk, not on heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name: public functions that require exactly `spark` and `data_dir`."""
    jobs = {}
    for module in modules:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                parameters = inspect.signature(member).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = argparse.ArgumentParser(
        prog="quaytally", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="the folder with the job's input")
        job_parser.add_argument(
            "output_dir", help="the folder with the tables that jobs keep"
        )
        job_parser.add_argument(
            "--discard-result",
            action="store_true",
            help=f"write only the job's own tables, not its result to results/{name}",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                if param.annotation is bool:
                    arg_options = {"action": argparse.BooleanOptionalAction}
                else:
                    arg_type = (*get_args(param.annotation), param.annotation)[0]
                    arg_options = {"type": getattr(arg_type, "fromisoformat", arg_type)}
                    if get_origin(param.annotation) is Sequence:
                        arg_options["nargs"] = "*"
                flag = f"--{param.name.replace('_', '-')}"
                job_parser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **arg_options,
                )

    arguments = vars(parser.parse_args(argv))
    job, discard_result = arguments.pop("job"), arguments.pop("discard_result")
    result_dir = f"{arguments['output_dir']}/results/{job.__name__}"
    if "output_dir" not in inspect.signature(job).parameters:
        del arguments["output_dir"]

    conf = SparkConf().setAppName(job.__name__).setAll(list(SESSION_SETTINGS.items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    # The default of 200 partitions is too high in local mode: streams keep state files for each.
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)

    result_df = retry_on_conflict(lambda: job(spark, **arguments))
    if not discard_result:
        result_path = reserve_next_version(spark, result_dir)
        result_df.write.parquet(result_path)
        print(result_path)


if __name__ == "__main__":
    main()
