"""Command-line interface. Run ``python -m caseload --help`` to list the commands."""

import argparse
import inspect
from collections.abc import Sequence

from caseload.documents.mappings import mappings_from_files
from caseload.documents.rebuild import rebuild_from_folders
from caseload.plans.index import discover_jobs
from caseload.session import build_session
from caseload.sources.datasets import DatasetStore
from caseload.sources.tables import read_table
from caseload.streaming.batches import read_arrivals
from caseload.streaming.counts import start_intake_counts
from caseload.streaming.keyed_loads import start_actor_sync, start_organisation_load

# Maps each source table to the function that starts its streaming query.
_STREAMS = {
    "actor_rows": start_actor_sync,
    "organisations": start_organisation_load,
    "treatments": start_intake_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="caseload")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help=_run.__doc__)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    run_parser.add_argument(
        "--out",
        help="store for the job's datasets and result; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    rebuild_parser = subparsers.add_parser("rebuild", help=_run_rebuild.__doc__)
    rebuild_parser.add_argument(
        "--landing", required=True, nargs="+", help="folders of ENTITY.json files"
    )
    rebuild_parser.add_argument(
        "--mappings", required=True, help="folder of ENTITY-mappings.json files"
    )
    rebuild_parser.add_argument(
        "--out", required=True, help="store for the entity tables and the quarantine"
    )
    rebuild_parser.set_defaults(command=_run_rebuild)

    stream_parser = subparsers.add_parser("stream", help=_run_stream.__doc__)
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--data",
        required=True,
        help="folder with the table whose schema the arriving files have",
    )
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--out", required=True, help="store for the stream's tables and progress"
    )
    stream_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it the stream ends when no file waits",
    )
    stream_parser.set_defaults(command=_run_stream)

    options = parser.parse_args(argv)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of tables."""
    spark = build_session()
    job = discover_jobs()[options.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, options.out)
        if accepts_out_dir
        else job(spark, options.data)
    )
    if options.out:
        DatasetStore.at(spark, options.out).section("results").save(options.job, result)
    else:
        result.show()


def _run_rebuild(options: argparse.Namespace) -> None:
    """Rebuild the service directory from folders of downloaded files."""
    spark = build_session()
    mappings = mappings_from_files(spark, options.mappings)
    for entity, df in rebuild_from_folders(
        DatasetStore.at(spark, options.out), mappings, *options.landing
    ).items():
        print(f"{entity}: {df.count()} documents")


def _run_stream(options: argparse.Namespace) -> None:
    """Stream incoming files into the stored people, organisations or intake counts."""
    spark = build_session()
    stream_df = read_arrivals(
        spark, options.landing, read_table(spark, options.data, options.table).schema
    )
    _STREAMS[options.table](
        stream_df, DatasetStore.at(spark, options.out), options.every
    ).awaitTermination()


if __name__ == "__main__":
    main()
