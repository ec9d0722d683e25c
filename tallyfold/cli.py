"""Five-minute roll-ups of JSON analytics events: run the service, back-fill it, or run a ready-made job."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.projects import Projects
from tallyfold.operators.store import to_stored_rollups
from tallyfold.plans import catalog
from tallyfold.plans.backfill import rebuild_targets
from tallyfold.session import start_session
from tallyfold.sinks.connector import ConnectorStore
from tallyfold.sinks.documents import FORMATS, NESTED_FORMATS, DocumentStore
from tallyfold.sinks.tables import write_table
from tallyfold.sources.projects import read_project_file
from tallyfold.sources.records import folder_stream, kafka_stream
from tallyfold.sources.tables import SCHEMAS, read_address_blocks
from tallyfold.streaming.runs import START_POSITIONS
from tallyfold.streaming.service import RollupService, ServiceSettings
from tallyfold.workspace import IterationCheckpoint


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def whole_number(text: str) -> int:
        if int(text) < minimum:
            raise ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return whole_number


def _load_projects(
    spark: SparkSession, path: str, snapshots: IterationCheckpoint | None = None
) -> Projects:
    if path.endswith(".json"):
        return Projects(read_project_file(spark, path, snapshots))
    return Projects(spark.read.schema(SCHEMAS["projects"]).parquet(path))


def _load_address_index(spark: SparkSession, options: Namespace) -> AddressIndex:
    ip6_blocks = (
        read_address_blocks(spark, options.ip6_blocks) if options.ip6_blocks else None
    )
    return AddressIndex(
        read_address_blocks(spark, options.ip4_blocks), ip6_blocks, reusable=True
    )


def _read_record_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return kafka_stream(
            spark, *options.kafka, start=options.start, max_records=options.fetch_limit
        )
    return folder_stream(spark, options.records, max_files=options.fetch_limit)


def _build_connector_store(options: Namespace) -> ConnectorStore | None:
    if not options.connector:
        return None
    source, location = options.connector
    mappings_path = f"{options.output}/mappings"
    return ConnectorStore(
        source,
        location,
        mappings_path,
        dict(options.connector_option),
        options.output_partitions,
    )


def _serve(options: Namespace) -> None:
    settings = ServiceSettings(
        batch_seconds=options.batch_seconds,
        output_partitions=options.output_partitions,
        output=options.output,
        checkpoint=options.checkpoint,
        document_format=options.format,
        start=options.start,
        shard_cap=options.intake_cap,
    )
    spark = start_session(dict(options.conf))
    snapshots = IterationCheckpoint()
    service = RollupService(
        settings,
        lambda: _load_projects(spark, options.projects, snapshots),
        _load_address_index(spark, options),
        _build_connector_store(options),
    )
    if options.until_idle:
        service.work_off(_read_record_stream(spark, options))
    else:
        service.start(_read_record_stream(spark, options)).awaitTermination()


def _backfill(options: Namespace) -> None:
    store = _build_connector_store(options) or DocumentStore(
        f"{options.output}/targets", options.format, options.output_partitions
    )
    spark = start_session(dict(options.conf))
    projects = _load_projects(spark, options.projects)
    address_index = _load_address_index(spark, options)
    rebuild_targets(
        spark,
        options.backup,
        store,
        f"{options.output}/backup_quarantine",
        projects,
        address_index,
    )


def _export(options: Namespace) -> None:
    documents = DocumentStore(f"{options.output}/targets", options.format).read(
        start_session(dict(options.conf))
    )
    write_table(to_stored_rollups(documents), options.store)


def _run(options: Namespace) -> None:
    job = catalog.JOBS[options.job]
    if options.output and not catalog.writes_tables(job):
        raise SystemExit(
            f"{options.job} writes no tables of its own; use --result to save its rows"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    result = job(start_session(dict(options.conf)), options.data_dir, **job_kwargs)
    if options.result:
        write_table(result, options.result)
    else:
        result.show(truncate=60)


def _describe(options: Namespace) -> None:
    if options.job:
        print(inspect.getdoc(catalog.JOBS[options.job]))
        return
    for module in catalog.JOB_MODULES:
        print(inspect.getdoc(module).splitlines()[0])
        for name, job in catalog.discover_jobs(module).items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_rollup_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--projects",
        required=True,
        help="the configuration: a .json file or a Parquet table",
    )
    parser.add_argument(
        "--ip4-blocks",
        required=True,
        help="the IPv4 database: a .csv file or a Parquet table",
    )
    parser.add_argument(
        "--ip6-blocks",
        help="the IPv6 database; without it such addresses give no location",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder of the daily targets and the side tables",
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the documents"
    )
    parser.add_argument(
        "--connector",
        nargs=2,
        metavar=("SOURCE", "LOCATION"),
        help="send flat documents to this Spark data source instead; {target} in the location names the target",
    )
    _add_key_value_option(parser, "--connector-option", "an option of the connector")
    _add_key_value_option(parser, "--conf", "a Spark setting")


def _add_serve_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--records", help="folder in which Parquet files of records appear"
    )
    source_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="Kafka topic of records"
    )
    _add_rollup_options(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="folder of the saved progress"
    )
    parser.add_argument(
        "--batch-seconds",
        required=True,
        type=_int_at_least(1),
        help="the batch interval",
    )
    parser.add_argument(
        "--output-partitions",
        required=True,
        type=_int_at_least(0),
        help="writing tasks; 0 is automatic",
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default="latest",
        help="where a new service begins",
    )
    parser.add_argument(
        "--intake-cap",
        type=_int_at_least(1),
        help="most records of one shard to work on at once",
    )
    parser.add_argument(
        "--fetch-limit",
        type=_int_at_least(1),
        help="most files, or Kafka records, to fetch at once",
    )
    parser.add_argument(
        "--until-idle", action="store_true", help="end once the stream is worked off"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    serve = subparsers.add_parser(
        "serve", help="roll up a record stream into daily targets"
    )
    _add_serve_options(serve)
    serve.set_defaults(command=_serve)

    backfill = subparsers.add_parser(
        "backfill", help="rebuild daily targets from a raw backup"
    )
    backfill.add_argument(
        "--backup", required=True, help="Parquet backup of whole arrival days"
    )
    _add_rollup_options(backfill)
    backfill.add_argument(
        "--output-partitions",
        type=_int_at_least(0),
        default=0,
        help="writing tasks; 0 is automatic",
    )
    backfill.set_defaults(command=_backfill)

    export = subparsers.add_parser(
        "export", help="turn daily targets into the table that the store jobs read"
    )
    export.add_argument(
        "--output", required=True, help="the output folder of the service"
    )
    export.add_argument(
        "--format",
        choices=NESTED_FORMATS,
        default="parquet",
        help="format of its documents",
    )
    export.add_argument(
        "--store", required=True, help="where to write the new stored_rollups table"
    )
    _add_key_value_option(export, "--conf", "a Spark setting")
    export.set_defaults(command=_export)

    run = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of input tables"
    )
    run.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.add_argument("--output", help="folder for the tables that the job writes")
    run.add_argument(
        "--result",
        help="save the returned rows as a new Parquet table instead of showing some",
    )
    _add_key_value_option(run, "--conf", "a Spark setting")
    run.set_defaults(command=_run)

    jobs = subparsers.add_parser(
        "jobs", help="list the ready-made jobs, or describe one"
    )
    jobs.add_argument("job", nargs="?", choices=catalog.JOBS, metavar="JOB")
    jobs.set_defaults(command=_describe)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)
