"""The command line: one subcommand per job. Run it with ``python -m orderflow`` or ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderflow.audits import topic as topic_audits
from orderflow.lakehouse import LIVE_VIEWS, STORED_TABLES, Lakehouse
from orderflow.layers import maintenance
from orderflow.layers.events import (
    build_order_events,
    build_invalid_probe_event,
    publish_events,
)
from orderflow.layers.inspection import (
    DECLARED_SCHEMAS,
    check_schema,
    copy_and_verify,
    inspect_layer,
)
from orderflow.plans.catalog import discover_plans
from orderflow.schemas import EVENT_SCHEMA, EVENT_V2_SCHEMA
from orderflow.session import build_session
from orderflow.sources.folder import Folder
from orderflow.sources.tables import table_path
from orderflow.sources.topics import Topic, open_topic
from orderflow.streaming.monitor import LagMonitor
from orderflow.warehouse.loader import export_totals, read_gold_files

Command = Callable[[SparkSession, Namespace], int | None]
MONITORS = {
    "quality_alerts": Lakehouse.start_quality_watch,
    "price_review": Lakehouse.start_price_check,
    "late_events": Lakehouse.start_late_routing,
}


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Parse the topic's messages into Bronze."""
    schema = EVENT_V2_SCHEMA if args.wide_schema else EVENT_SCHEMA
    _build_lakehouse(spark, args).start_bronze(
        _open_topic_from_args(spark, args), args.every, schema
    ).awaitTermination()


def silver(spark: SparkSession, args: Namespace) -> None:
    """Validate Bronze into Silver and the quarantine."""
    _build_lakehouse(spark, args).start_silver(
        args.every, not args.per_batch, args.keep_unidentified
    ).awaitTermination()


def gold(spark: SparkSession, args: Namespace) -> None:
    """Sum each Silver micro-batch per order into Gold."""
    _build_lakehouse(spark, args).start_gold(args.every).awaitTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Add new Gold batches to the warehouse."""
    lakehouse = _build_lakehouse(spark, args)
    if args.gold_files:
        _print_loaded_batches(
            lakehouse.warehouse.load(read_gold_files(Folder(spark, args.gold_files)))
        )
    else:
        _print_loaded_batches(lakehouse.load())


def run(spark: SparkSession, args: Namespace) -> None:
    """Take all new messages through the four jobs."""
    _print_loaded_batches(
        _build_lakehouse(spark, args).catch_up(
            _open_topic_from_args(spark, args), unique=not args.per_batch
        )
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's totals and ledger with what Gold says."""
    lakehouse = _build_lakehouse(spark, args)
    lakehouse.warehouse.rebuild(lakehouse.all_gold())


def import_gold(spark: SparkSession, args: Namespace) -> None:
    """Take in a Parquet table of Gold rows with their file paths from another writer, and load it."""
    lakehouse = _build_lakehouse(spark, args)
    lakehouse.gold_files.add(spark.read.parquet(args.rows))
    _print_loaded_batches(lakehouse.warehouse.load(lakehouse.gold_files.gold()))


def clean_gold(spark: SparkSession, args: Namespace) -> None:
    """Move what the warehouse has merged from Gold to an archive."""
    _build_lakehouse(spark, args).clean_gold()


def feed(spark: SparkSession, args: Namespace) -> None:
    """Mark each Silver event new exactly once, for the live views."""
    _build_lakehouse(spark, args).start_feed(args.every).awaitTermination()


def view(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view current from the feed."""
    _build_lakehouse(spark, args).start_view(args.name, args.every).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch the layers for bursts of invalid events, implausible prices or late events."""
    MONITORS[args.name](_build_lakehouse(spark, args), args.every).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> int:
    """Check the three streams once. The exit status is 1 if any of them raises an alert."""
    return int(
        bool(
            LagMonitor(
                _build_lakehouse(spark, args), _open_topic_from_args(spark, args)
            ).check()
        )
    )


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Print the size, schema and first rows of a layer or live view."""
    print(
        inspect_layer(
            args.name, _build_lakehouse(spark, args).read_as_stored(args.name)
        )
    )


def schema(spark: SparkSession, args: Namespace) -> None:
    """Compare the columns that a layer's files have with those that the jobs declare."""
    _write_or_show(
        check_schema(
            args.name, _build_lakehouse(spark, args).read_as_stored(args.name)
        ),
        args,
    )


def sql_names(spark: SparkSession, args: Namespace) -> None:
    """Make the totals and the ledger readable in SQL, as views in a namespace of the catalog."""
    _build_lakehouse(spark, args).warehouse.name_in_sql(args.namespace)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's old versions, which a retention policy may remove."""
    for uri in _build_lakehouse(spark, args).warehouse.tables.superseded():
        print(uri)


def totals(spark: SparkSession, args: Namespace) -> None:
    """Deliver the order totals in order of id."""
    _write_or_show(
        export_totals(_build_lakehouse(spark, args).warehouse.totals()), args
    )


def copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a layer to another folder and prove that it reads back unchanged."""
    copy_and_verify(
        _build_lakehouse(spark, args).read(args.name),
        Folder(spark, args.target),
        args.replace,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite Silver to a new folder, by event date and without repeats."""
    maintenance.compact_silver(
        _build_lakehouse(spark, args).read("silver"), Folder(spark, args.target)
    )


def recompute(spark: SparkSession, args: Namespace) -> None:
    """Compute all order totals straight from Bronze, as a new version under the target."""
    maintenance.backfill_summary(
        _build_lakehouse(spark, args).read_bronze(), Folder(spark, args.target)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Add those events of a Parquet table to Silver that it has never seen."""
    lakehouse = _build_lakehouse(spark, args)
    maintenance.merge_new_events(
        spark.read.parquet(args.events), lakehouse.silver, lakehouse.quarantine
    )


def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Hand repairable quarantined events to the Silver job, and store the others in a folder."""
    lakehouse = _build_lakehouse(spark, args)
    quarantined = lakehouse.read("quarantine")
    accepted = lakehouse.read("silver")
    maintenance.reprocess_quarantine(
        quarantined, accepted, lakehouse.released, Folder(spark, args.remaining)
    )


def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's faulty messages, with the reason, to a new folder."""
    topic_audits.dead_letters(_open_topic_from_args(spark, args).read()).write.parquet(
        args.target
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the topic and all layers to a new folder, in the form that plans read."""
    tables = {
        "order_messages": _open_topic_from_args(spark, args).read(),
        **_build_lakehouse(spark, args).tables(),
    }
    for name, rows in tables.items():
        rows.write.parquet(table_path(args.data_dir, name))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the life-cycle events of stored orders and their lines."""
    events = build_order_events(
        spark.read.parquet(args.orders), spark.read.parquet(args.lines)
    )
    publish_events(events, _open_topic_from_args(spark, args))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of events, such as Bronze."""
    publish_events(spark.read.parquet(args.events), _open_topic_from_args(spark, args))


def probe(spark: SparkSession, args: Namespace) -> None:
    """Publish one invalid event, which should then turn up in the quarantine."""
    publish_events(
        build_invalid_probe_event(spark, args.event_id),
        _open_topic_from_args(spark, args),
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, report, model or drill over a folder of exported tables."""
    _write_or_show(discover_plans()[args.name](spark, args.data_dir), args)


def build_parser() -> ArgumentParser:
    root, topic, schedule, repeats, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    settings = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "KEY=VALUE",
    }
    root.add_argument(
        "--root", required=True, help="path or URI under which all layers are kept"
    )
    root.add_argument(
        "--location",
        **settings,
        help="keep one folder elsewhere, such as warehouse=<uri>",
    )
    root.add_argument(
        "--source-option", **settings, help="for the file streams between the layers"
    )
    topic.add_argument(
        "--topic",
        required=True,
        help="kafka:<servers>/<name>, jsonl:<folder> or archive:<folder>",
    )
    topic.add_argument("--topic-option", **settings, help="for the topic's connector")
    schedule.add_argument(
        "--every",
        help="run on at this interval, such as '30 seconds'; else stop when caught up",
    )
    repeats.add_argument(
        "--per-batch",
        action="store_true",
        help="drop repeats only within a micro-batch",
    )
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )

    parser = ArgumentParser(
        prog="orderflow", description="Order events from message topic to warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: ArgumentParser, **positionals: Sequence[str] | None
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for name, choices in positionals.items():
            added.add_argument(
                name,
                choices=choices,
                metavar=name.upper(),
                help=", ".join(choices or ()),
            )
        return added

    add(bronze, root, topic, schedule).add_argument(
        "--wide-schema",
        action="store_true",
        help="also keep channel and schema_version",
    )
    add(silver, root, schedule, repeats).add_argument(
        "--keep-unidentified",
        action="store_true",
        help="quarantine every row without an id, not one per batch",
    )
    add(gold, root, schedule)
    add(load, root).add_argument(
        "--gold-files",
        help="load a plain folder of Gold files instead of the Gold layer",
    )
    add(run, root, topic, repeats)
    add(rebuild, root)
    add(import_gold, root, rows=None)
    add(clean_gold, root)
    add(feed, root, schedule)
    add(view, root, schedule, name=list(LIVE_VIEWS))
    add(watch, root, schedule, name=list(MONITORS))
    add(monitor, root, topic)
    add(inspect, root, name=[*STORED_TABLES, *LIVE_VIEWS])
    add(schema, root, output, name=list(DECLARED_SCHEMAS))
    add(sql_names, root, namespace=None)
    add(superseded, root)
    add(totals, root, output)
    add(copy, root, name=list(STORED_TABLES), target=None).add_argument(
        "--replace",
        action="store_true",
        help="take the place of an existing target, which is kept beside it",
    )
    add(compact, root, target=None)
    add(recompute, root, target=None)
    add(merge, root, events=None)
    add(reprocess, root, remaining=None)
    add(dead_letters, topic, target=None)
    add(export, root, topic, data_dir=None)
    add(backfill, topic, orders=None, lines=None)
    add(publish, topic, events=None)
    add(probe, topic, event_id=None)
    add(plan, output, name=sorted(discover_plans()), data_dir=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(build_session(args.command.__name__), args) or 0


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(
        Folder(spark, args.root), dict(args.source_option), dict(args.location)
    )


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, dict(args.topic_option))


def _print_loaded_batches(batches: int) -> None:
    print(f"batches loaded: {batches}")


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)
