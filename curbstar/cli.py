"""Build, maintain and query a star schema of parking tickets."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbstar import schemas
from curbstar.plans import fact_writes, maintenance
from curbstar.plans.archiving import archive_before
from curbstar.plans.file_loads import load_incremental, load_initial
from curbstar.plans.payment_loads import (
    POSTED_PAYMENTS,
    PENDING_PAYMENTS,
    post_payments,
)
from curbstar.plans.publishing import publish_folders
from curbstar.plans.withdrawal import roll_back_batch
from curbstar.quality import deliveries
from curbstar.quality.integrity import check_integrity
from curbstar.reports import stored
from curbstar.session import get_session
from curbstar.sources.deliveries import CsvDelivery, Delivery, ParquetDelivery
from curbstar.sources.inputs import read_parquet
from curbstar.sources.ticket_csv import CSV_REJECTS
from curbstar.star.staging import apply_am_pm
from curbstar.star.store import DEFAULT_DATABASE, Star
from curbstar.star.views import create_flat_view
from curbstar.storage.locations import Location
from curbstar.storage.scratch import cached
from curbstar.streaming.jobs import load_continuously
from curbstar.streaming.runner import read_stream

FORMATS = {"csv": CsvDelivery, "parquet": ParquetDelivery}
POLICIES = {
    "append": fact_writes.append_all,
    "new-only": fact_writes.append_new,
    "upsert": fact_writes.upsert_by_summons,
    "replace-months": fact_writes.replace_months,
}
REPORTS = {
    "time-of-year": stored.by_time_of_year,
    "officers": stored.by_officer,
    "vehicle-types": stored.by_vehicle_type,
    "violations": stored.by_violation,
}
ANALYSES = {
    "daily-trend": stored.daily_trend,
    "cube": stored.dashboard_cube,
    "chain-of-command": stored.chain_of_command,
    "repeat-offenders": stored.repeat_offenders,
}

_ROWS_SHOWN = 100


def audit(spark: SparkSession, options: Namespace) -> None:
    """Account for every row of a delivery without loading it."""
    with _create_delivery(options).opened(spark) as (tickets, fines, malformed):
        tickets = apply_am_pm(tickets, options.true_clock)
        if options.rejects:
            deliveries.get_rejected_rows(tickets).write.parquet(options.rejects)
        counts = deliveries.audit_deliveries(tickets, fines, per=())
        _write_or_show(
            counts.withColumn(
                "malformed_records", lit(0 if malformed is None else malformed.count())
            ),
            options,
        )


def initial_load(spark: SparkSession, options: Namespace) -> None:
    """Build the star from a first delivery, replacing whatever it held."""
    load_initial(
        _create_star(spark, options), _create_delivery(options), options.true_clock
    )


def incremental_load(spark: SparkSession, options: Namespace) -> None:
    """Apply a later delivery. After a failure, run the same command again."""
    load_incremental(
        _create_star(spark, options),
        _create_delivery(options),
        options.load_id,
        POLICIES[options.policy],
    )


def stream_load(spark: SparkSession, options: Namespace) -> None:
    """Apply the numbered batches that arrive in a folder as Parquet files."""
    batches = read_stream(spark, options.batches, schemas.TICKET_BATCHES)
    job = load_continuously(
        batches,
        _read_prices(spark, options),
        _create_star(spark, options),
        POLICIES[options.policy],
    )
    if options.follow:
        job.follow(options.follow)
    else:
        job.catch_up()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the months of the fact table that have many small files."""
    _write_or_show(
        maintenance.compact(
            _create_star(spark, options),
            options.max_files,
            target_bytes=options.file_mb << 20,
        ),
        options,
    )


def reprice(spark: SparkSession, options: Namespace) -> None:
    """Set the stored fines from a newer price list."""
    _write_or_show(
        maintenance.reprice(_create_star(spark, options), _read_prices(spark, options)),
        options,
    )


def check(spark: SparkSession, options: Namespace) -> int:
    """Look for repeated surrogate keys and orphaned facts, and exit with 1 if there are any."""
    star = _create_star(spark, options)
    with cached(check_integrity(star.facts.read(), star.members())) as findings:
        _write_or_show(findings, options)
        return 0 if findings.filter("repeated_keys + orphan_facts > 0").isEmpty() else 1


def publish(spark: SparkSession, options: Namespace) -> None:
    """Bring a plain Parquet copy of the five tables up to date, in folders whose paths never change."""
    publish_folders(_create_star(spark, options), Location(spark, options.target))


def archive(spark: SparkSession, options: Namespace) -> None:
    """Move old facts to an archive star, and drop the members that only they used."""
    archive_before(
        _create_star(spark, options),
        Star(spark, options.archive, f"{options.database}_archive"),
        options.before,
    )


def withdraw_batch(spark: SparkSession, options: Namespace) -> None:
    """Undo the facts and the dimension changes of a batch that was appended under the load id batch-N."""
    roll_back_batch(
        _create_star(spark, options),
        read_parquet(spark, options.deliveries, schemas.TICKET_BATCHES),
        options.batch_no,
    )


def load_payments(spark: SparkSession, options: Namespace) -> None:
    """Post the waiting payments, and those of a ledger, whose tickets have been loaded."""
    post_payments(
        _create_star(spark, options),
        options.batch_no,
        options.payments and _read_payments(spark, options),
    )


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the old builds, old versions and replaced partitions that a retention policy may remove."""
    for folder in _create_star(spark, options).superseded():
        print(folder.path)


def report(spark: SparkSession, options: Namespace) -> None:
    """Report the stored tickets and their fines."""
    _write_or_show(
        (REPORTS | ANALYSES)[options.name](_create_star(spark, options)), options
    )


def recovery(spark: SparkSession, options: Namespace) -> None:
    """Report how much of each agency's fines has been recovered."""
    _write_or_show(
        stored.recovery_by_agency(
            _create_star(spark, options), _read_payments(spark, options)
        ),
        options,
    )


def aging(spark: SparkSession, options: Namespace) -> None:
    """Report the unpaid fines by their age."""
    _write_or_show(
        stored.aging(
            _create_star(spark, options),
            _read_payments(spark, options),
            options.closing_date,
        ),
        options,
    )


def refresh_reports(spark: SparkSession, options: Namespace) -> None:
    """Store the five standing reports as named tables, and say where they lie."""
    for table in stored.refresh_report_tables(
        _create_star(spark, options),
        _read_payments(spark, options),
        options.closing_date,
    ):
        print(table.spec.name, table.current().folder.path)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a query over the five tables, the view tickets_flat, and the tables of CSV rejects and payments."""
    star = _create_star(spark, options)
    before = spark.catalog.currentDatabase()
    side_tables = map(star.side_table, (CSV_REJECTS, POSTED_PAYMENTS, PENDING_PAYMENTS))
    star.refresh_names(
        [table for table in (*star.tables, *side_tables) if table.exists()]
    )
    create_flat_view(star)
    spark.catalog.setCurrentDatabase(star.database)
    try:
        _write_or_show(spark.sql(options.query), options)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _create_star(spark: SparkSession, options: Namespace) -> Star:
    return Star(spark, options.star, options.database)


def _create_delivery(options: Namespace) -> Delivery:
    return FORMATS[options.format](options.tickets, options.fines)


def _read_prices(spark: SparkSession, options: Namespace) -> DataFrame:
    return FORMATS[options.format].read_prices(spark, options.fines)


def _read_payments(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_parquet(spark, options.payments, schemas.PAYMENTS)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_ROWS_SHOWN, truncate=False)


def _build_parser() -> ArgumentParser:
    star, prices, tickets, clock, policy, ledger, closing, output = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    star.add_argument(
        "--star", required=True, help="the folder that holds the five tables"
    )
    star.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="the database of their names (%(default)s)",
    )
    prices.add_argument(
        "--fines",
        required=True,
        help="the price list; of several CSV files, the last by name counts",
    )
    prices.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="of --tickets and --fines (%(default)s)",
    )
    tickets.add_argument(
        "--tickets", required=True, help="a ticket file, a folder of them, or a pattern"
    )
    clock.add_argument(
        "--true-clock",
        action="store_true",
        help="respect A and P, so that 0400P is 16:00",
    )
    policy.add_argument(
        "--policy",
        choices=POLICIES,
        default="append",
        help="for stored facts (%(default)s)",
    )
    ledger.add_argument(
        "--payments", required=True, help="the payment ledger, as Parquet"
    )
    closing.add_argument(
        "--closing-date",
        required=True,
        type=date.fromisoformat,
        help="the day of reckoning",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )

    parser = ArgumentParser(prog="curbstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], int | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        return own

    command(audit, tickets, clock, prices, output).add_argument(
        "--rejects",
        help="a new folder for the tickets that cannot become facts, each with its reason",
    )
    command(initial_load, star, tickets, clock, prices)
    command(incremental_load, star, tickets, prices, policy).add_argument(
        "--load-id",
        required=True,
        help="the delivery's name; each name takes effect once",
    )
    streaming = command(stream_load, star, prices, policy)
    streaming.add_argument(
        "--batches", required=True, help="the folder in which the batches arrive"
    )
    streaming.add_argument(
        "--follow",
        type=int,
        metavar="SECONDS",
        help="keep running, and look this often",
    )
    compaction = command(compact, star, output)
    compaction.add_argument(
        "--file-mb",
        type=int,
        default=maintenance.TARGET_FILE_BYTES >> 20,
        help="to aim at",
    )
    compaction.add_argument(
        "--max-files", type=int, help="in each month, whatever their size"
    )
    command(reprice, star, prices, output)
    command(publish, star).add_argument(
        "--target", required=True, help="the folder that holds the five copies"
    )
    archiving = command(archive, star)
    archiving.add_argument(
        "--archive", required=True, help="the folder of the archive star"
    )
    archiving.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first day that stays",
    )
    withdrawal = command(withdraw_batch, star)
    withdrawal.add_argument(
        "--deliveries",
        required=True,
        help="all raw tickets as Parquet, with batch_no from 0",
    )
    withdrawal.add_argument(
        "--batch-no", required=True, type=int, help="the batch to withdraw"
    )
    posting = command(load_payments, star)
    posting.add_argument(
        "--payments",
        help="a ledger, as Parquet; without one only waiting payments are tried",
    )
    posting.add_argument(
        "--batch-no",
        required=True,
        type=int,
        help="the latest delivery, noted on each posting",
    )
    command(check, star, output)
    command(superseded, star)
    command(report, star, output).add_argument("name", choices=REPORTS | ANALYSES)
    command(recovery, star, ledger, output)
    command(aging, star, ledger, closing, output)
    command(refresh_reports, star, ledger, closing)
    command(sql, star, output).add_argument("query")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbstar").setLevel(logging.INFO)
    return options.run(get_session(), options) or 0
