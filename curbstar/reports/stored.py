"""Core reports computed from the stored star schema tables.

Attributes such as agency and description come from the dimension row that each fact references.
"""

import datetime

from pyspark.sql import DataFrame

from curbstar.reports import officers, payments, periods, vehicles, violations
from curbstar.schemas import schema_of
from curbstar.session import run_concurrently
from curbstar.star.dimensions import ISSUER, TIME, VEHICLE, VIOLATION
from curbstar.star.store import Star
from curbstar.storage.tables import Table, TableSpec


def by_time_of_year(star: Star) -> DataFrame:
    """Aggregate tickets and fines by year, quarter, month and weekday."""
    return periods.summarize_by_month_and_weekday(star.ticket_facts([TIME]))


def by_officer(star: Star) -> DataFrame:
    """Summarize tickets, fines and activity per officer, with an overall rank."""
    return officers.summarize_by_officer(
        star.ticket_facts([TIME]),
        star.dimensions[ISSUER].read(),
        [ISSUER.surrogate_key],
    )


def by_vehicle_type(star: Star) -> DataFrame:
    """Aggregate tickets, vehicles and fines by body type."""
    return vehicles.by_body_type(
        star.facts.read(), star.dimensions[VEHICLE].read(), [VEHICLE.surrogate_key]
    )


def by_violation(star: Star) -> DataFrame:
    """Return total fines per violation."""
    return violations.summarize_by_violation(star.ticket_facts([VIOLATION]))


def recovery_by_agency(star: Star, ledger: DataFrame) -> DataFrame:
    """Summarize fine recovery by issuing agency, based on the payment ledger."""
    return payments.recovery_by_agency(star.ticket_facts([ISSUER, TIME]), ledger)


def daily_trend(star: Star) -> DataFrame:
    """Return daily ticket counts per precinct, with a seven-day moving average and year-to-date fines."""
    return periods.daily_trend(star.ticket_facts([VIOLATION, TIME]))


def dashboard_cube(star: Star) -> DataFrame:
    """Build a dashboard cube of totals over quarter, agency and body type."""
    members = star.members([VEHICLE, ISSUER])
    join_keys = ([VEHICLE.surrogate_key], [ISSUER.surrogate_key])
    return vehicles.build_dashboard_cube(
        star.ticket_facts([TIME]), members[VEHICLE], members[ISSUER], *join_keys
    )


def chain_of_command(star: Star) -> DataFrame:
    """Roll up tickets and fines by agency, command and squad, with a grand total."""
    return officers.roll_up_by_command(
        star.facts.read(), star.dimensions[ISSUER].read(), [ISSUER.surrogate_key]
    )


def repeat_offenders(star: Star) -> DataFrame:
    """Find vehicles with five or more tickets in any 30-day window."""
    offenders = vehicles.find_repeat_offenders(
        star.ticket_facts([TIME]), key=[VEHICLE.surrogate_key]
    )
    plates = (
        star.dimensions[VEHICLE]
        .read()
        .select(VEHICLE.surrogate_key, *VEHICLE.natural_key)
    )
    return plates.join(offenders, VEHICLE.surrogate_key).drop(VEHICLE.surrogate_key)


def aging(star: Star, ledger: DataFrame, closing_date: datetime.date) -> DataFrame:
    """Summarize open bills by aging bucket, as of the closing date."""
    return payments.aging_report(star.ticket_facts([TIME]), ledger, closing_date)


def refresh_report_tables(
    star: Star, ledger: DataFrame, closing_date: datetime.date
) -> list[Table]:
    """Write the five standard reports as named tables alongside the star schema, overwriting previous versions."""
    report_builders = {
        "daily_ticket_trend": daily_trend,
        "tickets_cube": dashboard_cube,
        "fines_rollup_by_agency": chain_of_command,
        "repeat_offenders": repeat_offenders,
        "unpaid_fines_aging": lambda star: aging(star, ledger, closing_date),
    }

    def write_report(name: str) -> Table:
        df = report_builders[name](star)
        table = star.side_table(
            TableSpec(
                name, schema_of(**{field.name: field.dataType for field in df.schema})
            )
        )
        table.replace(df)
        return table

    tables = list(run_concurrently(star.spark, write_report, report_builders).values())
    star.refresh_names(tables)
    return tables
