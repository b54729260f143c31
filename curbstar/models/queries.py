"""Queries that run the models on the yearly tickets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbstar.models import forecast, linkage, locations, payment_odds, spellings
from curbstar.reports.vehicles import by_body_type
from curbstar.sources.inputs import Inputs
from curbstar.star.dimensions import VEHICLE
from curbstar.star.staging import (
    fact_rows,
    filter_loadable,
    with_fine_amount,
    with_event_time,
)
from curbstar.storage.scratch import materialize, new_scratch_folder
from curbstar.storage.tables import Table

PAYMENT_CUTOFF = date(2023, 4, 1)
FORECAST_HISTORY = forecast.Period(date(2022, 7, 1), date(2023, 5, 31))
FORECAST_HORIZON = forecast.Period(date(2023, 6, 1), date(2023, 6, 30))


def link_mistyped_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicle dimension members that are probably the same vehicle with a mistyped plate."""
    return linkage.plate_groups(
        VEHICLE.members(with_event_time(Inputs(spark, data_dir).tickets()))
    )


def street_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's connected enforcement zone, with the zone's street and ticket counts."""
    return linkage.group_streets_into_zones(Inputs(spark, data_dir).tickets())


def standardize_vehicle_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of body type, make and colour to a standard form learned from the tickets."""
    return spellings.learn_spellings(Inputs(spark, data_dir).tickets())


def tickets_by_standard_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, vehicles and fines by standardized body type."""
    inputs = Inputs(spark, data_dir)
    tickets = inputs.tickets()
    spelling_lookup = materialize(
        spellings.learn_spellings(tickets, ["vehicle_body_type"])
    )
    vehicles = spellings.apply_spellings(
        VEHICLE.members(with_event_time(tickets)),
        spelling_lookup,
        ["vehicle_body_type"],
    )
    return by_body_type(with_fine_amount(fact_rows(tickets), inputs.fines()), vehicles)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the location dimension, with one row per distinct location in the facts."""
    table = Table(new_scratch_folder(spark, "dimension"), locations.DIM_LOCATION)
    locations.store_locations(table, fact_rows(Inputs(spark, data_dir).tickets()))
    return table.read()


def fact_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new location dimension and return each fact with its location surrogate key and any location note."""
    tickets = Inputs(spark, data_dir).tickets()
    facts = materialize(
        fact_rows(tickets).select(
            "summons_number", "event_time", *locations.ADDRESS_COLUMNS
        )
    )
    table = Table(new_scratch_folder(spark, "dimension"), locations.DIM_LOCATION)
    directory = locations.store_locations(table, facts)
    keyed_facts = locations.with_location_key(facts, directory, table.read())
    return keyed_facts.select(
        "summons_number", "event_time", "location_sk", "location_note"
    )


def predict_ticket_payment(
    spark: SparkSession, data_dir: str, cutoff: date = PAYMENT_CUTOFF
) -> DataFrame:
    """Predict the payment probability of each bill issued on or after the cutoff, training on earlier bills."""
    inputs = Inputs(spark, data_dir)
    facts = with_fine_amount(filter_loadable(inputs.tickets()), inputs.fines())
    return payment_odds.score_new_bills(facts, inputs.payments(), cutoff)


def forecast_daily_tickets(
    spark: SparkSession,
    data_dir: str,
    history: forecast.Period = FORECAST_HISTORY,
    horizon: forecast.Period = FORECAST_HORIZON,
) -> DataFrame:
    """Return forecast and actual ticket counts per violation for each day of the horizon."""
    return forecast.forecast_violations(
        fact_rows(Inputs(spark, data_dir).tickets()), history, horizon
    )
