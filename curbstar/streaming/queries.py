"""Queries that run each streaming job over all available input, using a new scratch directory per run."""

from pyspark.sql import DataFrame, SparkSession

from curbstar import schemas
from curbstar.plans.queries import create_seeded_star
from curbstar.sources.inputs import Inputs
from curbstar.storage.scratch import new_scratch_folder
from curbstar.streaming import jobs
from curbstar.streaming.runner import read_stream


def _batches(inputs: Inputs) -> DataFrame:
    return read_stream(
        inputs.spark, inputs.path("ticket_batches"), schemas.TICKET_BATCHES
    )


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the star schema, incrementally load each batch from the stream, and return the facts."""
    inputs = Inputs(spark, data_dir)
    return jobs.load_continuously(
        _batches(inputs), inputs.fines(), create_seeded_star(inputs)
    ).catch_up()


def stream_stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tickets, deduplicated across all batches regardless of arrival time."""
    inputs = Inputs(spark, data_dir)
    return jobs.stage_continuously(
        _batches(inputs), inputs.fines(), new_scratch_folder(spark, "stream")
    ).catch_up()


def stream_daily_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket counts and fine totals per agency, including late-arriving tickets."""
    inputs = Inputs(spark, data_dir)
    return jobs.track_daily_fines(
        _batches(inputs), inputs.fines(), new_scratch_folder(spark, "stream")
    ).catch_up()


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest attributes and its first and last ticket times."""
    return jobs.track_vehicles(
        _batches(Inputs(spark, data_dir)), new_scratch_folder(spark, "stream")
    ).catch_up()


def stream_ticket_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made within 30 days of their ticket, using a stream-stream join."""
    inputs = Inputs(spark, data_dir)
    payments = read_stream(spark, inputs.path("fine_payments"), schemas.PAYMENTS)
    return jobs.match_payments(
        _batches(inputs), payments, new_scratch_folder(spark, "stream")
    ).catch_up()
