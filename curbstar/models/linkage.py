"""Record linkage for vehicles and streets using connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    overlay,
    sequence,
    size,
    struct,
)

from curbstar.operators.components import connected_components
from curbstar.operators.joins import distinct_lookup, lookup_join
from curbstar.star.dimensions import VEHICLE
from curbstar.star.staging import all_not_null
from curbstar.storage.scratch import materialize

_VEHICLE_MATCH_KEYS = [
    "plate_type",
    "registration_state",
    "vehicle_make",
    "vehicle_year",
]
_STREET_CODES = ["street_code1", "street_code2", "street_code3"]
UNKNOWN_STREET = 0


def plate_groups(vehicles: DataFrame) -> DataFrame:
    """Group vehicle dimension members that match on type, state, make and year and differ in one plate character.

    Two distinct plates differ in just one position if and only if they match with that position deleted, so
    these deletion variants serve as blocking keys and avoid pairwise comparison. A block holds at most one
    plate per possible character, and each plate is linked only to the smallest plate in its block.
    """
    plate_key = list(VEHICLE.natural_key)
    members = materialize(
        vehicles.filter(all_not_null(plate_key)).select(
            "plate_id", *_VEHICLE_MATCH_KEYS
        )
    )
    deletion_variants = (
        members.filter(all_not_null(_VEHICLE_MATCH_KEYS) & (length("plate_id") > 0))
        .withColumn("position", explode(sequence(lit(1), length("plate_id"))))
        .withColumn("rest", overlay("plate_id", lit(""), "position", 1))
    )
    min_plate = F.min("plate_id").over(
        Window.partitionBy("rest", "position", *_VEHICLE_MATCH_KEYS)
    )
    edges = deletion_variants.withColumn("smallest", min_plate).select(
        struct(*plate_key), struct(col("smallest").alias("plate_id"), "plate_type")
    )
    groups = connected_components(edges).select(
        "node.*", col("component.plate_id").alias("first"), "size"
    )
    return members.join(groups, plate_key, "left").select(
        *plate_key,
        coalesce("first", "plate_id").alias("group_plate"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def group_streets_into_zones(tickets: DataFrame) -> DataFrame:
    """Assign each street to a zone: a connected component of streets that co-occur on tickets."""
    streets = array_remove(array_compact(array(*_STREET_CODES)), UNKNOWN_STREET)
    ticket_streets = tickets.select("summons_number", streets.alias("streets")).filter(
        size("streets") > 0
    )
    # All streets on a ticket belong to the same zone, so any one of them can represent the ticket.
    ticket_nodes = ticket_streets.withColumn("node", array_min("streets"))
    edges = materialize(
        ticket_nodes.select(explode("streets").alias("street_code"), "node").distinct()
    )
    components = connected_components(edges)

    def with_zone(df: DataFrame) -> DataFrame:
        joined = distinct_lookup(df, components, ["node"], "left")
        return joined.withColumn("zone_code", coalesce("component", "node"))

    tickets_by_zone = with_zone(ticket_nodes.select("summons_number", "node")).groupBy(
        "zone_code"
    )
    ticket_counts = materialize(
        tickets_by_zone.agg(count_distinct("summons_number").alias("zone_tickets"))
    )
    street_zones = with_zone(edges.select(col("street_code").alias("node")))
    return lookup_join(street_zones, ticket_counts, ["zone_code"]).select(
        col("node").alias("street_code"),
        "zone_code",
        coalesce("size", lit(1)).alias("zone_streets"),
        "zone_tickets",
    )
