"""Learn which spellings of a vehicle's body type, make and colour are equivalent.

Variants are found by co-occurrence, so no dictionary is needed: if vehicles ticketed as ``GY`` are otherwise mostly
ticketed as ``GREY``, the two are the same colour. Majority voting filters out repainted cars and misread plates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, first, lead, struct, when

from curbstar.functions.measures import or_zero
from curbstar.functions.text import tidy
from curbstar.operators.components import connected_components
from curbstar.operators.joins import lookup_join
from curbstar.operators.ranking import deduplicate_by_key, top_row_by
from curbstar.star.dimensions import VEHICLE
from curbstar.star.staging import all_not_null
from curbstar.storage.scratch import materialize

ATTRIBUTES = ("vehicle_body_type", "vehicle_make", "vehicle_color")

_VEHICLE_KEY = list(VEHICLE.natural_key)
# A word is a spelling with its case and whitespace normalized.
_WORD_KEY = ["attribute", "word"]


def learn_spellings(
    tickets: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    min_vehicles: int = 2,
    min_agreement: float = 0.6,
) -> DataFrame:
    """Map every ``spelling`` of each ``attribute`` to its ``standard``, the most frequent equivalent word.

    A word is a variant of a more frequent one if the pair is supported by at least ``min_vehicles`` vehicles,
    and by at least a ``min_agreement`` fraction of the vehicles ticketed under both that word and any other.
    ``supporting_vehicles`` is the number of vehicles that support the pair.
    """
    unpivoted = tickets.unpivot(_VEHICLE_KEY, list(attributes), "attribute", "spelling")
    ticket_counts = unpivoted.groupBy(*_VEHICLE_KEY, "attribute", "spelling").agg(
        count("*").alias("tickets")
    )
    observations = materialize(
        ticket_counts.withColumn("word", tidy("spelling")).filter("word IS NOT NULL")
    )
    spellings = materialize(
        observations.groupBy(*_WORD_KEY, "spelling").agg(
            F.sum("tickets").alias("tickets")
        )
    )
    word_counts = spellings.groupBy(*_WORD_KEY).agg(F.sum("tickets").alias("uses"))

    variants = materialize(
        _top_cooccurring_words(observations)
        .filter(
            (col("vehicles") >= min_vehicles)
            & (col("vehicles") >= min_agreement * col("voters"))
        )
        .join(word_counts, _WORD_KEY)
        .join(
            word_counts.toDF("attribute", "partner", "partner_uses"),
            ["attribute", "partner"],
        )
        .filter("(partner_uses, partner) > (uses, word)")
    )
    edges = variants.select(
        struct(*_WORD_KEY), struct("attribute", col("partner").alias("word"))
    )
    clusters = (
        connected_components(edges)
        .select("node.*", "component")
        .join(word_counts, _WORD_KEY)
    )
    standard_words = deduplicate_by_key(
        clusters, ["component"], ["uses"], ["word"]
    ).toDF("component", "standard")
    return (
        spellings.join(clusters.join(standard_words, "component"), _WORD_KEY, "left")
        .join(variants.select(*_WORD_KEY, "vehicles"), _WORD_KEY, "left")
        .select(
            "attribute",
            "spelling",
            coalesce("standard", "word").alias("standard"),
            "tickets",
            or_zero("vehicles").alias("supporting_vehicles"),
        )
    )


def _top_cooccurring_words(observations: DataFrame) -> DataFrame:
    """For each word, return the co-occurring word with the most vehicle votes.

    A vehicle contributes one vote per word, for its most frequent other word. A placeholder plate seen in every
    colour therefore has the same weight as any other vehicle, and the vote count is linear in the number of words.
    """
    vehicle_words = (
        observations.filter(all_not_null(_VEHICLE_KEY))
        .groupBy(*_VEHICLE_KEY, *_WORD_KEY)
        .agg(F.sum("tickets").alias("uses"))
    )
    frequency_window = Window.partitionBy(*_VEHICLE_KEY, "attribute").orderBy(
        desc("uses"), "word"
    )
    top_word = first("word").over(frequency_window)
    top_other_word = when(
        col("word") == top_word, lead("word").over(frequency_window)
    ).otherwise(top_word)
    word_pairs = vehicle_words.withColumn("partner", top_other_word).filter(
        "partner IS NOT NULL"
    )
    pair_counts = word_pairs.groupBy(*_WORD_KEY, "partner").agg(
        count("*").alias("vehicles")
    )
    top_pairs = pair_counts.groupBy(*_WORD_KEY).agg(
        top_row_by([], ["vehicles", "partner"]).alias("winner"),
        F.sum("vehicles").alias("voters"),
    )
    return top_pairs.select(*_WORD_KEY, "winner.*", "voters")


def apply_spellings(
    df: DataFrame, spellings: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Standardize ticket or vehicle attributes using a materialized spelling table. Unknown values are unchanged."""
    standardized = df
    for attribute in attributes:
        attribute_spellings = spellings.filter(col("attribute") == attribute)
        lookup = attribute_spellings.select(
            col("spelling").alias(attribute), "standard"
        )
        joined = lookup_join(standardized, lookup, [attribute], "left", key_source=df)
        standardized = joined.withColumn(
            attribute, coalesce("standard", attribute)
        ).select(*df.columns)
    return standardized
