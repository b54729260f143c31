"""Build a location dimension with one row per real location in the facts' free-text addresses.

A location is an ``address`` (street and house number), a ``corner`` (an intersection of two streets in either
order), a whole ``street``, or ``unknown`` within a precinct. Streets and intersections are identified by street code,
since names repeat across the city. A missing code or name is inferred from other tickets when it is unambiguous.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    substring_index,
    try_element_at,
    when,
)

from curbstar.functions.evaluation import let, evaluate_once
from curbstar.functions.text import tidy
from curbstar.models.linkage import UNKNOWN_STREET
from curbstar.operators.joins import lookup_join
from curbstar.operators.numbering import add_row_number
from curbstar.operators.ranking import deduplicate_by_key
from curbstar.schemas import BIGINT, INT, TEXT, schema_of
from curbstar.storage.scratch import materialize
from curbstar.storage.tables import Table, TableSpec

DIM_LOCATION = TableSpec(
    "dim_location",
    schema_of(
        location_sk=BIGINT,
        kind=TEXT,
        precinct=INT,
        street_code=INT,
        street=TEXT,
        house_number=TEXT,
        cross_street_code=INT,
        cross_street=TEXT,
        tickets=BIGINT,
    ),
)

# Street types and their standard abbreviations.
STREET_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "CRESCENT": "CRES",
    "DRIVE": "DR",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
}

_STREET_CODES = ["street_code1", "street_code2", "street_code3"]
_ADDRESS_TEXT = ["house_number", "street_name", "intersecting_street"]
ADDRESS_COLUMNS = ["violation_precinct", *_STREET_CODES, *_ADDRESS_TEXT]
_LOCATION_KEY = [
    "kind",
    "precinct",
    "street_code",
    "street",
    "house_number",
    "cross_street_code",
    "cross_street",
]


def standardize_street(column: str) -> Column:
    """Uppercase a street name, remove periods and extra spaces, and abbreviate its street type."""
    abbreviations = create_map(
        *(lit(word) for pair in STREET_TYPES.items() for word in pair)
    )

    def abbreviate_street_type(text: Column) -> Column:
        last_word = substring_index(text, " ", -1)
        prefix = text.substr(lit(1), length(text) - length(last_word))
        return coalesce(concat(prefix, try_element_at(abbreviations, last_word)), text)

    return let(tidy(F.replace(column, lit("."))), abbreviate_street_type)


def _with_reported_street(df: DataFrame) -> DataFrame:
    """Add the standardized street name and the street code reported on each row."""
    code = nullif("street_code1", lit(UNKNOWN_STREET))
    return df.withColumn(
        "_street", evaluate_once(standardize_street("street_name"))
    ).withColumn("_code", code)


@dataclass(frozen=True)
class StreetDirectory:
    """Street lookup tables derived from tickets.

    ``names`` maps each code to its most common name and precinct. ``codes`` maps a name and precinct to a code
    where that is unambiguous. ``streets`` lists all known names. ``corners`` maps an intersection with missing
    codes to its unique, more complete match.
    """

    names: DataFrame
    codes: DataFrame
    streets: DataFrame
    corners: DataFrame | None = None

    @classmethod
    def learn(cls, addresses: DataFrame) -> "StreetDirectory":
        """Build the directory from addresses and their ``tickets`` counts."""
        by_street = addresses.groupBy(
            "violation_precinct", "street_code1", "street_name"
        )
        reported = _with_reported_street(
            by_street.agg(F.sum("tickets").alias("tickets"))
        ).filter("_street IS NOT NULL")
        name_counts = reported.filter("_code IS NOT NULL").groupBy(
            "_code", "_street", "violation_precinct"
        )
        name_counts = name_counts.agg(F.sum("tickets").alias("votes"))
        names = materialize(
            deduplicate_by_key(
                name_counts, ["_code"], ["votes"], ["_street", "violation_precinct"]
            )
        )
        directory = cls(
            names.toDF("_code", "_usual_street", "_usual_precinct"),
            _unambiguous_lookup(
                names, ["_street", "violation_precinct"], "_code", "_implied_code"
            ),
            materialize(
                reported.selectExpr(
                    "_street AS _cross", "true AS _is_learnt"
                ).distinct()
            ),
        )
        intersections = materialize(
            directory._with_parts(addresses).select("_corner").dropna().distinct()
        )
        return replace(
            directory, corners=materialize(_infer_missing_street_codes(intersections))
        )

    def with_place(self, df: DataFrame) -> DataFrame:
        """Add the ``place`` struct, and a ``location_note`` holding any cross-street text that is not a street."""
        parsed = lookup_join(self._with_parts(df), self.corners, ["_corner"], "left")
        intersection = coalesce("_completed", "_corner")
        is_intersection = isnotnull("_corner")
        has_code = isnotnull(coalesce(intersection["code"], intersection["cross_code"]))
        precinct = when(~has_code, coalesce("_usual_precinct", "violation_precinct"))
        location = struct(
            col("_kind").alias("kind"),
            precinct.alias("precinct"),
            when(is_intersection, intersection["code"])
            .otherwise(col("_code"))
            .alias("street_code"),
            when(is_intersection, intersection["street"])
            .otherwise(col("_street"))
            .alias("street"),
            when(col("_kind") == "address", col("_house")).alias("house_number"),
            intersection["cross_code"].alias("cross_street_code"),
            intersection["cross"].alias("cross_street"),
        )
        note = when(isnull("_cross"), col("intersecting_street"))
        return parsed.select(
            *df.columns, location.alias("place"), note.alias("location_note")
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add the street, house number, cross street, ``_kind`` and, for intersections, a possibly partial ``_corner``."""
        with_codes = lookup_join(
            _with_reported_street(df),
            self.codes,
            ["_street", "violation_precinct"],
            "left",
        )
        with_codes = with_codes.withColumn("_code", coalesce("_code", "_implied_code"))
        parsed = self._with_cross_street(
            lookup_join(with_codes, self.names, ["_code"], "left")
        ).withColumns(
            {
                "_street": coalesce("_usual_street", "_street"),
                "_house": when(
                    col("house_number").rlike("[0-9]"), tidy("house_number")
                ),
            }
        )
        kind = (
            when(isnull("_street") & isnull("_code"), "unknown")
            .when(isnotnull("_house"), "address")
            .when(col("_cross") != col("_street"), "corner")
            .otherwise("street")
        )
        street_first = when(
            col("_street") < col("_cross"),
            _intersection_struct("_street", "_code", "_cross", "_cross_code"),
        )
        intersection = street_first.otherwise(
            _intersection_struct("_cross", "_cross_code", "_street", "_code")
        )
        return parsed.withColumn("_kind", kind).withColumn(
            "_corner", when(col("_kind") == "corner", intersection)
        )

    def _with_cross_street(self, df: DataFrame) -> DataFrame:
        """Add ``_cross`` and its code, preferring a reported code that matches the name over the inferred code.

        Officers also write notes in this field, so text only counts as a street if it is a known name or ends in
        a street type.
        """
        df = df.withColumn(
            "_cross", evaluate_once(standardize_street("intersecting_street"))
        )
        df = lookup_join(df, self.streets, ["_cross"], "left")
        inferred_codes = self.codes.toDF(
            "_cross", "violation_precinct", "_implied_cross_code"
        )
        df = lookup_join(df, inferred_codes, ["_cross", "violation_precinct"], "left")
        reported_codes = []
        for code in _STREET_CODES[1:]:
            df = lookup_join(
                df,
                self.names.select("_code", "_usual_street").toDF(code, f"_{code}"),
                [code],
                "left",
            )
            reported_codes.append(when(col(f"_{code}") == col("_cross"), col(code)))
        is_street = col("_is_learnt") | substring_index("_cross", " ", -1).isin(
            *STREET_TYPES.values()
        )
        code = coalesce(*reported_codes, "_implied_cross_code")
        return df.withColumns(
            {"_cross": when(is_street, col("_cross")), "_cross_code": code}
        )


def _intersection_struct(street: str, code: str, cross: str, cross_code: str) -> Column:
    fields = f"{street} AS street, int({code}) AS code, {cross} AS `cross`, int({cross_code}) AS cross_code"
    return expr(f"struct({fields})")


def _unambiguous_lookup(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the keys that occur in exactly one row, with that row's ``value_col`` as ``output_col``."""
    key_counts = df.groupBy(*keys).agg(
        F.min(value_col).alias(output_col), count("*").alias("_choices")
    )
    return key_counts.filter("_choices = 1").drop("_choices")


def _infer_missing_street_codes(intersections: DataFrame) -> DataFrame:
    """Map each ``_corner`` with a missing code to a more complete intersection, ``_completed``, if only one matches.

    Camera tickets have no street codes, so their intersections are matched on names alone.
    """
    street, code, cross, cross_code = (
        f"_corner.{field}" for field in ("street", "code", "cross", "cross_code")
    )
    partial_keys = array(
        _intersection_struct(street, code, cross, "NULL"),
        _intersection_struct(street, "NULL", cross, cross_code),
    )
    fully_coded = intersections.filter(
        f"{code} IS NOT NULL AND {cross_code} IS NOT NULL"
    )
    by_one_code = fully_coded.select(
        col("_corner").alias("known"), explode(partial_keys).alias("partial")
    )
    by_one_code = _unambiguous_lookup(
        by_one_code, ["partial"], "known", "_completed"
    ).toDF("_corner", "_completed")

    candidates = intersections.filter(
        f"coalesce({code}, {cross_code}) IS NOT NULL"
    ).join(by_one_code, "_corner", "left_anti")
    by_names = candidates.select(
        col("_corner").alias("known"),
        _intersection_struct(street, "NULL", cross, "NULL").alias("partial"),
    )
    return by_one_code.union(
        _unambiguous_lookup(by_names, ["partial"], "known", "_completed")
    )


def store_locations(table: Table, facts: DataFrame) -> StreetDirectory:
    """Overwrite the ``DIM_LOCATION`` table with the facts' locations and return the directory used to resolve them."""
    addresses = materialize(
        facts.groupBy(*ADDRESS_COLUMNS).agg(count("*").alias("tickets"))
    )
    directory = StreetDirectory.learn(addresses)
    locations = (
        directory.with_place(addresses)
        .groupBy("place")
        .agg(F.sum("tickets").alias("tickets"))
    )
    table.replace(
        add_row_number(
            locations.select("place.*", "tickets"), _LOCATION_KEY, "location_sk"
        )
    )
    return directory


def with_location_key(
    facts: DataFrame, directory: StreetDirectory, locations: DataFrame
) -> DataFrame:
    """Replace the three free-text address columns with the dimension's ``location_sk`` and a ``location_note``."""
    key_lookup = locations.select(struct(*_LOCATION_KEY).alias("place"), "location_sk")
    return lookup_join(
        directory.with_place(facts).drop(*_ADDRESS_TEXT), key_lookup, ["place"], "left"
    ).drop("place")
