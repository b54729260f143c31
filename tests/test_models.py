import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from curbstar import schemas
from curbstar.models import forecast, locations, payment_odds, queries, spellings
from curbstar.sources.inputs import Inputs
from curbstar.star.staging import fact_rows, with_fine_amount
from curbstar.storage.scratch import materialize
from curbstar.storage.tables import Table
from tests.support import (
    PRICES,
    DataSet,
    to_multiset,
    create_dataframe,
    ticket,
    tickets,
    values,
)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (queries.link_mistyped_plates, "plate_groups"),
        (queries.street_zones, "street_zones"),
    ],
)
def test_groups_match_brute_force_reference(spark, data, job, spec):
    data.assert_meets_spec(job(spark, data.folder), "models", spec)


def compute_auc(rows):
    paid, unpaid = (
        np.sort([row.probability for row in rows if row.paid is label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(unpaid, paid, "left") + np.searchsorted(
        unpaid, paid, "right"
    )
    return doubled_ranks.sum() / (2 * len(paid) * len(unpaid))


def test_payment_model_ranks_holdout_bills_without_label_leakage(spark, sample):
    scored = queries.predict_ticket_payment(spark, sample.folder).collect()
    labels = sample.query(
        """SELECT summons_number, coalesce(sum(amount) > 0, false) FROM bills LEFT JOIN ledger USING (summons_number)
           WHERE issued >= '2023-04-01' GROUP BY summons_number"""
    )
    assert sorted(row[:2] for row in scored) == sorted(labels)
    assert compute_auc(scored) > 0.7

    inputs = Inputs(spark, sample.folder)
    holdout_df = create_dataframe(spark, labels, "summons_number bigint, paid boolean")
    training_payments = inputs.payments().join(
        holdout_df, "summons_number", "left_anti"
    )
    facts = with_fine_amount(fact_rows(inputs.tickets()), inputs.fines())
    rescored = payment_odds.score_new_bills(
        facts, training_payments, queries.PAYMENT_CUTOFF
    ).collect()
    assert {row[0]: row.probability for row in rescored} == pytest.approx(
        {row[0]: row.probability for row in scored}
    )


def test_payment_model_handles_null_and_unseen_values(spark, awkward, fines):
    probabilities = values(
        queries.predict_ticket_payment(spark, awkward.folder), "probability"
    )
    assert 0 <= probabilities[0] <= probabilities[-1] <= 1
    facts = with_fine_amount(fact_rows(tickets(spark, ticket(1))), fines)
    default_scores = payment_odds.score_new_bills(
        facts, create_dataframe(spark, [], schemas.PAYMENTS), date(2000, 1, 1)
    )
    assert to_multiset(default_scores) == Counter([(1, False, 0.5)])


def test_forecast_beats_weekday_mean_baseline_without_data_leakage(spark, sample):
    history = queries.FORECAST_HISTORY
    horizon = queries.FORECAST_HORIZON
    counts = Counter(sample.query("SELECT violation_code, ticket_date FROM facts"))
    training_dates = [
        history.first + timedelta(days)
        for days in range((history.last - history.first).days + 1)
    ]
    rows = queries.forecast_daily_tickets(spark, sample.folder).collect()

    codes = {code for code, day in counts if history.first <= day <= history.last}
    forecast_dates = [date(2023, 6, day) for day in range(1, 31)]
    assert sorted(row[:2] for row in rows) == sorted(
        (code, day) for code in codes for day in forecast_dates
    )
    assert all(row.actual == counts[row[:2]] and row.forecast >= 0 for row in rows)
    weekday_means = {
        (code, weekday): np.mean(
            [counts[code, day] for day in training_dates if day.weekday() == weekday]
        )
        for code in codes
        for weekday in range(7)
    }
    baseline_sse = sum(
        (row.actual - weekday_means[row.violation_code, row.ticket_date.weekday()]) ** 2
        for row in rows
    )
    assert sum((row.actual - row.forecast) ** 2 for row in rows) < baseline_sse

    training_df = fact_rows(Inputs(spark, sample.folder).tickets()).filter(
        to_date("event_time").between(*history)
    )
    refit_rows = forecast.forecast_violations(training_df, history, horizon).collect()
    assert {row[:2]: row.forecast for row in refit_rows} == pytest.approx(
        {row[:2]: row.forecast for row in rows}
    )


def test_forecast_is_bounded_on_sparse_history(spark, awkward):
    forecasts = values(
        queries.forecast_daily_tickets(spark, awkward.folder), "forecast"
    )
    assert 0 <= forecasts[0] <= forecasts[-1] < 10


def test_standard_spellings_are_learned_from_per_vehicle_votes(spark):
    plate_colors = {
        **{f"grey{n}": ["GREY", "GREY", "GY"] for n in range(5)},
        **{f"green{n}": ["GREEN", "GREEN", "GR"] for n in range(3)},
        "repainted": ["GREY", "GREY", "GREEN"],
        "lower case": [" grey"],
        "NOTAG": ["GREY"] * 50 + ["TEAL"] * 30,
    }
    training_df = tickets(
        spark,
        *(
            ticket(1, plate_id=plate, vehicle_color=color)
            for plate in plate_colors
            for color in plate_colors[plate]
        ),
    )
    mapping_df = materialize(spellings.learn_spellings(training_df))
    assert dict(mapping_df.select("spelling", "standard").collect()) == {
        **dict.fromkeys(["GREY", "GY", " grey"], "GREY"),
        **dict.fromkeys(["GREEN", "GR"], "GREEN"),
        "TEAL": "TEAL",
    }
    batch = tickets(
        spark,
        ticket(1, vehicle_color="GY"),
        ticket(2, vehicle_color="Mauve"),
        ticket(3),
    )
    assert to_multiset(
        spellings.apply_spellings(batch, mapping_df), "vehicle_color"
    ) == Counter([("GREY",), ("Mauve",), (None,)])


def test_spelling_standardization_does_not_merge_distinct_colors(spark, sample):
    mapping_df = queries.standardize_vehicle_spellings(spark, sample.folder).filter(
        "attribute = 'vehicle_color'"
    )
    expected = {
        "GY": "GREY",
        "GRAY": "GREY",
        "Wht": "WHITE",
        "BL": "BLUE",
        "BLK": "BLACK",
        "GR": "GREEN",
    }
    expected |= {color: color for color in expected.values()}
    assert (
        dict(mapping_df.select("spelling", "standard").collect()).items()
        >= expected.items()
    )


def test_body_types_are_reported_under_their_standard_spelling(spark, tmp_path):
    plate_body_types = {
        "A": ["SALN", "SALN", "SAL"],
        "B": ["SALN", "SALN", "SAL"],
        "C": [" saln"],
        "D": ["VAN"],
        "E": [None],
    }
    rows = [
        ticket(summons_number, plate_id=plate, vehicle_body_type=body_type)
        for plate, body_types in plate_body_types.items()
        for summons_number, body_type in enumerate(body_types)
    ]
    folder = DataSet.create(tmp_path, tickets=rows, violation_fines=PRICES).folder
    report = queries.tickets_by_standard_body_type(spark, folder)
    assert to_multiset(
        report, "vehicle_body_type", "tickets", "vehicles", "total_fines"
    ) == Counter([("SALN", 7, 3, 350), ("VAN", 1, 1, 50), (None, 1, 1, 50)])


def test_address_variants_resolve_to_same_location_key(spark, home):
    # Each inner list holds the address variants of one synthetic location: precinct, code, house, street, cross street.
    address_groups = [
        [
            (1, 11, "5", "Oak St", None),
            (1, 11, " 5", "oak  street ", "Elm Rd"),
            (1, 0, "5", "Oak St.", None),
            (1, 11, "5", None, None),
        ],
        [(1, 11, "7", "Oak St", None)],
        [(2, 22, "5", "Oak St", None)],
        [(1, 11, None, "Oak St", "ELM RD"), (0, 0, None, "Elm Road", "OAK ST")],
        [(1, 11, "N", "Oak St", None), (1, 11, None, "Oak St", "a long note " * 20)],
        [(1, 0, "5", None, None), (1, None, None, " ", None)],
    ]
    columns = [
        "violation_precinct",
        "street_code1",
        "house_number",
        "street_name",
        "intersecting_street",
    ]
    rows = [
        ticket(i, **dict(zip(columns, address)))
        for i, group in enumerate(address_groups)
        for address in group
    ]
    facts = fact_rows(tickets(spark, *rows))
    table = Table(home, locations.DIM_LOCATION)

    lookup = locations.store_locations(table, facts)
    key_counts = to_multiset(
        locations.with_location_key(facts, lookup, table.read()),
        "summons_number",
        "location_sk",
    )
    assert sorted(key for _, key in key_counts) == [1, 2, 3, 4, 5, 6]
    members = {row.location_sk: row for row in table.read().collect()}
    assert all(
        members[key].tickets == count == len(address_groups[i])
        for (i, key), count in key_counts.items()
    )
    assert [members[key].kind for _, key in sorted(key_counts)] == ["address"] * 3 + [
        "corner",
        "street",
        "unknown",
    ]


def test_distinguishes_intersections_by_code_and_notes_from_streets_by_content(
    spark, home
):
    long_names = [f"{'Very ' * 20}{suffix} Road" for suffix in "AB"]
    note = "behind the kiosk"
    # Each inner list is one synthetic location: precinct, street code, cross street code, street, cross street.
    address_groups = [
        [
            (10, 11, 12, "Oak St", "Elm Rd"),
            (10, 12, 0, "Elm Rd", "Oak St"),
            (10, 11, 0, "Oak St", "Elm Rd" + " " * 80),
        ],
        [(77, 22, 0, "Oak St", "Elm Rd")],
        [(0, 0, 0, "Oak St", "Elm Rd")],
        [
            (10, 11, 31, "Oak St", "Broadway"),
            (30, 31, 0, "Broadway", "Oak St"),
            (0, 0, 0, "Oak St", "Broadway"),
        ],
        *([(10, 11, 0, "Oak St", name)] for name in long_names),
        [(10, 11, 0, "Oak St", note), (10, 11, 0, "Oak St", None)],
    ]
    columns = [
        "violation_precinct",
        "street_code1",
        "street_code2",
        "street_name",
        "intersecting_street",
    ]
    rows = [
        ticket(i, **dict(zip(columns, address)))
        for i, group in enumerate(address_groups)
        for address in group
    ]
    facts = fact_rows(tickets(spark, *rows))
    table = Table(home, locations.DIM_LOCATION)

    keyed_rows = locations.with_location_key(
        facts, locations.store_locations(table, facts), table.read()
    ).collect()
    assert sorted(
        key for _, key in {(row.summons_number, row.location_sk) for row in keyed_rows}
    ) == list(range(1, 8))
    assert [row.location_note for row in keyed_rows if row.location_note] == [note]


def test_every_fact_has_exactly_one_location(spark, data):
    members = queries.dim_location(spark, data.folder).collect()
    assert [(sum(row.tickets for row in members),)] == data.query(
        "SELECT count(*) FROM facts"
    )
    assert sorted(row.location_sk for row in members) == list(
        range(1, len(members) + 1)
    )
    assert len({row[1:-1] for row in members}) == len(members)
    assert Counter(
        values(queries.fact_locations(spark, data.folder), "location_sk")
    ) == {row.location_sk: row.tickets for row in members}
