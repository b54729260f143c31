from collections import Counter

import pytest

from curbstar.quality import queries
from curbstar.quality.integrity import check_integrity
from curbstar.quality.profiles import measure_column_drift
from curbstar.star.dimensions import TIME, VEHICLE
from tests.support import to_multiset, create_dataframe

QUALITY_CHECKS = [
    queries.load_audit,
    queries.load_rejects,
    queries.repeated_summons_report,
    queries.fine_lookup_coverage,
    queries.batch_key_match,
    queries.batch_latest_time,
    queries.late_ticket_report,
    queries.profile_ticket_columns,
    queries.dimension_conflicts,
    queries.delivery_drift,
]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("check", QUALITY_CHECKS)
def test_quality_check_matches_reference_sql(spark, data, check):
    data.assert_meets_spec(check(spark, data.folder), "quality", check.__name__)


def test_integrity_check_detects_duplicate_keys_orphan_facts_and_unused_keys(spark):
    facts = create_dataframe(
        spark,
        [(1, 1), (1, 1), (4, 1), (4, 1), (None, 1)],
        "vehicle_sk bigint, time_sk bigint",
    )
    dimensions = {
        VEHICLE: create_dataframe(
            spark, [(1,), (1,), (2,), (2,), (3,)], "vehicle_sk bigint"
        ),
        TIME: create_dataframe(spark, [], "time_sk bigint"),
    }
    assert to_multiset(check_integrity(facts, dimensions)) == Counter(
        [("vehicle", 5, 2, 3, 2), ("time", 0, 0, 5, 0)]
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    colors = {
        0: ["RED", "BLUE"],
        1: ["RED", "BLUE"] * 3,
        2: ["RED", "RED", "RED", None],
        3: ["red"],
    }
    df = create_dataframe(
        spark,
        [(n, color) for n in colors for color in colors[n]],
        "batch_no int, color string",
    )
    assert to_multiset(measure_column_drift(df, baseline=0)) == Counter(
        [(1, "color", 0, 0, 0), (2, "color", 0.25, 0.25, 0.5), (3, "color", 0, 1, 1)]
    )
