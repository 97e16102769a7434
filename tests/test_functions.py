import math
import random
import struct
import sys
from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.functions import times
from adtally.functions.metrics import (
    click_spend,
    efficiency_ratios,
    finite_or_null,
    quality_score,
)
from adtally.functions.totals import to_fixed_point, sum_fixed_point
from adtally.schemas import DOUBLE, INT, TEXT, build_schema
from tests.odd_tables import INFINITY, INT_MAX, NAN, DST_GAP_TIMESTAMP, ONE_MICROSECOND
from tests.support import assert_rows_equal, event, make_df, settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratios_guard_only_their_denominator(spark, ansi):
    cases = {
        "plain": ({}, (0.05, 2.0, 20.0, 0.05)),
        "zeros": (
            {"impressions": 0, "clicks": 0, "apply_count": 0, "cost": 0.0},
            (0.0, 0.0, 0.0, 0.0),
        ),
        "refund": ({"clicks": -50, "cost": -100.0}, (-0.05, 0.0, -20.0, 0.0)),
        "no clicks": ({"clicks": None}, (None, 0.0, 20.0, 0.05)),
        "no cost": ({"cost": None}, (0.05, None, None, 0.0)),
        "nan cost": ({"cost": NAN}, (0.05, NAN, NAN, NAN)),
        "uncapped": ({"impressions": 10}, (5.0, 2.0, 20.0, 0.05)),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        events_df = make_df(
            spark, [event(name, **overrides) for name, (overrides, _) in cases.items()]
        )
        ratios_df = events_df.select("event_id", *efficiency_ratios().values())
        assert_rows_equal(
            ratios_df, [(name, *expected) for name, (_, expected) in cases.items()]
        )


def test_click_spend_avoids_32_bit_overflow(spark):
    events_df = make_df(
        spark, [event("big", clicks=INT_MAX, bid=40), event("unpriced", bid=None)]
    )
    assert_rows_equal(
        events_df.select("event_id", click_spend()),
        [("big", INT_MAX * 40.0), ("unpriced", None)],
    )


def test_quality_score_truncates_and_clamps(spark):
    cases = [
        ("MED", 0.99, 60),
        ("MED", -0.01, 59),
        ("HIGH", 20.0, 100),
        ("LOW", -40.0, 0),
        ("LOW", 1e300, 100),
        ("high", 0.0, 50),
        (None, 1.0, 51),
        ("MED", None, None),
        ("MED", NAN, None),
    ]
    rows = [{"tier": tier, "offset": offset} for tier, offset, _ in cases]
    input_df = make_df(spark, rows, build_schema(tier=TEXT, offset=DOUBLE))
    assert_rows_equal(input_df.select("*", quality_score("tier", "offset")), cases)


def test_finite_or_null_replaces_only_nan_and_infinity(spark):
    columns = [
        finite_or_null(lit(value)) for value in (NAN, INFINITY, -INFINITY, -1e308)
    ]
    assert spark.range(1).select(*columns).first() == (None, None, None, -1e308)


def test_time_functions_ignore_session_time_zone(spark):
    ts = times.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    two_am = datetime(2023, 3, 12, 2)
    three_am = datetime(2023, 3, 12, 3)
    cases = [
        (times.iso_weekday(ts), 7),
        (times.week_start(ts), date(2023, 3, 6)),
        (
            times.seconds_between(
                ts, times.timestamp_ntz_literal(three_am + ONE_MICROSECOND)
            ),
            1800.000001,
        ),
        (
            times.zoned_to_utc(lit(DST_GAP_TIMESTAMP.replace(tzinfo=UTC))),
            DST_GAP_TIMESTAMP,
        ),
        (
            times.timestamp_ntz_literal(
                three_am.replace(tzinfo=timezone(timedelta(hours=1)))
            ),
            two_am,
        ),
    ]
    columns, expected = zip(*cases, strict=True)
    assert spark.range(1).select(*columns).first() == expected


def test_any_cost_can_be_retracted_from_fixed_point_sum(spark):
    corrupt_costs = {
        "nan": NAN,
        "up": INFINITY,
        "down": -INFINITY,
        "huge": 1e300,
        "large": 9e11,
        "tiny": 5e-324,
    }
    rows = [
        {"case": f"{name} {outcome}", "cost": cost, "sign": sign}
        for name, value in corrupt_costs.items()
        for outcome, retraction_sign in (("kept", 0), ("undone", -1))
        for cost, sign in ((0.07, 1), (value, 1), (value, retraction_sign))
    ]
    unit, units = to_fixed_point("cost")
    grouped = make_df(
        spark, rows, build_schema(case=TEXT, cost=DOUBLE, sign=INT)
    ).groupBy("case", unit.alias("unit"))
    totals_df = (
        grouped.agg(F.sum(units * col("sign")).alias("units"))
        .groupBy("case")
        .agg(sum_fixed_point("unit", "units"))
    )
    expected = {
        f"{name} kept": repr(value + 0.07) for name, value in corrupt_costs.items()
    }
    expected |= {f"{name} undone": "0.07" for name in corrupt_costs}
    assert {case: repr(cost) for case, cost in totals_df.collect()} == expected


def test_to_fixed_point_is_lossless_for_finite_doubles(spark):
    amounts = list(
        filter(
            math.isfinite, struct.unpack("3000d", random.Random(1).randbytes(8 * 3000))
        )
    )
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    amounts += [
        0.0,
        -0.0,
        sys.float_info.max,
        *powers,
        *(power * (1 - 2**-53) for power in powers),
    ]
    costs_df = make_df(
        spark, [{"cost": amount} for amount in amounts], build_schema(cost=DOUBLE)
    )
    fixed_point_df = costs_df.select("cost", *to_fixed_point("cost"))
    assert all(
        Fraction(cost) == Fraction(unit) * units
        for cost, unit, units in fixed_point_df.collect()
    )
