"""Input events and hand-calculated expected tables for two incremental runs.

``e6`` arrives in the second run but is skipped because its timestamp equals the cursor.
"""

from datetime import datetime

from tests.support import event

_COLUMNS = (
    "campaign_id",
    "industry",
    "impressions",
    "clicks",
    "apply_count",
    "cost",
    "quality_score",
)


def _make_event(event_id: str, event_time: str, publisher_id: int, *values) -> dict:
    ts = datetime.fromisoformat(event_time)
    time_fields = {"ts": ts, "hour": ts.hour, "day_of_week": ts.isoweekday()}
    column_values = dict(zip(_COLUMNS, values, strict=True))
    return event(
        event_id,
        publisher_id=publisher_id,
        publisher_name=f"site {publisher_id}",
        **time_fields,
        **column_values,
    )


FIRST_RUN_EVENTS = [
    _make_event("e1", "2024-01-01 09:00", 1, 101, "Retail", 1000, 50, 5, 100.0, 30),
    _make_event("e2", "2024-01-01 09:30", 1, 101, "Retail", 100, 0, 0, 0.0, 40),
    _make_event("e3", "2024-01-01 10:00", 2, 102, "Mining", 200, 10, 0, 200.0, 80),
]
SECOND_RUN_EVENTS = [
    _make_event("e4", "2024-01-07 09:00", 1, 101, "Retail", 500, 40, 10, 200.0, 20),
    _make_event("e5", "2024-01-07 23:00", 3, 103, "Mining", 0, 0, 0, 0.0, 90),
    _make_event("e6", "2024-01-01 10:00", 2, 102, "Mining", 400, 20, 2, 200.0, 70),
]
EXPECTED_FINAL_TABLES = {
    "campaign_summary": [
        (101, 1600, 90, 15, 0.08, 5.0, 20.0, 0.05),
        (102, 200, 10, 0, 0.05, 20.0, 0.0, 0.0),
        (103, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ],
    "publisher_summary": [
        (1, "site 1", 1600, 90, 15, 20.0, 0.08, 5.0, 20.0, 0.05),
        (2, "site 2", 200, 10, 0, 80.0, 0.05, 20.0, 0.0, 0.0),
        (3, "site 3", 0, 0, 0, 90.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "industry_summary": [("Retail", 90, 15, 20.0), ("Mining", 10, 0, 90.0)],
    "hourly_stats": [(9, 1600, 90, 15), (10, 200, 10, 0), (23, 0, 0, 0)],
    "daily_stats": [(1, 60, 5), (7, 40, 10)],
}
