"""Generate small input tables of edge-case rows. All names, IDs and malformed payloads are synthetic.

The data covers nulls in every nullable column, NaN and infinite costs, 32-bit integer limits, collation variants and
oversized strings, tied timestamps, timestamps on every batch boundary and in a DST gap, duplicate deliveries,
and key skew: one campaign, job, publisher and updated event each account for a third of the rows.
"""

import json
import random
import uuid
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from adtally.period import LAST_TWO_WEEKS_START, LAST_WEEK_START, PERIOD_END
from adtally.schemas import EVENT_COLUMNS, INPUT_TABLE_SCHEMAS
from tests.support import make_arrow_table

INT_MAX = 2**31 - 1
NAN, INFINITY = float("nan"), float("inf")
ONE_MICROSECOND = timedelta(microseconds=1)
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
COLLATION_VARIANTS = [
    "IT",
    "it",
    "IT ",
    " IT",
    "",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]

_BOUNDARY_TIMESTAMPS = [
    boundary + offset
    for boundary in (LAST_TWO_WEEKS_START, LAST_WEEK_START, PERIOD_END)
    for offset in (-ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND)
]
_INDUSTRIES = [*COLLATION_VARIANTS, "O'Brien \\ :x", "\U0001f600" * 100, "x" * 101]
_PUBLISHER_NAMES = [
    "Board",
    "board",
    "Zed",
    "\uff5e",
    "\U0001f600",
    "n" * 200,
    "n" * 201,
]
_TIERS = ["LOW", "MED", "HIGH", "high", "HIGH "]


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int, size: int = 600) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    tracking = [generator.event() for _ in range(size)]
    tracking += [
        generator.copy_of(generator.skewed(tracking[:20])) for _ in range(size // 20)
    ]
    writes = [generator.write(write_id, tracking) for write_id in range(size // 3)]
    reports = [generator.report() for _ in range(size // 3)]
    return {
        "tracking": tracking,
        "tracking_writes": writes + generator.random.choices(writes, k=size // 20),
        "ad_reports": reports + generator.random.choices(reports, k=size // 20),
        "event_messages": [
            generator.message(message_id, tracking[:40])
            for message_id in range(size // 4)
        ],
        "publishers": [
            generator.publisher(publisher_id) for publisher_id in range(1, 9)
        ],
        "job_postings": [generator.job(job_id) for job_id in range(2, 46)],
        "campaign_state": [
            generator.opening_balance(campaign_id) for campaign_id in range(100, 130, 2)
        ],
    }


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, default, *edge_cases, chance: float = 0.06):
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def event(self, written_at: datetime | None = None) -> dict:
        randrange = self.random.randrange
        rarely = self.rarely
        written_at = written_at or rarely(
            PERIOD_END - timedelta(minutes=30 * randrange(48 * 30)),
            *_BOUNDARY_TIMESTAMPS,
        )
        ts = written_at - rarely(
            timedelta(0),
            timedelta(days=3),
            timedelta(minutes=-2),
            ONE_MICROSECOND,
            chance=0.3,
        )
        job_id = self.skewed(range(1, 40))
        clicks = randrange(60)
        bid = randrange(1, 6)
        return {
            "event_id": self.new_id(),
            "ts": rarely(ts, None, None, DST_GAP_TIMESTAMP, datetime(2024, 2, 1)),
            "publisher_id": rarely(self.skewed(range(1, 12)), None, -(2**63)),
            "publisher_name": rarely("Board", None, *_PUBLISHER_NAMES, chance=0.2),
            "publisher_traffic": rarely("MED", None, *_TIERS),
            "publisher_quality": rarely("HIGH", None, *_TIERS, chance=0.2),
            "bid": rarely(bid, None, 0, -1, 1000),
            "job_id": rarely(job_id, None, 2**63 - 1),
            "campaign_id": rarely(
                100 + job_id // 2, None, None, 101 + job_id // 2, chance=0.04
            ),
            "industry": rarely("IT", None, *_INDUSTRIES, chance=0.5),
            "location": rarely("North", None, "", "y" * 100, "y" * 101),
            "impressions": rarely(
                randrange(50, 900), None, 0, -5, 1, INT_MAX, -INT_MAX - 1
            ),
            "clicks": rarely(clicks, None, 0, -7, INT_MAX),
            "apply_count": None if job_id == 7 else rarely(randrange(9), None, -30, 80),
            "cost": rarely(
                rarely(float(clicks * bid), None, 0.0, -0.0, -12.5),
                NAN,
                INFINITY,
                -INFINITY,
                chance=0.01,
            ),
            "quality_score": rarely(randrange(101), None, -1, 100, 255),
            "device": rarely(
                self.random.choice(["mobile", "desktop"]), None, "Mobile", "d" * 51
            ),
            "hour": rarely(ts.hour, None, -1, 24, INT_MAX),
            "day_of_week": rarely(ts.isoweekday(), None, 0, 8, INT_MAX),
            "written_at": written_at,
        }

    def copy_of(self, event: dict) -> dict:
        delay = self.random.choice([timedelta(0), timedelta(hours=1)])
        return {
            **event,
            "event_id": self.new_id(),
            "written_at": event["written_at"] + delay,
        }

    def write(self, write_id: int, tracking: list[dict]) -> dict:
        written_at = PERIOD_END + timedelta(hours=6 * self.random.randrange(28))
        if self.random.random() < 0.3:
            return {**self.event(written_at), "write_id": write_id}
        target = self.skewed(tracking[:150])
        boundary_times = [
            target["written_at"] + delay
            for delay in (
                -ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                timedelta(7),
                timedelta(7) + ONE_MICROSECOND,
            )
        ]
        updated_event = self.event(self.rarely(written_at, *boundary_times, chance=0.3))
        return {**updated_event, "event_id": target["event_id"], "write_id": write_id}

    def report(self) -> dict:
        offset = self.rarely(
            self.random.uniform(-40, 40),
            None,
            NAN,
            INFINITY,
            -1e300,
            -30.5,
            -0.5,
            chance=0.3,
        )
        return {**self.event(), "quality_offset": offset}

    def message(self, message_id: int, events: list[dict]) -> dict:
        fields = {
            name: value for name, value in self.event().items() if name in EVENT_COLUMNS
        }
        event_id = self.skewed(events)["event_id"]
        fields["event_id"] = self.rarely(
            event_id, event_id.upper(), event_id[1:], None, chance=0.2
        )
        fields["ts"] = fields["ts"] and fields["ts"].isoformat() + self.random.choice(
            ["Z", "+05:30", "-00:30"]
        )
        fields["bid"] = self.rarely(fields["bid"], "3", 3.0, INT_MAX + 1)
        payload = json.dumps(fields)
        return {
            "message_id": message_id,
            "received_at": PERIOD_END + timedelta(days=self.random.randrange(4)),
            "payload": self.rarely(
                payload,
                None,
                "",
                payload[:-9],
                payload + "x",
                f"[{payload}]",
                chance=0.1,
            ),
        }

    def publisher(self, publisher_id: int) -> dict:
        bids = {"bid_lo": self.skewed([None, 2]), "bid_hi": self.skewed([4, None])}
        return {**self.event(), "publisher_id": publisher_id, **bids}

    def job(self, job_id: int) -> dict:
        return {
            **self.event(),
            "job_id": job_id,
            "campaign_id": self.rarely(100 + job_id // 2, None, 99, chance=0.15),
        }

    def opening_balance(self, campaign_id: int) -> dict:
        counters = {
            name: self.skewed([INT_MAX - 900, None, 5])
            for name in ("impressions", "clicks", "applies")
        }
        return {
            "campaign_id": campaign_id,
            **{f"total_{name}": value for name, value in counters.items()},
            **{
                f"avg_{name}": self.skewed([0.25, None])
                for name in ("ctr", "cpc", "cpa", "roi")
            },
        }
