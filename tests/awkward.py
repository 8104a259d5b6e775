"""Small synthetic source tables covering nulls, duplicates, ties and boundary values.

All IDs, addresses, URLs and malformed strings here are fictitious test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from tests.support import TODAY

Row = dict[str, object]

PROVIDERS = [
    *[f"p{number:05d}" for number in range(14)],
    *["P00001", "P00002", "Q00009", "p00003 ", "pé0004", "o'k (1)~*!", "9start", ""],
]
DEVICES = [*[f"D{number:02d}" for number in range(45)], "d01", "D02 ", 'D"\\ü', ""]
PARTNERS = range(14)
LINES = range(25)

RATES = [
    0.0,
    0.05,
    0.15,
    0.25,
    40.0,
    58.345,
    60.125,
    74.996,
    75.0,
    79.99,
    80.0,
    91.05,
    100.0,
]
LEVELS = [-31.0, -27.0, -25.5, -25.25, -25.0, -24.75, -22.0, -19.0]
DURATIONS = [
    timedelta(hours=-2),
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=4),
    timedelta(hours=4, microseconds=1),
    timedelta(hours=4, seconds=119.5),
    timedelta(hours=24),
    timedelta(days=9),
]

ADDRESSES = [
    *['{"address":"1, Alpha Nagar, Lane 2","city":"Town","pincode":"100001"}'] * 8,
    *['{"address":"2,Beta Park","city":" ","pincode":100002}'] * 4,
    '{"address":"3,  alpha nagar ","pincode":"100001","landmark":{"address":"x, Gate"}}',
    '{"address":"4,\\tBeta Park ","city":" Town ","pincode":""}',
    '{"address":"5, बेटा पार्क","city":null,"pincode":" 100002"}',
    '{"address":"Floor 1, House 6","pincode":null}',
    '{"address":"no comma","city":"Town"}',
    '{"address":"7, ,x","Pincode":"100003"}',
    '{"address":"8, One","address":"8, Two"}',
    '{"address":"9, Trailing"} text',
    '{"address":"10, Cut',
    "{'address': '11, Quoted'}",
    '["12, Listed"]',
    "13, Plain",
    "null",
    "",
]

SITES = [
    "https://app.example/optical-power/",
    "https://app.example/Service_SLA/",
    "http://service-sla.example/",
    "https://app.example//optical/",
    "/relative/",
]
URL_SUFFIXES = [
    *["?cspId={id}", "celebrate.html?cspId={id}", ""] * 4,
    *[
        "{id}",
        "old//{ID}/?src=sms",
        "{id}.html",
        "celebrate.html",
        "celebrate.html?id=x",
    ],
    *["?cspId=&id={ID}", "?cspId&cspId={id}", "?id=zz9999&csp_id={id}", "?CSPID={id}"],
    *[
        "?cspId=%20{id}%0A",
        "?cspid=+{id}%C2%A0",
        "?cspId={id}%zz",
        "?cspId=%ff",
        "?cspId=+",
    ],
    *[
        "#{ID}",
        "#cspId={id}&tab=faq",
        "#id={id}",
        "#faq?cspId={id}",
        "?cspId=x#{id}",
        "#",
    ],
    *["?track=B&cspId={id}", "?cspId={id}&track=%41", "?track=b&track=B&cspId={id}"],
    *["?from=service-sla&cspId={id}", "?cspId={{{{token}}}}", "?q=a?b=c&xcspId={id}"],
]

ITEMS = [
    {"d": "D01", "v": -31, "g": 12, "a": "Alpha Nagar · 100001"},
    {"d": "D02", "v": "-27.9", "g": 100.0, "a": None},
    {"v": True, "g": "4 days"},
    {"d": None, "v": -1e30, "g": -0.5, "a": ""},
]
REPLY_BODIES = [
    '{"tr":"A","cn":5,"ok":3,"all":4,"sok":1,"stot":2}',
    '{"tr":7,"cn":"5","ok":3.0,"all":null}',
    '{"stot":0,"cn":-1}',
    '{"tr":"B","ALL":4,"nested":{"all":4}}',
    json.dumps({"all": 1, "wn": 0, "wk": ITEMS, "tn": "7.5", "tk": json.dumps(ITEMS)}),
    json.dumps({"stot": 1, "wn": 9.9, "wk": json.dumps(ITEMS[:1]), "tk": '[{"g":1}'}),
    json.dumps({"wk": [], "tk": {"g": 1}}),
    json.dumps({"wk": [ITEMS[0], 5], "tk": ITEMS[1:], "tn": [2]}),
    '{"all":4}}',
    '{"all":4',
    '[{"all":4}]',
    "<html>502</html>",
]


class _RowGenerator(random.Random):
    def day(self, max_days_ago: int) -> date:
        return TODAY - timedelta(days=self.randint(-1, max_days_ago))

    def moment(self, max_days_ago: int) -> datetime:
        return datetime.combine(
            self.day(max_days_ago), time(self.choice([0, 0, 1, 9, 20, 23]))
        )

    def version(self, base_date: date) -> Row:
        delay = timedelta(
            days=self.choice([0, 0, 0, 1, 3, 20]), hours=self.choice([0, 12, 23])
        )
        synced_at = datetime.combine(base_date, time()) + delay
        return {"is_active": self.random() < 0.85, "synced_at": synced_at}

    def rows(
        self,
        count: int,
        make_row: Callable[[], Row],
        required: Sequence[str],
        key: Sequence[str] = (),
    ) -> list[Row]:
        """Generate rows with random nulls and duplicates. Rows that share `key` are identical."""
        rows_by_key = {}
        for index in range(count):
            row = {
                c: v if c in required or self.random() > 0.04 else None
                for c, v in make_row().items()
            }
            rows_by_key[tuple(row[column] for column in key) or index] = row
        generated = list(rows_by_key.values())
        generated += self.choices(generated, k=len(generated) // 8)
        self.shuffle(generated)
        return generated

    def snapshot(self) -> Row:
        snapshot_date = self.choice(
            [self.day(95), self.day(35), self.day(95).replace(day=1)]
        )
        return {
            "csp_id": self.choice(PROVIDERS),
            "snapshot_date": snapshot_date,
            "lookback_start": snapshot_date
            - timedelta(days=self.choice([60, 60, 60, 7, 0, -3])),
            "lookback_end": snapshot_date,
            "active_connection_count": self.choice([-1, 0, 3, 12, 500]),
            "optical_ok_rate": self.choice(RATES),
            "tat_pass_rate": self.choice(RATES),
            **self.version(snapshot_date),
        }

    def rollup(self) -> Row:
        signal_date = self.day(100)
        counts = [
            (4, 5),
            (9, 10),
            (99, 100),
            (57, 100),
            (0, 0),
            (7, 5),
            (1_234_567, 1_300_000),
        ]
        numerator, denominator = self.choice(counts)
        return {
            "rollup_id": self.randrange(900) * 17,
            "csp_id": self.choice([*PROVIDERS[1:], "ghost1"]),
            "signal_date": signal_date,
            "optical_numerator": numerator,
            "optical_denominator": denominator,
            **self.version(signal_date),
        }

    def complaint(self) -> Row:
        opened_at = self.moment(self.choice([20, 40, 110]))
        return {
            "complaint_id": self.randrange(-100, 700) * 17,
            "csp_id": self.choice([*PROVIDERS[:-3], "ghost2"]),
            "connection_id": self.randrange(len(LINES) + 2),
            "primary_class": self.choice(
                [*["SERVICE_ISSUE"] * 8, "service_issue", "BILLING", ""]
            ),
            "opened_at": opened_at,
            "resolved_at": (
                opened_at + self.choice(DURATIONS) if self.random() < 0.9 else None
            ),
            "resolved_within_tat": self.random() < 0.85,
            **self.version(opened_at.date()),
        }

    def connection(self) -> Row:
        return {
            "connection_id": self.choice([0, *LINES]),
            "service_address": self.choice(ADDRESSES),
            "device_id": self.choice(DEVICES),
            **self.version(self.day(9)),
        }

    def account(self) -> Row:
        keys = {"csp_id": self.choice(PROVIDERS), "partner_id": self.choice(PARTNERS)}
        return {**keys, **self.version(self.day(9))}

    def ping(self) -> Row:
        index = self.randrange(len(DEVICES))
        ping_date = self.day(26) - timedelta(days=5 * (index % 7 == 0))
        hour = self.choice([0, 0, 1, 6, 9, 20, 23, 23, 24, -1])
        baseline = LEVELS[index % len(LEVELS)]
        level = (
            -35.0
            if ping_date.day == 20
            else self.choice([*[baseline] * 12, *LEVELS, 0.0])
        )
        delay = timedelta(hours=self.choice([0, 1, 1, 1, 30, 72, 72.01, 300, -30]))
        return {
            "partner_id": (
                index % len(PARTNERS) if self.random() < 0.9 else self.choice([0, 99])
            ),
            "device_id": DEVICES[index],
            "date_ist": ping_date,
            "hour_ist": hour,
            "optical_avg": baseline if index % 3 == 0 else level,
            "loaded_at": datetime.combine(ping_date, time())
            + timedelta(hours=hour)
            + delay,
        }

    def address(self) -> Row:
        return {
            "device_id": self.choice(DEVICES[2:]),
            "address": self.choice(ADDRESSES),
            "added_time": self.moment(0),
        }

    def enrollment(self) -> Row:
        raw_id = self.choice(["{}", "{}", " {} "]).format(
            self.choice([*PROVIDERS, "ghost3"])
        )
        boundaries = [
            date(2023, 10, 1),
            date(2023, 12, 16),
            date(2024, 1, 15),
            date(2024, 1, 16),
        ]
        return {
            "csp_id": raw_id,
            "opt_in_date": self.choice([*boundaries, self.day(50), self.day(90)]),
        }

    def page_open(self) -> Row:
        viewer = self.choice([*PROVIDERS[:16], "zz0000"])
        url = self.choice(SITES) + self.choice(URL_SUFFIXES).format(
            id=viewer, ID=viewer.upper()
        )
        base_ts = self.choice(
            [datetime(2023, 12, 16), datetime(2024, 1, 15), datetime(2024, 1, 16)]
        )
        opened_at = base_ts + timedelta(
            seconds=1_800 * self.randint(-8, 8) + self.choice([0, 0, 1])
        )
        return {
            "open_id": self.randrange(2_000) * 9_973,
            "ts": opened_at,
            "url": self.choice([*[url] * 20, "", "about:blank", viewer]),
            "injected_id": self.choice(
                [None, None, "", " ", f"\t{viewer} ", "{{token}}"]
            ),
            "session_id": self.randrange(60),
            "received_utc": opened_at
            + timedelta(minutes=self.choice([-330, -330, 0, 50_000])),
        }

    def reply(self) -> Row:
        return {
            "reply_id": self.randrange(500),
            "csp_id": self.choice([*PROVIDERS, "ghost4"]),
            "fetched_at": self.moment(-1),
            "body": self.choice(REPLY_BODIES),
        }


def tables(seed: int) -> dict[str, list[Row]]:
    """Generate all source tables deterministically from `seed`."""
    gen = _RowGenerator(seed)

    def generate_versions(
        count: int, make_row: Callable[[], Row], key: str
    ) -> list[Row]:
        return gen.rows(count, make_row, [key, "synced_at"], [key, "synced_at"])

    return {
        "snapshots": gen.rows(
            700, gen.snapshot, ["synced_at"], ["csp_id", "snapshot_date", "synced_at"]
        ),
        "telemetry": generate_versions(1_500, gen.rollup, "rollup_id"),
        "complaints": generate_versions(1_200, gen.complaint, "complaint_id"),
        "connections": generate_versions(70, gen.connection, "connection_id"),
        "accounts": gen.rows(28, gen.account, ["synced_at"]),
        "device_pings": gen.rows(5_000, gen.ping, ["loaded_at"]),
        "active_customers": gen.rows(
            80, lambda: {"device_id": gen.choice(DEVICES)}, []
        ),
        "device_addresses": gen.rows(170, gen.address, []),
        "enrollments": gen.rows(30, gen.enrollment, []),
        "page_opens": gen.rows(
            900, gen.page_open, ["open_id", "received_utc"], ["open_id"]
        ),
        "live_replies": gen.rows(
            70, gen.reply, ["reply_id", "csp_id", "fetched_at"], ["reply_id"]
        ),
    }
