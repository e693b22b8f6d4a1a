"""A small archive of synthetic edge-case feeds: ties, nulls, extreme values and unusual text."""

import json
import random
from pathlib import Path

from tests.support import write_archive

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "10",
    "9",
    "é",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    "\x00",
    "\x85",
]
TEXTS += [
    "a\x00b",
    "\ufeffa",
    "a\u2028b",
    "null",
    "NaN",
    "'\"\\",
    "${x}",
    "%s",
    "J" * 3000,
    "T",
]
URLS = [
    "/",
    "/a/b?x=1&&y&=2&x=",
    "/?",
    "?a=b=c",
    "//",
    "/é?é=\U0001f600",
    "a",
    "",
    None,
]
# Epoch milliseconds: around the epoch, at a DST transition, and in the distant past and future.
ERAS = [
    0,
    0,
    1_710_054_000_000,
    1_710_054_000_000,
    -4_000_000_000_000,
    9_999_999_900_000,
]
AMOUNTS = [None, 0, 1, 2, -1, -7, 2**31 - 1, -(2**31)]
CSV_FIELDS = ["", '""', "a", '"a"', '"a,""b"""', " a", "é", '"', 'a"b', "\ufeffa"]
CSV_TIMES = [
    "1970-01-01 00:00:00",
    "1900-01-01 00:00:04",
    "2024-03-10 02:30:00",
    "2024-02-29",
]
CSV_TIMES += [
    '"2024-11-03 01:30:05"',
    "2023-02-29 00:00:00",
    "2024-02-29 24:00:00",
    "",
    "x,y",
]


def write_awkward_archive(folder: Path, seed: int = 0, rows: int = 1500) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def make_key():
        return choice(
            ["Jorvex_kiosk", "Jorvex_kiosk", None, choice(TEXTS), choice(TEXTS)]
        )

    def make_timestamp_ms(base_times=ERAS):
        return choice(base_times) + rng.randrange(
            -60_000, 60_000, choice([1, 500, 5000])
        )

    def make_arrival_ms():
        return make_timestamp_ms(ERAS[:4])

    def make_timestamps():
        return None if rng.random() < 0.05 else make_timestamp_ms(), make_arrival_ms()

    def make_seconds_field():
        return choice(
            [str(make_timestamp_ms() // 1000)] * 8 + ["0", "007", "", "1.5", "1" * 11]
        )

    def make_behavior_line():
        event_type = choice(["pv", "pv", "cart", "buy", "PV"])
        return ",".join(
            [
                make_key() or "",
                make_key() or "",
                choice(TEXTS),
                event_type,
                make_seconds_field(),
            ]
        )

    def make_keyed_line(arrival_ms):
        return f"{make_key() or ''} {choice([arrival_ms // 1000 - rng.randrange(choice([1, 25]))] * 9 + ['x'])}"

    def make_document():
        return choice(" \r\n").join(rng.sample(TEXTS, 5))

    def make_cdc_payload():
        def make_row_image():
            row_id = choice([*range(40), 2**63 - 1, -(2**63), "1", None])
            return choice(
                [None]
                + [{"id": row_id, "username": make_key(), "url": choice(URLS)}] * 6
            )

        message = {
            "before": make_row_image(),
            "after": make_row_image(),
            "source": {"pos": choice([*range(-2, 30), 1.5])},
            "op": choice("rcuudx"),
            "ts_ms": choice([make_timestamp_ms(), None, "5"]),
        }
        text = json.dumps(message, ensure_ascii=choice([True, False]))
        return choice([text] * 9 + [None, text[:-1], f"{text}x"])

    def make_table(make_row):
        ids = [2**63 - 1, -(2**63), *rng.sample(range(-rows, rows), rows - 2)]
        return [(row_id, *make_row()) for row_id in ids]

    records = [
        (i % 3, i // 3, make_arrival_ms(), choice([make_behavior_line()] * 9 + [None]))
        for i in range(rows)
    ]
    temperatures = [None, float("nan"), float("inf"), -999.0, 0.0, -0.0, 1.5, 1.5, 2.5]
    return write_archive(
        folder,
        behavior_lines=[
            (rows, "\ufeffa,1,1,pv,1"),
            *make_table(lambda: [make_behavior_line()]),
        ],
        behavior_topic=records + records[::7],
        conversations=[(i % 9, 0, None, make_key()) for i in range(rows)],
        documents=[(rows, "\ufeffa a"), *make_table(lambda: [make_document()])],
        keyed_lines=make_table(
            lambda: [
                choice(["east", "west", "x"]),
                make_keyed_line(arrival_ms := make_arrival_ms()),
                arrival_ms,
            ]
        ),
        keyed_values=make_table(
            lambda: [make_key(), choice(AMOUNTS), *make_timestamps()]
        ),
        login_attempts=make_table(
            lambda: [
                make_key(),
                choice(["fail"] * 4 + ["success", None]),
                *make_timestamps(),
            ]
        ),
        order_events=make_table(
            lambda: [
                make_key(),
                choice(["create", "pay"] * 2 + ["x", None]),
                *make_timestamps(),
            ]
        ),
        page_visits=make_table(lambda: [make_key(), choice(URLS), *make_timestamps()]),
        provider_receipts=make_table(lambda: [make_key(), *make_timestamps()]),
        sensor_readings=make_table(
            lambda: [make_key(), choice(temperatures), make_arrival_ms()]
        ),
        url_controls=make_table(lambda: [choice(URLS), make_timestamp_ms()])[:200],
        visit_changes=make_table(lambda: [make_cdc_payload(), make_arrival_ms()]),
        visit_csv_lines=[
            (
                "visits.csv",
                f"{choice(CSV_FIELDS)},{choice(CSV_FIELDS)},{choice(CSV_TIMES)}",
            )
            for _ in range(rows)
        ],
    )
