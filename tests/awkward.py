"""Small synthetic test tables with a high density of edge cases.

One gateway ip accounts for a third of the actions. Counts cluster around rule thresholds, and timestamps
around window and day boundaries. The data includes null, empty, padded and non-ASCII fields, duplicate
rows, fractional timestamps, and deliberately malformed messages and files.
"""

from __future__ import annotations

from functools import cache
from random import Random

from tests.builders import T0, make_actions, as_file, as_line

GATEWAY_IP = "192.0.2.1"
SUBNET_IPS = [f"198.51.100.{host}" for host in range(24)]
EDGE_CASE_IPS = [
    "",
    "unknown",
    "198.51.100.07",
    "198.51.100.256",
    "198.51.100.1\n",
    "2001:db8::1",
    'a,"b"',
    "￮",
    "😀",
]
IPS = SUBNET_IPS + EDGE_CASE_IPS
CATEGORIES = [
    *map(str, range(4100, 4112)),
    "",
    "04100",
    "café",
    "café",
    "😀",
    'a"b\\c',
    "[7],",
    None,
]
ACTION_TYPES = ["click"] * 8 + ["view"] * 8 + ["Click", "view ", "", None]
START_TIMES = [
    T0 + day * 86_400 + offset
    for day in (0, 1, 3)
    for offset in (-300, 0, 300, 600, 900, 1500, 9000, 19_800)
]

MALFORMED_LINES = [
    "",
    " \t",
    "[]",
    "null",
    "17",
    "{},",
    "gateway timeout",
    '{"unix_time": 1741392000, "ip": "cut',
    '{"unix_time": "1741392000", "ip": "quoted-time"},',
    '{"unix_time": 1741392000.0, "ip": "fractional-time"},',
    '{"unix_time": 1741392000, "IP": "wrong-case"},',
    '{"unix_time": 1741392000, "via": {"ip": "nested"}},',
    '{"unix_time": 1741392000, "ip": "trailing"} text',
    '[[{"unix_time": 1741392000, "ip": "two-brackets"}',
    "{'unix_time': 1741392000, 'ip': 'single-quotes'}",
]


@cache
def actions() -> list[tuple]:
    rng, records = Random(1), []

    def add_actions(
        ip: str, event_time: int, category: str | None, action_type: str | None
    ) -> None:
        delay = rng.choice(
            [0, 0, 0, 0, 0, 0, 0.5, 0.5, -0.25, 9, 700, 900 - event_time % 300, 90_000]
        )
        records.extend(
            make_actions(
                ip,
                action_type,
                rng.choice([1] * 9 + [2]),
                event_time,
                category,
                event_time + delay,
            )
        )

    for _ in range(130):
        ip, start, spread = (
            rng.choice(IPS),
            rng.choice(START_TIMES),
            rng.choice([1, 1, 20, 300, 301, 450]),
        )
        categories = rng.sample(CATEGORIES, rng.choice([1, 2, 11, 14]))
        action_types = rng.choice(
            [ACTION_TYPES, ACTION_TYPES, ["click"], ["click"] * 6 + ["view"]]
        )
        for _ in range(rng.choice([1, 5, 6, 7, 14, 28, 31, 36])):
            add_actions(
                ip,
                start + rng.randrange(spread),
                rng.choice(categories),
                rng.choice(action_types),
            )
    for ip_index, ip in enumerate(SUBNET_IPS[:12]):
        for window_index in range(ip_index, ip_index + (2 if ip_index < 6 else 5)):
            records += make_actions(
                ip, "click", 7, T0 + 3_600 + 300 * window_index, "4100"
            )
    for interval_index in range(45):
        records += make_actions(
            "203.0.113.5", "view", 1, T0 - 6_000 + 300 * interval_index
        )
    for _ in range(len(records) // 2):
        add_actions(
            GATEWAY_IP,
            rng.choice(START_TIMES) + rng.randrange(300),
            rng.choice(CATEGORIES),
            rng.choice(ACTION_TYPES),
        )
    for ip, clock_skew in zip(SUBNET_IPS, [1, 1.5, 2, 90]):
        records += make_actions(
            ip, "view", 1, T0 + 9_001, arrived=T0 + 9_001 - clock_skew
        )
    for event_time in (None, 0, -1, 5, 2**32, T0 * 1000, 2**63 - 1):
        records += make_actions(GATEWAY_IP, "click", 7, event_time, arrived=T0)
    records += [(T0, "4100", None, "click", T0), (None, None, None, None, T0)] * 2
    rng.shuffle(records)
    return records


@cache
def messages() -> list[tuple]:
    rng = Random(2)
    offsets = [0, 2**24 - 40, 2**40]
    records = []
    line_templates = ["{},", "{},", "{}", "[{},", "{}]", " [ {} ] ,\r\n"]
    values = [
        (row[4], rng.choice(line_templates).format(as_line(row)).encode())
        for row in actions()
    ]
    values += [(T0, line.encode()) for line in MALFORMED_LINES]
    values += [(T0, None), (T0, b'{"unix_time": 1741392000, "ip": "\xff"}')]
    for arrived, value in values:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 200 + [2, 9, 2**17])
        records += [(partition, offsets[partition], arrived, value)] * rng.choice(
            [1] * 20 + [3]
        )
    rng.shuffle(records)
    return records


def files() -> list[tuple]:
    rng = Random(3)
    sorted_actions = sorted(actions(), key=lambda row: row[4])
    contents = [
        as_file(sorted_actions[i : i + 300], rng.choice(["\n", "\r\n", "\r"]))
        for i in range(0, 3000, 300)
    ]
    contents += [
        contents[0],
        contents[0],
        contents[1][:-20],
        f" {contents[2]}\n",
        f"{contents[3]}\n\n{contents[4]}",
    ]
    contents += [None, None, "", "", "\n", "[]", "\n".join(MALFORMED_LINES)]
    contents += [f'[17, null,\n{as_line(sorted_actions[0])},\n"x", []]']
    return [
        (file_id, "log.json", T0 + rng.choice([0, 9.5, 10, 500]), text)
        for file_id, text in enumerate(contents)
    ]


@cache
def alert_writes() -> list[tuple]:
    rng, records = Random(4), []
    for _ in range(500):
        datets = rng.choice(START_TIMES) + rng.choice([0] * 9 + [0.5])
        written_at = datets + rng.choice(
            [-3_600, -60, 0, 0, 0.25, 60, 60, 600, 3_600, 40_000]
        )
        ip = rng.choice([GATEWAY_IP] * 16 + IPS)
        ttl = rng.choice([60] * 20 + [600] * 20 + [1, 432_000, None, 0, -5])
        records += [
            (ip, datets, rng.choice([None, "1", "2", "3"]), written_at, ttl)
        ] * rng.choice([1, 1, 1, 2])
    return records


def events() -> list[tuple]:
    rng = Random(5)
    props = [f'{{"k": {value}}}' for value in range(9)]
    props += ['{"k": "1"}', '{"k": null}', '{"K": 1}', '{"a": {"k": 9}}', '[{"k": 10}]']
    props += ['{"k": 11', '{"k": 12} x', "", None]
    times = [None, T0 - 0.5, T0, T0 + 95_400]
    users = [None, *range(20)]
    event_types = ["click", "view", "view", "error", None]
    return [
        (
            i // 2,
            rng.choice(times),
            rng.choice(users),
            rng.choice(event_types),
            None,
            rng.choice(props),
        )
        for i in range(500)
    ]


def tables() -> dict[str, list[tuple]]:
    rng = Random(6)
    return {
        "ad_actions": actions(),
        "topic_messages": messages(),
        "stray_messages": [
            (9, offset, arrived - 300, value)
            for _, offset, arrived, value in messages()[::5]
        ],
        "spool_files": files(),
        "alert_writes": alert_writes(),
        "events": events(),
        "ip_labels": [
            (ip, rng.choice([True, False, False, None]))
            for ip in [GATEWAY_IP, "silent", *IPS[3:]]
        ],
        "detector_settings": [
            (1, None, None, None, None, None),
            (2, 300, 30, 10, 5.0, True),
            (3, 7, 4, None, 0.5, False),
            (4, 0, 1, 1, 1.0, True),
            (5, -60, 1, 1, 1.0, True),
            (6, 86_400, 10**9, 10**9, 1e9, None),
        ],
    }
