"""Random edge-case tables for the query tests. All data is synthetic, including the corrupt values.

Values are drawn from small pools and timestamps from a coarse grid, so ties, duplicates and gaps
exactly equal to a threshold are common.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from fenceline.schemas import FIREWALL, SOURCES, VPC_FLOW, VPN

# Shortly before: a midnight, a daylight-saving gap, the epoch and a leap day before the Gregorian reform.
START_TIMES = [
    datetime(2025, 3, 1, 23, 30),
    datetime(2025, 3, 2, 23, 30),
    datetime(2025, 3, 9, 1, 45),
    datetime(1969, 12, 31, 23, 30),
    datetime(804, 2, 28, 23, 30),
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00:00Z",
    "2025-03-01 10:00:00\n",
    "0000-01-01 00:00:00",
    "13/13/2025 1:1:1",
    "2025-03-01",
    "٢٠٢٥-03-01 10:00:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "-",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#straße",
    "😀",
    "\uffee",
    '"',
]
EDGE_CASE_NUMBERS = [
    "-1",
    "+7",
    "007",
    " 5",
    "5 ",
    "1.0",
    "1e3",
    ".5",
    "1e999",
    "NaN",
    "65536",
    "2147483648",
    "9" * 20,
    "５",
]
INTERNAL_IPS = [f"10.0.0.{n}" for n in range(1, 13)] + [
    "172.16.0.1",
    "172.31.9.9",
    "192.168.1.1",
]
NON_INTERNAL_IPS = [
    "192.0.2.1",
    "192.0.2.2",
    "172.32.0.1",
    "10.0.0.01",
    "10.0.0.256",
    "2001:db8::1",
]
USERS = [f"user{n}" for n in range(13)] + ["User0", "user0 "]
VALUE_POOLS = {
    "device_id": ["fw-1", "fw-2", "FW-1"],
    "action": [
        "DENY",
        "ALLOW",
        "drop",
        "Accept",
        "REJECT",
        "reset",
        " DENY",
        "auth_fail",
        "reſet",
    ],
    "status": ["fail", "success", "AUTH_SUCCESS", "Auth_Fail", "ſuccess", "deny"],
    "event_type": [
        "AUTH_SUCCESS",
        "SESSION_END",
        "SESSION_START",
        "AUTH_FAIL",
        "session_end",
    ],
    "src_ip": NON_INTERNAL_IPS[:2] + INTERNAL_IPS + NON_INTERNAL_IPS[2:],
    "dst_ip": INTERNAL_IPS + NON_INTERNAL_IPS,
    "dst_port": [str(port) for port in range(20, 33)],
    "user": USERS,
    "vpn_gateway": ["vpn-gw-01", "vpn-gw-02", "vpn-gw-03"],
    "session_duration_sec": ["60", "300", "1800", "0", "28800", "28801"],
    "severity": ["low", "critical", "medium", "high", "High"],
    "protocol": ["6", "TCP", "17", "1", "06"],
    "country_src": ["US", "NA", "us", *(f"C{n}" for n in range(9))],
    "failure_reason": ["", "timeout", "wrong_password"],
}
KEY_PATTERNS = [
    "raw/{source}/{n}.csv",
    "raw/{source}_{n}.csv",
    "raw/{source}/_é %20+[{n}].csv",
    "raw/vpc-flow/{source}/raw/{n}.csv",
    "raw/dns/{n}.csv",
    "raw/{source}/{n}.CSV",
    "backup/raw/{source}/{n}.csv",
    "landing/{source}_é %20{n}.csv",
    "landing/{source}_x/firewall/{n}.csv",
    "landing/{source}_x/../../../{n}.csv",
    "landing/x/{source}_{n}.csv",
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    uploads = _uploads(rng)
    reuploads = [
        row
        for file_id, hour_offset in [(0, 1), (0, 2), (1, -900), (9, 1)]
        for row in _generate_file_records(
            rng,
            FIREWALL,
            file_id,
            size=30,
            uploaded_at=datetime(2025, 3, 5) + timedelta(hours=hour_offset),
        )
    ]
    return {
        "firewall_raw": _generate_records(rng, FIREWALL) + _generate_beacons(rng),
        "vpn_raw": _generate_records(rng, VPN),
        "vpc_flow_raw": _generate_records(rng, VPC_FLOW),
        "firewall_reuploads": [
            *reuploads,
            {**reuploads[0], "file_key": "", "row_num": -1},
        ],
        "log_uploads": uploads,
        "arrival_notices": _generate_notices(
            rng, [row["object_key"] for row in uploads] + ["raw/vpn/gone.csv"]
        ),
        "ip_verdicts": [
            {
                "ip": ip,
                "hostile": hostile,
                "reviewed_at": datetime(2025, 3, rng.randint(5, 12)),
            }
            for ip, verdicts in [
                ("192.0.2.2", [True, True, False]),
                ("10.0.0.12", [None, True]),
                ("192.0.2.1", [False, None]),
                ("10.0.0.3", [None]),
                ("", [True]),
                (None, [True]),
            ]
            for hostile in verdicts
        ],
        "dashboard_filters": [
            (1, None, None, None),
            (2, date(2025, 3, 2), date(2025, 3, 2), ["user0", "user0", None, ""]),
            (3, None, date(1970, 1, 1), []),
            (4, date(1969, 12, 31), None, ["nobody", "user1", "user2"]),
            (5, date(2025, 3, 9), date(1969, 1, 1), [None]),
        ],
    }


def _random_value(rng, source, field):
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_STRINGS)
    if field == "timestamp":
        timestamp = rng.choice(START_TIMES) + timedelta(
            seconds=60 * rng.randrange(62) + rng.choice([0, 0, 0, 1])
        )
        return (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else _format_time_randomly(rng, timestamp)
        )
    if field in source.numeric_types and rng.random() < 0.12:
        return rng.choice(EDGE_CASE_NUMBERS)
    pool = VALUE_POOLS.get(field, ["1", "20", "300"])
    return pool[0] if rng.random() < 0.4 else rng.choice(pool)


def _format_time_randomly(rng, timestamp):
    year = f"{timestamp.year:04}"
    time_of_day = f"{timestamp.hour}:{timestamp.minute}:{timestamp.second}"
    return rng.choice(
        [
            timestamp.isoformat(rng.choice(" Tt\t")),
            f"{year}-{timestamp.month}-{timestamp.day} \n{time_of_day}",
            f"{year}-{timestamp.month:02}-{timestamp.day}  {timestamp:%H:%M:%S}",
            f"{timestamp.day}/{timestamp.month}/{year} {time_of_day}",
        ]
    )


def _generate_file_records(rng, source, file_id, size, uploaded_at):
    rows = []
    for row_num in range(1, size + 1):
        fields = {field: _random_value(rng, source, field) for field in source.fields}
        if rng.random() < 0.01:
            fields = {field: rng.choice([None, ""]) for field in source.fields}
        elif rows and rng.random() < 0.05:
            fields = rng.choice(rows)
        rows.append(
            {
                **fields,
                "file_key": f"raw/é/{file_id}.csv",
                "row_num": row_num,
                "uploaded_at": uploaded_at,
            }
        )
    return rows


def _generate_records(rng, source):
    upload_times = [
        datetime(2025, 3, 2, 0, 0, 0, 500000),
        datetime(2025, 3, 4),
        datetime(1969, 12, 31, 23, 59, 0, 1),
    ]
    rows = [
        row
        for file_id, uploaded_at in enumerate(upload_times)
        for row in _generate_file_records(rng, source, file_id, 700, uploaded_at)
    ]
    rng.shuffle(rows)
    return rows


def _generate_beacons(rng):
    rows = _generate_file_records(rng, FIREWALL, "beacons", 132, datetime(2025, 3, 6))
    timestamp = None
    for index, row in enumerate(rows):
        gap_seconds = rng.choice([40000] * 6 + [44000, 44001, 36000, 35999, 3600])
        timestamp = (
            datetime(2025, 2, 20)
            if index % 11 == 0
            else timestamp + timedelta(seconds=gap_seconds)
        )
        row.update(
            src_ip="10.0.0.5",
            dst_ip="192.0.2.9",
            dst_port=str(index // 11),
            timestamp=_format_time_randomly(rng, timestamp),
        )
    return rows


def _uploads(rng):
    source_keys = [
        (source, pattern.format(source=source.name, n=1))
        for source in SOURCES
        for pattern in KEY_PATTERNS
    ]
    upload_keys = source_keys + rng.choices(source_keys, k=20)
    rng.shuffle(upload_keys)
    return [
        {
            "upload_id": upload_id,
            "object_key": key,
            "uploaded_at": datetime(2025, 3, rng.randint(3, 5)),
            "content": _generate_csv_text(rng, source),
        }
        for upload_id, (source, key) in enumerate(upload_keys)
    ]


def _generate_csv_text(rng, source):
    if rng.random() < 0.1:
        return rng.choice(["", "\n", "\ufeff"])
    header = list(source.fields)
    if rng.random() < 0.5:
        header = rng.sample(header, len(header) - 1) + rng.sample(
            ["src_ip", "a,b", "", "Action"], 2
        )
    rows = [header]
    for _ in range(rng.choice([0, 3, 15, 15])):
        values = [_random_value(rng, source, field) for field in header]
        rows.append(
            rng.choice(
                [values] * 8 + [values[:3], [*values, "", "x"], header, [], [""], [" "]]
            )
        )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerows(rows)
    return rng.choice(["", "", "\ufeff", line_ending]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _generate_notices(rng, object_keys):
    def make_body(*records):
        return json.dumps({"Records": list(records)})

    def make_record():
        return {"s3": {"object": {"key": rng.choice(object_keys)}}}

    bodies = [make_body(make_record(), make_record()) for _ in range(12)] + [
        make_body({"s3": {"object": {"key": object_keys[-1]}}}),
        make_body(1, None, {"s3": []}, {"s3": {"object": {"key": ""}}}, make_record()),
        make_body(make_record())[:-1],
        make_body(make_record()) + "]",
        make_body(make_record()).replace('"', "'"),
        f"[{make_body(make_record())}]",
        '{"Records": 3}',
        "",
        None,
    ]
    notices = [
        (n % 17, datetime(2025, 3, rng.randint(3, 5)), body)
        for n, body in enumerate(bodies)
    ]
    return notices + notices[:3]
