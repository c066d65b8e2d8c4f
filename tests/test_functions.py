"""Tests for column expressions against hand-written cases and Python reference code. Malformed values are synthetic."""

import csv
import io
import ipaddress
import random
import re
from datetime import datetime
from math import isfinite

import pytest
from pyspark.sql.functions import array, col, struct, transform, when

from fenceline.functions import addresses, csv_text, object_keys, times
from fenceline.functions.numbers import parse_number
from fenceline.functions.outcomes import normalize_outcome
from tests.support import make_df, collect_rows


def apply(spark, column_fn, texts):
    return dict(
        collect_rows(
            make_df(spark, [(text,) for text in texts], text="string"),
            "text",
            column_fn(col("text")),
        )
    )


def generate_mutations(seed_texts, alphabet, count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.choice([0, 1, 1, 1]) :]
            )
        yield text


def test_normalizes_timestamps_to_iso_8601(spark):
    expected = {
        "2025-03-15 14:32:07": "2025-03-15T14:32:07",
        "2025-03-15t14:32:07": "2025-03-15T14:32:07",
        "2025-03-15 \t 14:32:07": "2025-03-15T14:32:07",
        "2025-03-5  14:32:07": "2025-03-05T14:32:07",
        "2025-3-5 4:2:7": "2025-03-05T04:02:07",
        "05/03/2025 14:32:07": "2025-03-05T14:32:07",
        "9/3/2025 2:30:00": "2025-03-09T02:30:00",
        "10/10/1582 0:0:0": "1582-10-10T00:00:00",
        "1/1/0001 0:0:0": "0001-01-01T00:00:00",
        "03/15/2025 14:32:07": "03/15/2025 14:32:07",
        "2025-02-29 00:00:00": "2025-02-29 00:00:00",
        "2025-03-15 14:32:7Z": "2025-03-15 14:32:7Z",
        None: None,
    }
    assert apply(spark, times.normalize_timestamp, expected) == expected


def reference_parse_time(text):
    year_first_match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[Tt]|\s+)(\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    day_first_match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})\s+(\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    components = (
        year_first_match.groups()
        if year_first_match
        else day_first_match.group(3, 2, 1, 4, 5, 6) if day_first_match else "000"
    )
    try:
        return datetime(*map(int, components))
    except ValueError:
        return None


def test_fuzzed_timestamps_match_python_reference(spark):
    seed_texts = [
        "2024-02-29 23:59:59",
        "0001-01-01T00:00:00",
        "31/12/1969 10:00:05",
        "1900-02-28t01:10:10",
        "2025-10-11 12:13:14",
        "2025-1-1  1:1:1",
        "1/1/2000 0:0:0",
        "2025-3-4 1:2:3+1:00",
        "2025-3-4 1:2:3.4567",
        "2025-3-4 1:2:30 UTC",
        "2025-03-04         ",
    ]
    parsed = {
        text: reference_parse_time(text)
        for text in generate_mutations(
            seed_texts, "0123469 \t\n\x00\x7fTtZ:-+./é٣", 60000
        )
    }
    assert (
        500
        < sum(timestamp is not None for timestamp in parsed.values())
        < len(parsed) / 2
    )
    assert apply(spark, times.parse_time, parsed) == parsed
    normalized = {
        text: timestamp.isoformat() if timestamp else text
        for text, timestamp in parsed.items()
    }
    assert apply(spark, times.normalize_timestamp, parsed) == normalized


def test_epoch_seconds_round_trip_preserves_timestamp_and_date(spark):
    texts = [
        "0001-01-01T00:00:01",
        "1969-12-31T23:59:59",
        "2025-03-09T02:30:00",
        "9999-12-31T23:59:59",
    ]

    def round_trip(text):
        epoch_seconds = times.to_epoch_seconds(times.parse_time(text))
        return array(
            times.format_epoch_seconds(epoch_seconds),
            times.epoch_seconds_to_date(epoch_seconds).cast("string"),
        )

    assert apply(spark, round_trip, texts) == {
        text: [text, text[:10]] for text in texts
    }


def reference_parse_number(text, sql_type):
    if sql_type == "double":
        decimal_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        )
        return float(text) if decimal_match and isfinite(float(text)) else None
    limit = 2**31 if sql_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -limit <= int(text) < limit
        else None
    )


@pytest.mark.parametrize("sql_type", ["int", "bigint", "double"])
def test_fuzzed_numbers_match_python_reference(spark, sql_type):
    seed_texts = [
        "0443",
        "-2147483648",
        "9223372036854775807",
        "1.5e308",
        "0x1p3",
        "-Infinity",
        "NaN",
        "7d",
        "",
    ]
    expected = {
        text: reference_parse_number(text, sql_type)
        for text in generate_mutations(seed_texts, "0189 \n\x7f+-./eEf,５", 8000)
    }
    assert apply(spark, lambda text: parse_number(text, sql_type), expected) == expected


def test_normalizes_outcomes_to_canonical_values(spark):
    expected = {
        "accept": "ALLOW",
        "Reject": "DENY",
        "drop": "DENY",
        "auth_fail": "FAIL",
        "Auth_Success": "SUCCESS",
        "reset": "RESET",
        "refusé": "REFUSÉ",
        " drop": " DROP",
        None: None,
    }
    assert apply(spark, normalize_outcome, expected) == expected


def reference_parse_address(text):
    try:
        address = ipaddress.IPv4Address(text)
    except ValueError:
        return False, False, None
    private_networks = map(
        ipaddress.ip_network, ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]
    )
    return True, any(address in network for network in private_networks), text


def test_fuzzed_ip_addresses_match_python_reference(spark):
    def classify(text):
        round_tripped = when(
            addresses.is_ipv4(text),
            addresses.long_to_ipv4(addresses.ipv4_to_long(text)),
        )
        return struct(
            addresses.is_ipv4(text), addresses.is_internal(text), round_tripped
        )

    texts = generate_mutations(
        ["10.0.255.1", "172.16.0.250", "172.31.9.199", "192.168.1.1"],
        "0123569. \n",
        5000,
    )
    expected = {text: reference_parse_address(text) for text in texts}
    assert apply(spark, classify, expected) == expected


def test_csv_splitting_matches_python_csv_reader(spark):
    rng = random.Random(0)
    texts = ['a,b"c,d\n5" disk,e\n']
    for _ in range(500):
        buffer = io.StringIO()
        values = [
            "".join(rng.choices('a ,"\r\n\\é', k=rng.randrange(5))) for _ in range(9)
        ]
        rows = [rng.sample(values, rng.randrange(4)) for _ in range(3)]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(rows)
        texts.append(buffer.getvalue())
    expected = {
        text: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for text in texts
    }
    expected['x,"' + 'long "" ' * 50000 + '"'] = [["x", 'long " ' * 50000]]
    expected['\ufeff"a",b\n'] = [["a", "b"]]
    actual = apply(
        spark,
        lambda text: transform(csv_text.split_records(text), csv_text.split_values),
        expected,
    )
    assert actual == expected


def test_routes_keys_to_first_matching_source(spark):
    expected = {
        "raw/vpn/a.csv": "vpn",
        "raw/vpn_a.csv": "vpn",
        "raw/vpn/firewall/a.csv": "firewall",
        "raw/old/vpc-flow/_a.csv": "vpc-flow",
        "raw/dns/a.csv": None,
        "raw/VPN/a.csv": None,
        "raw/vpn/a.CSV": None,
        "backup/raw/vpn/a.csv": None,
    }
    assert apply(spark, object_keys.route, expected) == expected


def test_key_validation_detects_unsafe_paths_and_overlong_names(spark):
    unsafe_keys = [
        "raw/../a.csv",
        "/raw/a.csv",
        "raw//a.csv",
        "raw/./a.csv",
        "raw/a\0.csv",
    ]
    safe_keys = [
        "raw/_é %20+/..a.csv",
        "raw/a.csv/b.csv",
        "raw/a\tb.csv",
        "é" * 127,
        "é" * 128,
    ]
    expected = {**dict.fromkeys(unsafe_keys, False), **dict.fromkeys(safe_keys, True)}
    assert apply(spark, object_keys.is_plain_path, expected) == expected
    assert apply(spark, object_keys.can_be_created, expected) == {
        **expected,
        "é" * 128: False,
    }
