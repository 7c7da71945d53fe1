"""Small test tables with hot keys and edge-case rows. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import pairwise
from math import inf, isfinite, nan
from random import Random

_random = Random(7)
_BUSY_AIRPORTS = ["HUB", "AAA", "BBB", "CCC", "DDD", "ÉÉÉ"]
_CHAIN_AIRPORTS = ["HUB", *(f"C{number:02}" for number in range(12, 0, -1))]
# This local time does not exist in New York because of the daylight saving time transition.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def _make_null_variants(row: dict) -> list[dict]:
    return [row | {name: None} for name in row] + [dict.fromkeys(row)]


def _make_airports() -> list[dict]:
    codes = dict.fromkeys(
        [*_BUSY_AIRPORTS, *_CHAIN_AIRPORTS, "FAR", "OFF", "END", "LONE", ""]
    )
    locations = [("Ashby", "NV"), ("Ashby", "OR"), (" Béla ", "NV"), (None, None)]
    return [
        dict(
            zip(
                ("id", "city", "state", "country"),
                (code, *_random.choice(locations), "US"),
            )
        )
        for code in codes
    ]


def _make_flight(number: int, carriers: str = "PQR") -> dict:
    """Generate a flight whose delay probability is much higher in the evening and somewhat higher for carrier P."""
    hour = _random.randrange(5, 23)
    carrier = _random.choice(carriers)
    is_delayed = _random.random() < 0.04 + 0.5 * (hour >= 17) + 0.25 * (carrier == "P")
    delay = float(
        _random.randrange(40, 200) if is_delayed else _random.randrange(-20, 25)
    )
    return {
        "_id": f"F{number}",
        "dofw": _random.randrange(1, 8),
        "carrier": carrier,
        "origin": "HUB" if number % 3 == 0 else _random.choice(_BUSY_AIRPORTS),
        "dest": _random.choice(_BUSY_AIRPORTS),
        "crsdephour": hour,
        "crsdeptime": hour * 100.0 + _random.randrange(0, 60, 5),
        "depdelay": delay,
        "crsarrtime": float(_random.randrange(2400)),
        "arrdelay": delay + _random.randrange(-9, 9),
        "crselapsedtime": 120.0,
        "dist": _random.choice([300.0, 1000.0, 1000.5, 2400.0]),
    }


def _make_flights(start_id: int, count: int, carriers: str) -> list[dict]:
    template = _make_flight(start_id - 1)
    routes = [
        *pairwise(_CHAIN_AIRPORTS),
        ("FAR", "OFF"),
        ("AAA", "END"),
        ("hub", "AAA"),
        ("HUB", "ZZZ "),
        ("", "HUB"),
    ]
    return [
        *(
            _make_flight(number, carriers)
            for number in range(start_id, start_id + count)
        ),
        *[template] * 8,
        *_make_null_variants(template),
        *(
            template | {"depdelay": delay}
            for delay in (nan, inf, -inf, 14.0, 15.0, 39.0, 40.0, 41.0)
        ),
        *(template | {"dist": dist} for dist in (nan, inf, -5.0, 0.0)),
        *(
            template | {"origin": src, "dest": dst}
            for src, dst in [*routes, ("A_B", "C"), ("A", "B_C")]
        ),
        template | {"origin": "C01", "dest": "END", "dist": None, "depdelay": None},
        template | {"carrier": "", "crsdephour": 99, "dofw": 10},
    ]


def _make_scores() -> list[dict]:
    def make_prediction(number: int) -> dict:
        delay = float(_random.choice([-5, 10, 39, 40, 90]))
        score = min(1.0, _random.random() * 0.8 + 0.25 * (delay >= 40))
        return {
            "_id": "F0" if number % 3 == 0 else f"F{number}",
            "model": "fine",
            "depdelay": delay,
            "score": score,
        }

    predictions = [make_prediction(number) for number in range(-1, 600)]
    return [
        *predictions,
        *predictions[:20],
        *(
            row | {"model": "coarse", "score": round(row["score"], 1)}
            for row in predictions
        ),
        *(
            row | {"model": "narrow", "score": 0.5 + row["score"] * 1e-9}
            for row in predictions[:300]
        ),
        *(row | {"model": "", "depdelay": 0.0} for row in predictions[:30]),
        *(row | {"model": "alarmist", "score": 0.9} for row in predictions[:30]),
        *(
            predictions[0] | override
            for override in (
                {"_id": None},
                {"_id": "?"},
                {"score": nan},
                {"depdelay": None},
            )
        ),
        predictions[0] | {"model": "silent", "score": None},
    ]


def _make_pickup(number: int) -> dict:
    lat, lon = _random.choice([(40.5, -74.0), (40.75, -74.0), (40.75, -73.75)])
    is_hotspot = number % 3 == 0
    return {
        "dt": datetime(2025, 1, 20) + timedelta(minutes=_random.randrange(90_000)),
        "lat": 40.7501 if is_hotspot else round(_random.gauss(lat, 0.05), 4),
        "lon": -73.9901 if is_hotspot else round(_random.gauss(lon, 0.05), 4),
        "base": _random.choice(["B1", "B1", "B1", "B2", "B3", "b1", "Bä "]),
    }


def _make_pickups(count: int) -> list[dict]:
    template = _make_pickup(1)
    return [
        *map(_make_pickup, range(count)),
        *_make_null_variants(template),
        *(template | {"lat": lat} for lat in (nan, inf)),
        *[template | {"base": "tiny"}, template | {"base": "tiny", "lat": 40.6}] * 2,
        template | {"lat": 0.0, "lon": 0.0},
        template | {"lat": 40.625, "lon": -74.0, "base": ""},
        template | {"dt": DST_GAP_TIME},
    ]


def _make_fire(number: int) -> dict:
    day = datetime(2021, 6, 1) + timedelta(days=_random.randrange(0, 900, 45))
    return {
        "area": 1.5,
        "perimeter": 5.0,
        "firenum": _random.choice([None, 1.0, 2.0, 3.0]),
        "fire_id": float(number),
        "lat": 45.5 if number % 3 == 0 else round(_random.uniform(41.5, 50.5), 3),
        "lon": -115.5 if number % 3 == 0 else round(_random.uniform(-124.5, -109.5), 3),
        "fire_date": day,
        "julian": day.timetuple().tm_yday,
        "gmt": 1830,
        "temp_k": 330.25,
        "spix": 1.0,
        "tpix": 1.5,
        "src": "north",
        "sat_src": "T",
        "conf": _random.randrange(101),
        "frp": _random.randrange(4000) / 4,
    }


def _make_fires(count: int) -> list[dict]:
    template = _make_fire(0)
    overrides = [
        {"lat": 42.0},
        {"lon": -110.0},
        {"lon": 115.5},
        {"lat": nan},
        {"frp": nan, "firenum": inf},
    ]
    return [
        *map(_make_fire, range(count)),
        *_make_null_variants(template),
        *(template | override for override in overrides),
    ]


def _make_centers(coordinates: dict[int, tuple[float, float]]) -> list[dict]:
    return [
        {"cid": cid, "clat": lat, "clon": lon}
        for cid, (lat, lon) in reversed(coordinates.items())
    ]


def _to_csv_line(row: dict) -> str:
    return ",".join("" if value is None else str(value) for value in row.values())


def _to_json_line(flight: dict) -> str:
    null_overrides = {
        name: None
        for name, value in flight.items()
        if isinstance(value, float) and not isfinite(value)
    }
    return json.dumps(flight | null_overrides).replace('"dofw"', '"dofW"')


def _lines(files: dict[str, list[str]]) -> list[dict]:
    rows = [
        {"file_name": name, "line_no": number, "line": line}
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]
    return _random.sample(rows, len(rows))


def _make_flight_lines() -> list[dict]:
    lines = [
        _to_json_line(flight) for flight in _make_flights(10_000, 1500, carriers="PQRN")
    ]
    updated_line = json.dumps(json.loads(lines[0]) | {"crsdeptime": 2359.0})
    malformed = [
        "",
        "  ",
        "{}",
        "[1]",
        "junk",
        lines[1][:40],
        lines[1] + " x",
        '{"dofW": 2.5}',
        '{"dist": "far"}',
    ]
    edge_cases = [
        '{"dofw": 3, "gate": {"a": 1}, "crew": [1], "ok": true, "none": null}',
        '{"dist": "x", "dist": 7}',
    ]
    return _lines(
        {
            "a.json": lines[:1000] + malformed,
            "b 2+ü.json": [*edge_cases, *lines[1000:], updated_line],
            "c.json": ["junk"],
        }
    )


def _make_pickup_lines() -> list[dict]:
    lines = [_to_csv_line(row) for row in _make_pickups(600)]
    edge_cases = [
        "dt,lat,lon,base",
        "",
        " ",
        "2025-02-30 10:00:00,1,2,B",
        ",1,2",
        ",1,2,B,",
        ',"40.5",-74,"B,1"',
        ',1,2,B"',
    ]
    return _lines({"1.csv": lines[:400] + edge_cases, "2.csv": lines[400:]})


def _make_fire_lines() -> list[dict]:
    header = ",".join(_make_fire(0))
    lines = [_to_csv_line(row) for row in _make_fires(1200)]
    first_file = [
        header,
        *lines[:800],
        header,
        "",
        lines[1][:30],
        lines[1].replace("1830", "18.5"),
    ]
    return _lines(
        {
            "1.csv": first_file,
            "2.csv": [header.upper()],
            "3.csv": lines[800:1100],
            "4.csv": ["", *lines[1100:]],
        }
    )


def _make_messages() -> list[dict]:
    def make_message(number: int, payload: bytes | None) -> dict:
        return {
            "shard": number % 2,
            "msg_offset": 100 + number // 2,
            "msg_ts": get_arrival_time(number),
            "payload": payload,
        }

    def get_arrival_time(number: int) -> datetime:
        return datetime(2025, 8, 7, 21) + timedelta(minutes=number // 3 * 2)

    def make_payload(number: int) -> bytes:
        lag = timedelta(seconds=_random.choice([0, 30, 600, 601, -600, -3600, 200_000]))
        rdt = "0" if number % 3 == 0 else str(_random.randrange(400))
        return f"{_to_csv_line(_make_pickup(number) | {'dt': get_arrival_time(number) - lag})},{rdt}".encode()

    payloads = [make_payload(number) for number in range(500)]
    timestamp = str(DST_GAP_TIME).encode()
    malformed = [
        None,
        b"",
        b"\xff,1,2,B,9",
        b"a,b",
        b"now,1,2,B,9",
        *(timestamp + suffix for suffix in (b",nan,2,B,9", b",1,2,B,")),
    ]
    edge_cases = [timestamp + b",40.625,-74,,7,more", timestamp + b",4e1,-74,B, 7"]
    missing_indices = {5, 40, 42, 44, 251, 253, 300}
    indexed_payloads = enumerate([*payloads, *malformed, *edge_cases, *payloads[:30]])
    rows = [
        make_message(number, payload)
        for number, payload in indexed_payloads
        if number not in missing_indices
    ]
    return _random.sample(rows, len(rows))


TABLES = {
    "airports": _make_airports(),
    "flights": _make_flights(0, 2000, carriers="PQR"),
    "delay_scores": _make_scores(),
    "pickups": _make_pickups(1500),
    "fire_detections": _make_fires(1500),
    "pickup_centers": _make_centers(
        {
            0: (40.5, -74.0),
            4: (40.75, -74.0),
            7: (40.75, -73.75),
            9: (40.75, -74.0),
            30: (80.0, -170.0),
        }
    ),
    "fire_centers": _make_centers(
        {cid: (43.0 + cid % 40 // 6, -123.0 + cid % 40 % 6 * 2.5) for cid in range(41)}
    ),
    "flight_lines": _make_flight_lines(),
    "pickup_lines": _make_pickup_lines(),
    "fire_lines": _make_fire_lines(),
    "pickup_messages": _make_messages(),
}
