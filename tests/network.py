"""Builders for small input tables. All readings, files, requests and log lines are synthetic test data,
and many are intentionally malformed."""

import json
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.operators.features import FEATURES
from plumecast.settings import (
    CHANNEL_LABELS,
    CHANNELS,
    KEPT_CHANNELS,
    SENSOR_ARRAY,
    TARGET,
)
from plumecast.sources.tables import SCHEMAS

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
CHANNEL_BASELINES = dict(
    zip(
        CHANNELS,
        (2, 1100, 200, 9, 940, 240, 830, 110, 1450, 1020, 18, 49, 1),
        strict=True,
    )
)
NULL_CHANNELS = dict.fromkeys(CHANNELS)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(name: str, records: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def hours(
    station: int, start: str, n: int, site: int = 1, **overrides: float | None
) -> list[dict]:
    """Generate consecutive hourly readings with a daily cycle and noise, each received within its hour."""
    rng = np.random.default_rng([station, n])
    start_ts = at(start)
    scale = (
        1
        + 0.3 * np.sin(np.arange(n) * math.pi / 12)[:, None]
        + rng.uniform(-0.2, 0.2, (n, len(CHANNELS)))
    )
    values = np.round(scale * list(CHANNEL_BASELINES.values()), 1).tolist()
    return [
        {
            "station_id": station,
            "site_id": site,
            "ts": start_ts + i * HOUR,
            "received_at": start_ts + i * HOUR + 50 * MINUTE,
        }
        | dict(zip(CHANNELS, values[i], strict=True))
        | overrides
        for i in range(n)
    ]


def assign_reading_ids(readings: Sequence[dict]) -> list[dict]:
    """Return the readings with sequential IDs assigned in ``received_at`` order."""
    return [
        row | {"reading_id": i}
        for i, row in enumerate(sorted(readings, key=lambda row: row["received_at"]), 1)
    ]


def overwrite(rows: list[dict], indices: Sequence[int], **values: object) -> list[dict]:
    for index in indices:
        rows[index].update(values)
    return rows


def _inject_faults(rows: list[dict]) -> list[dict]:
    """Inject each fault type at a low rate, leaving enough complete days to compute features."""
    rng = np.random.default_rng(len(rows))
    faulty_rows = []
    for i, row in enumerate(rows):
        fault = rng.integers(600)
        channel = CHANNELS[rng.integers(len(CHANNELS))]
        if fault < 2 or 400 <= i < 404 or 450 <= i < 453 or 700 <= i < 900:
            continue
        faulty_rows.append(row)
        if fault < 12:
            row[channel] = (None, math.nan, math.inf, -math.inf, 9999.0)[fault % 5]
        elif fault < 16:
            row[TARGET] = (-1.0, -5.0, math.inf, math.nan)[fault % 4]
        elif fault < 17:
            row.update(dict.fromkeys(SENSOR_ARRAY))
        elif fault < 30:
            row["ts"] += 17 * MINUTE
        elif fault < 38:
            row["received_at"] = (
                row["ts"]
                + (5 * HOUR, 30 * HOUR, 48 * HOUR, 48 * HOUR + MINUTE)[fault % 4]
            )
        elif fault < 58:
            overrides = (
                NULL_CHANNELS if fault < 41 else {TARGET: 3.3} if fault < 52 else {}
            )
            faulty_rows.append(
                row
                | overrides
                | {"received_at": row["ts"] + (2, 26, 47, 400)[fault % 4] * HOUR}
            )
    return faulty_rows


def _readings() -> list[dict]:
    rows_with_gaps = hours(1, "2004-03-08", 8300, nmhc_gt=None)
    overwrite(
        rows_with_gaps,
        [0, 1, 50, 100, 101, 102, 200, 201, 202, 203, 8299],
        **NULL_CHANNELS,
    )
    rows_with_gaps[101]["ts"] += 20 * MINUTE
    del rows_with_gaps[300:302]
    non_finite_rows = overwrite(
        hours(2, "2004-03-20", 8010), range(500, 520), c6h6_gt=math.nan
    )
    overwrite(
        overwrite(non_finite_rows, [70], pt08_s3=math.inf), [71, 72], pt08_s3=None
    )
    target_outage_rows = overwrite(
        hours(11, "2005-02-10", 200, site=9), range(150, 200), c6h6_gt=None
    )
    for i in (*range(20, 30), 60, 61, 62, 63, 64):
        target_outage_rows[i]["received_at"] += 40 * HOUR
    rows = assign_reading_ids(
        [
            *rows_with_gaps,
            *non_finite_rows,
            *_inject_faults(hours(3, "2004-09-10", 1300, site=2)),
            *hours(4, "2004-10-05", 1, site=3),
            *hours(5, "2004-09-24", 330, site=4, **dict.fromkeys(CHANNELS, 0.7)),
            *hours(6, "2004-09-30", 60, site=5, **NULL_CHANNELS),
            *hours(7, "2004-03-01", 2, site=6),
            *_inject_faults(hours(8, "2005-01-20", 690, site=7)),
            *hours(9, "2004-09-28", 100, site=8, c6h6_gt=0.0),
            *hours(9, "2005-02-03", 180, site=2),
            *hours(10, "2004-09-30 23:00", 5, site=10),
            *target_outage_rows,
            *(
                row | {"received_at": at("2004-10-02")}
                for row in hours(12, "2005-02-20", 30, site=9)
            ),
        ]
    )
    return rows + [row for row in rows if row["station_id"] in (3, 8)][::45]


def make_logger_csv(
    readings: Sequence[dict], channels: Sequence[str] = CHANNELS, ending: str = "\n"
) -> str:
    def format_cell(value: object) -> str:
        return (
            value
            if isinstance(value, str)
            else "-200" if value is None else str(value).replace(".", ",")
        )

    lines = [
        [
            "Date",
            "Time",
            *(CHANNEL_LABELS.get(channel, channel) for channel in channels),
        ]
    ]
    lines += [
        [
            f"{row['ts']:%d/%m/%Y}",
            f"{row['ts']:%H.%M.%S}",
            *(format_cell(row[c]) for c in channels),
        ]
        for row in readings
    ]
    return "".join(";".join(line) + ending for line in lines)


def make_raw_file_records(
    contents: Sequence[str], station: int = 3, first_id: int = 1
) -> list[dict]:
    arrival_times = (
        at("2005-03-01") + (i * 7 % 5) * HOUR
        for i in range(first_id, first_id + len(contents))
    )
    return [
        {
            "file_id": i,
            "station_id": station,
            "file_name": f"st{station}_{i}.csv",
            "received_at": ts,
            "content": text,
        }
        for i, (ts, text) in enumerate(
            zip(arrival_times, contents, strict=True), first_id
        )
    ]


def _raw_files() -> list[dict]:
    def make_rows(n: int = 30, **overrides: object) -> list[dict]:
        return hours(3, "2004-09-09 12:00", n, **overrides)

    valid_csv = make_logger_csv(make_rows())
    long_series = hours(3, "2004-10-25", 520)
    off_hour_rows = overwrite(make_rows(34), [20], ts=at("2004-09-10 07:30:15"))
    return make_raw_file_records(
        [
            valid_csv,
            valid_csv,
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}"
            + make_logger_csv(make_rows(31), ending=";;\r\n")
            + ";;;;\r\n ; \r\n",
            make_logger_csv([]),
            make_logger_csv(make_rows(32), CHANNELS[::-1]).replace(";", " ; "),
            make_logger_csv(
                make_rows(), [channel for channel in CHANNELS if channel != TARGET]
            ),
            make_logger_csv(
                make_rows(33, Battery="full", Señal=""), [*CHANNELS, "Battery", "Señal"]
            ),
            make_logger_csv(make_rows(35, RH="again"), [*CHANNELS, "RH"]),
            make_logger_csv(make_rows(ah="")),
            make_logger_csv(
                overwrite(
                    overwrite(make_rows(36), [3], temp_c="warm", pt08_s1="1.5"),
                    [4],
                    rh="-200,0",
                    co_gt="",
                )
            ),
            make_logger_csv(
                overwrite(make_rows(37), [5, 6, 7, 8], c6h6_gt="n/d", ah=99.0)
            ),
            make_logger_csv([*off_hour_rows, *off_hour_rows[:3]])[:-20],
            valid_csv.replace("10/09/2004;03", "31/09/2004;03")
            .replace("04.00.00", "24.00.00")
            .replace("05.00.", "5.00."),
            valid_csv.replace("Date", "date"),
            "\n" + valid_csv,
            make_logger_csv(long_series),
            make_logger_csv(
                overwrite(
                    long_series[:100] + long_series[103:], range(60), c6h6_gt=None
                )
            ),
        ]
    )


def feature_rows(
    station: int, site: int, start: str, n: int, step_hours: int = 1, **overrides: float
) -> list[dict]:
    """Generate feature rows whose label is a noisy, slightly nonlinear function of a few features."""
    rng = np.random.default_rng([station, n])
    x = rng.normal(2.0, 0.4, (n, len(FEATURES)))
    x[:, -1] = x[:, -1] > 2.2
    label = (
        0.4 * x[:, 0]
        + 0.4 * x[:, 3]
        + 0.3 * (x[:, 4] > 2)
        - 0.2 * x[:, -1]
        + rng.normal(0, 0.1, n)
    )
    values = np.round(np.column_stack([x, label]), 3).tolist()
    return [
        {
            "station_id": station,
            "site_id": site,
            "ts": at(start) + i * step_hours * HOUR,
        }
        | dict(zip((*FEATURES, "label"), values[i], strict=True))
        | overrides
        for i in range(n)
    ]


def _feature_rows() -> list[dict]:
    def add_drift(rows: list[dict], since: str, **offsets: float) -> list[dict]:
        return [
            row
            | {
                c: row[c] + offset * (row["ts"] >= at(since))
                for c, offset in offsets.items()
            }
            for row in rows
        ]

    station_1_rows = add_drift(
        feature_rows(1, 1, "2004-07-01", 1300, 5), "2004-10-01", temp_lag24=2, label=0.4
    )
    station_3_rows = add_drift(
        feature_rows(3, 2, "2004-07-25", 1150, 5, rh_lag24=50.0),
        "2004-10-01",
        lag25=1,
        label=0.3,
    )
    return [
        *add_drift(station_1_rows, "2005-02-01", ah_lag24=2, label=0.9),
        *feature_rows(2, 1, "2004-03-08", 150),
        *(
            row
            for row in station_3_rows
            if not at("2004-12-01") <= row["ts"] < at("2005-02-01")
        ),
        *add_drift(feature_rows(4, 3, "2004-08-01", 1400, 3), "2004-12-01", label=0.5),
        *feature_rows(5, 4, "2004-11-20", 600),
        *feature_rows(6, 5, "2004-08-15 23:00", 3, 600, label=0.1),
        *(
            row | {"lag24": row["label"]}
            for row in feature_rows(7, 6, "2004-08-10", 700)
        ),
        *feature_rows(8, 7, "2004-03-02", 1),
    ]


def _forecasts(readings: Sequence[dict]) -> list[dict]:
    forecasts = []
    for i, row in enumerate(
        [row for row in readings if row["station_id"] > 2] + list(readings[::40])
    ):
        base_ts = row["ts"] if i % 7 == 0 else row["ts"].replace(minute=0)
        delay = (49 * HOUR, 48 * HOUR, 30 * HOUR)[i % 50] if i % 50 < 3 else 55 * MINUTE
        times = {
            "base_ts": base_ts,
            "target_ts": base_ts + 24 * HOUR,
            "issued_at": min(base_ts, row["received_at"]) + delay,
        }
        forecasts.append(
            row
            | times
            | {
                "forecast_id": i,
                "model_version": "vV"[i % 3 == 0],
                "forecast": i % 13 * 1.25,
            }
        )
    return forecasts + forecasts[::30]


def make_observation(reading: dict) -> dict:
    return {"datetime": reading["ts"].isoformat()} | {
        CHANNEL_LABELS[c]: reading[c] for c in KEPT_CHANNELS
    }


def make_request_body(readings: Sequence[dict]) -> str:
    return json.dumps(
        {"historial": [make_observation(reading) for reading in readings]}
    )


def _requests() -> list[dict]:
    def make_history(n: int = 200) -> list[dict]:
        return hours(1, "2004-03-22 03:00", n)

    bodies = [
        *(make_request_body(make_history(n)) for n in (1, 144, 145, 200)),
        make_request_body(make_history()[::-1] + make_history(201)[-5:]),
        make_request_body(make_history(260)[:20] + make_history(260)[60:]),
        make_request_body(
            overwrite(make_history(), [199], pt08_s1=-200, rh=None, temp_c=-200)
        ),
        make_request_body(overwrite(make_history(), [55, 160], c6h6_gt=-200)),
        make_request_body(overwrite(make_history(), [199], c6h6_gt="7.5", rh=999)),
        *(
            make_request_body(overwrite(make_history(3), [1], rh=value))
            for value in ("damp", "1e3", "", [1], {}, True)
        ),
        make_request_body(make_history(3)).replace("T04", " 04"),
        make_request_body(make_history(3)).replace("03-22T04", "02-30T04"),
        make_request_body(make_history(3))[:-30],
        *(
            None,
            "",
            "[]",
            "{}",
            "null",
            '{"historial": []}',
            '{"historial": [1]}',
            '{"historial": [{}]}',
        ),
    ]
    cases = [
        (endpoint, body)
        for endpoint in ("/predict", "/predict/batch")
        for body in bodies
    ] + [("/x", bodies[3])]
    return [
        {
            "request_id": i,
            "station_id": 1,
            "received_at": at("2004-04-02"),
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(cases)
    ]


def _messages() -> list[dict]:
    rows = hours(1, "2004-03-27 20:00", 24)
    for row, value in zip(
        rows, (-200, "-200.0", None, "4.5", "4,5", [1], 1e-5, 999), strict=False
    ):
        row[TARGET] = value
    payloads = [
        *(json.dumps(make_observation(row)) for row in rows),
        None,
        "",
        "[{}]",
        "{}",
        '{"datetime": "2004-',
    ]
    messages = [
        {
            "message_id": i,
            "station_id": 1,
            "received_at": at("2004-03-29") + i * HOUR,
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return messages + messages[::4]


def _calls() -> list[dict]:
    rng = np.random.default_rng(5)
    start = at("2005-03-26 20:00")
    calls = [
        {
            "call_id": i,
            "instance_id": 1 if i % 4 else 2,
            "booted_at": start - (i % 2) * MINUTE,
            "ts": start
            + (i // 2 - int(rng.integers(300)) * (i % 9 == 0)) * 2.0001 * MINUTE,
            "http_method": "GET",
            "endpoint": ("/predict", "/predict", "/Predict", "/pronóstico")[
                rng.integers(4)
            ],
            "status_code": (200, 200, 200, 422, 499, 500, 503)[rng.integers(7)],
            "latency_ms": round(rng.exponential(20), 1),
        }
        for i in range(2000)
    ]
    return [
        *calls,
        calls[0] | {"call_id": 2000, "instance_id": 3, "ts": start, "endpoint": "/"},
    ]


def _log_lines() -> list[dict]:
    valid_line = "2005-03-27 02:18:34 | INFO     | service.http | POST /predict -> 200 en 23.1 ms"
    edits = [
        ("", ""),
        ("INFO    ", "CRITICAL"),
        ("/predict", "/pronóstico|a"),
        ("03-27", "02-30"),
        ("27 02", "27T02"),
        ("02:18", "24:18"),
        ("INFO", "info"),
        ("POST", "retrying POST"),
        ("service.http", "service http"),
        ("200 en", "2000 en"),
        ("200 en", "٢٠٠ en"),
        ("23.1", "23"),
        (" ms", " ms\n"),
        (" ms", " m"),
        (" -> ", "  -> "),
    ]
    lines = [
        valid_line,
        "",
        "Traceback (most recent call last):",
        *(valid_line.replace(old, new) for old, new in edits),
    ]
    return [
        {"line_id": i, "instance_id": 7, "line_text": line}
        for i, line in enumerate(lines)
    ]


def model_runs() -> list[dict]:
    experiments = [
        [
            ("baseline_persistencia", 4.0, 4.0),
            ("ridge", 2.9, 3.0),
            ("random_forest", 1.0, 2.5),
            ("boost", 2.8, 3.0),
        ],
        [("ridge", 2.0, 2.1)],
        [
            ("baseline", 1.0, None),
            ("baseline", 8.0, 8.0),
            ("baseline", 1.0, 1.0),
            ("ridge", 5.0, 5.0),
            ("x", 5.0, 5.1),
        ],
        [("baseline", 0.0, 0.0), ("ridge", 0.0, 0.0)],
        [
            ("baseline", 3.0, 3.0),
            ("Baseline", 2.0, 2.0),
            ("ridge", None, 1.0),
            ("x", 1.0, math.nan),
            ("y", 9.0, 2.9),
        ],
        [
            ("baseline", 9.0, 9.0),
            ("ridge", math.inf, 1.0),
            ("random_forest", 2.5, 4.0),
            ("x", 3.0, 4.5),
        ],
    ]
    runs = [
        (exp_id, *run)
        for exp_id, exp_runs in enumerate(experiments)
        for run in exp_runs
    ]
    return [
        {
            "run_id": i,
            "experiment_id": exp_id,
            "site_id": exp_id % 2,
            "started_at": at("2005-01-09") - exp_id // 3 * 50 * HOUR,
        }
        | {
            "algorithm": name,
            "mae_train": train_mae,
            "mae_validation": val_mae,
            "data_version": "abc" if exp_id else None,
        }
        for i, (exp_id, name, train_mae, val_mae) in enumerate(runs)
    ]


def model_versions() -> list[dict]:
    weights = {f"w_{feature}": 0.001 for feature in FEATURES}
    return [
        {
            "version_no": version_no,
            "algorithm": "ridge",
            "registered_at": at("2005-04-01"),
            "intercept": 0.1,
        }
        | weights
        | {"w_lag24": weight, "w_lag168": 0.4, "w_is_weekend": -0.2}
        for version_no, weight in ((2, 0.4), (10, 0.4), (9, 0.6))
    ]


def write_network(folder: Path) -> None:
    readings = _readings()
    write_tables(
        folder,
        readings=readings,
        raw_files=_raw_files(),
        feature_rows=_feature_rows(),
        forecast_log=_forecasts(readings),
        score_requests=_requests(),
        sensor_messages=_messages(),
        request_log=_calls(),
        service_log=_log_lines(),
        model_runs=model_runs(),
        model_versions=model_versions(),
    )
    n = 300
    lineitem_columns = {
        "l_orderkey": range(n),
        "l_quantity": [
            (None, math.nan, math.inf)[i % 40] if i % 40 < 3 else i % 50 + i // 9.0
            for i in range(n)
        ],
        "l_extendedprice": [i * 37 % 101 * 1.5 for i in range(n)],
        "l_discount": [0.05 if i == 1 or i > 200 else None for i in range(n)],
        "l_tax": [float(i % 3 == 0) if i < 250 else None for i in range(n)],
        "l_shipdate": [
            at("1995-01-01") + timedelta(days=7.34 * i) if i % 25 else None
            for i in range(n)
        ],
    }
    pq.write_table(pa.table(lineitem_columns), folder / "lineitem.parquet")
