import math

import pytest

from plumecast.models.forecaster import LinearForecaster
from plumecast.models.registry import ProductionModel
from plumecast.plans import scoring
from plumecast.streaming.forecasting import stream_scoring
from tests.network import (
    at,
    hours,
    model_versions,
    assign_reading_ids,
    overwrite,
    make_request_body,
    write_tables,
)
from tests.support import rows_of, read_output

DATETIME_FIELD = '"datetime": "2005-01-03T07:00:00"'


def body(fields: str) -> str:
    return '{"historial": [{' + fields + "}]}"


# Synthetic request bodies, each paired with its expected rejection reason or, if valid, its parsed humidity.
BODIES = [
    (body(f'{DATETIME_FIELD}, "RH": 4.5e1'), 45.0),
    (body(f'{DATETIME_FIELD}, "RH": 0.00001'), 0.00001),
    (body(f'{DATETIME_FIELD}, "RH": "-007.50"'), -7.5),
    (
        body(f'{DATETIME_FIELD}, "RH": 123456789012345678901234567890'),
        1.2345678901234568e29,
    ),
    (body(f'{DATETIME_FIELD}, "RH": "damp", "RH": 3'), 3.0),
    (
        body(
            f'{DATETIME_FIELD}, "rh": "damp", "NMHC(GT)": [], "note": "[\\"1e5\\"]", "RH": 4'
        ),
        4.0,
    ),
    (' {"historial": 5, "historial": [{' + DATETIME_FIELD + ', "RH": 5}]}\n', 5.0),
    (body(f'{DATETIME_FIELD}, "RH": 3, "RH": "damp"'), "bad_number"),
    (body(f'{DATETIME_FIELD}, "RH": -1e999'), -math.inf),
    (body(rf'{DATETIME_FIELD}, "note": "\\", "RH": "4"'), 4.0),
    *(
        (body(f'{DATETIME_FIELD}, "RH": "{text}"'), "bad_number")
        for text in (r"4\u00651", "Infinity", "~4")
    ),
    (
        r'{"historial": "\u005b{\"~datetime\": \"~2005-01-03T07:00:00\"}]"}',
        "no_history",
    ),
    *(
        (body(f'{DATETIME_FIELD}, "RH": {value}'), "bad_number")
        for value in ('"4e1"', '"NaN"', '"4."', '" 4"', '"4\\n"', "true")
    ),
    *(
        (body(f'{DATETIME_FIELD}, "RH": {value}'), "bad_json")
        for value in ("NaN", "Infinity", "01", "+1", ".5", "'4'", "4,")
    ),
    *(
        (body(DATETIME_FIELD) + suffix, "bad_json")
        for suffix in ("x", "}", "]", ",", "{}", ", null", ", {}]", ",null]")
    ),
    ("[" + body(DATETIME_FIELD) + "]", "bad_json"),
    ('"text"', "bad_json"),
    ('{"historial": "[{\\"datetime\\": \\"2005-01-03T07:00:00\\"}]"}', "no_history"),
    *(
        ('{"historial": [{' + DATETIME_FIELD + "}, " + item + "]}", "no_history")
        for item in ("null", "3", '""', "[]", '"{}"')
    ),
    ('{"historial": {' + DATETIME_FIELD + "}}", "no_history"),
    *(
        (body(f'"datetime": {time}, "RH": "damp"'), "bad_time")
        for time in ("null", "20050103", '"2005-01-03"')
    ),
    *(
        (body(DATETIME_FIELD.replace(":00:00", suffix)), "bad_time")
        for suffix in (":00", ":00:60", ":00:00Z", ":00:00.5")
    ),
]


def test_rejected_requests_are_written_with_reason(spark, tmp_path):
    bodies = [
        make_request_body(hours(1, "2005-01-01", 146)),
        make_request_body(hours(1, "2005-01-01", 10)),
        "{",
    ]
    cases = [
        (endpoint, text)
        for endpoint in ("/predict", "/predict/batch")
        for text in bodies
    ]
    requests = [
        {"request_id": i, "endpoint": endpoint, "body": text}
        for i, (endpoint, text) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, score_requests=requests, model_versions=model_versions()
    )

    scoring.validate_score_requests(spark, data_dir, tmp_path)
    assert read_output(spark, tmp_path, "observations").count() == 2 * 156
    assert (
        rows_of(read_output(spark, tmp_path, "quarantine"), "reason", "body")
        == [("bad_json", "{")] * 2
    )

    latest_df = scoring.score_latest_requests(spark, data_dir, tmp_path).filter(
        "status = 'ok'"
    )
    assert rows_of(read_output(spark, tmp_path, "refused"), "request_id", "reason") == [
        (1, "too_short"),
        (2, "bad_json"),
    ]
    batch_df = scoring.score_batch_requests(spark, data_dir, tmp_path)
    assert rows_of(read_output(spark, tmp_path, "refused"), "reason") == [
        ("bad_json",),
        ("no_complete_hour",),
    ]
    assert rows_of(batch_df, "base_ts", "forecast")[-1:] == rows_of(
        latest_df, "base_ts", "forecast"
    )


def test_backfill_overwrites_only_current_model_version(spark, tmp_path):
    older, newer, _ = model_versions()
    for versions, n_hours in (
        ([older], 146),
        ([older, newer], 150),
        ([older, newer], 147),
    ):
        data_dir = write_tables(
            tmp_path,
            readings=assign_reading_ids(hours(1, "2005-01-01", n_hours)),
            model_versions=versions,
        )
        scoring.score_station_hours(spark, data_dir, tmp_path)
    assert [
        read_output(spark, tmp_path, f"version_{version_no}/forecasts").count()
        for version_no in (2, 10)
    ] == [2, 3]
    assert rows_of(
        read_output(spark, tmp_path, "version_10/dropped_rows"), "n_dropped"
    ) == [(144,)]


def test_model_with_unknown_features_is_rejected():
    with pytest.raises(ValueError, match="wind"):
        ProductionModel(1, "ridge", LinearForecaster(0.0, {"wind": 1.0}))


def test_audit_checks_only_data_used_for_scoring(spark, tmp_path):
    def make_payload(index, **overrides):
        return make_request_body(
            overwrite(hours(1, "2005-01-01", 150), [index], **overrides)
        )

    cases = [
        ("/predict", make_payload(149, nox_gt=-200)),
        ("/predict", make_payload(4, rh=140)),
        ("/predict", make_payload(5, rh=140, temp_c=-200)),
        ("/predict/batch", make_payload(4, rh=140)),
        ("/predict", make_payload(100, ts=at("2005-01-05 05:00"))),
    ]
    requests = [
        {"request_id": i, "endpoint": endpoint, "body": text}
        for i, (endpoint, text) in enumerate(cases)
    ]
    audit_df = scoring.audit_request_histories(
        spark, write_tables(tmp_path, score_requests=requests)
    )
    assert rows_of(audit_df, *audit_df.columns) == [
        (0, 145, 0, 0, 0, True),
        (1, 145, 0, 0, 0, True),
        (2, 145, 0, 0, 2, False),
        (3, 150, 0, 0, 1, False),
        (4, 145, 1, 1, 0, False),
    ]
