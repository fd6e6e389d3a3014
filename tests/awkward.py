"""Generators for small input tables with a high rate of every edge case the schemas allow.

All data, including the malformed JSON and CSV, is synthetic.
"""

import json
import random
from datetime import date, timedelta

from tests.tables import (
    INF,
    NAN,
    forecast,
    hour,
    model,
    outlook,
    reading,
    request,
    sample,
)

# (start hour, history length) for each property. One history predates the Unix epoch.
HISTORY_SPANS = {
    1: (-400, 520),
    2: (-90, 200),
    3: (0, 30),
    4: (-476_000, 420),
    5: (-3000, 3100),
}
RUN_STATES = ["SUCCEEDED"] * 4 + ["RUNNING", "PENDING", "FAILED", "running"]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    runs = _training_runs(rng)
    return {
        "meter_readings": _readings(rng),
        "csv_uploads": _uploads(rng),
        "temp_outlooks": _outlooks(rng),
        "forecast_requests": _requests(rng),
        "prediction_log": _predictions(rng),
        "monitor_cursors": [
            {"property_id": property_id, "cursor_time": hour(offset)}
            for property_id, offset in [
                (1, 50),
                (1, -20.5),
                (3, 90),
                (5, -2990),
                (77, 0),
            ]
        ],
        "forecast_models": _models(rng),
        "training_runs": runs,
        "lab_samples": _lab_samples(rng),
        "scoring_requests": _scoring_requests(rng, runs),
        "metric_samples": _metric_samples(rng),
        "holiday_calendar": [
            {
                "holiday_date": date(2024, 3, day),
                "country": country,
                "holiday_name": name,
            }
            for day, country, name in zip(
                (31, 31, 30, 20), ("FI", "FI", "fi", "FI"), "bAcd"
            )
        ],
    }


def _maybe_edge_case(rng, default, *edge_cases, chance=0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _origins(property_id):
    start, length = HISTORY_SPANS[property_id]
    return [
        offset
        for offset in range(start + max(length - 400, 0), start + length + 30)
        if offset % 24 == 0
    ]


def _readings(rng):
    rows = [reading(offset, None, 6) for offset in range(60)] + [reading(0.5, 1.0, 7)]
    rows += [reading(offset, 0.1, 8, None) for offset in range(-300, 100)]
    for property_id, (start, length) in HISTORY_SPANS.items():
        offset = start
        while offset < start + length:
            for _ in range(_maybe_edge_case(rng, 1, 2, 3)):
                typical_value = round(1 + (offset % 24) / 10 + rng.random() / 4, 2)
                edge_cases = (0.0, -0.0, -1.0, 1e-7, None, NAN, INF, -INF)
                value = _maybe_edge_case(rng, typical_value, *edge_cases, chance=0.03)
                temp = _maybe_edge_case(rng, round(rng.gauss(0, 5), 1), None, NAN, INF)
                event_time = offset + _maybe_edge_case(rng, 0, 0.5, 1e-9, chance=0.02)
                delay = _maybe_edge_case(
                    rng, -offset % 24 + 1, 30, 200, -2, chance=0.04
                )
                row = reading(event_time, value, property_id, temp, offset + delay)
                rows += [row, row | {"temp_outside": 9.0}][
                    : _maybe_edge_case(rng, 1, 2)
                ]
            offset += _maybe_edge_case(
                rng, 1, 2, 11, 12, 31, 32, 75, chance=0.012 if length < 1000 else 0.001
            )
    rows += [rows[70] | {"property_id": None}, rows[80] | {"reading_time": None}]
    rows.sort(
        key=lambda row: row["appended_at"]
        + timedelta(_maybe_edge_case(rng, 0, 2.5, chance=0.02))
    )
    return rows


def _predictions(rng):
    forecasts = [forecast(offset, 0.1, 8) for offset in (0, 24, 48)]
    forecasts += [forecast(0, 1.0, 6), forecast(0, NAN, 9)]
    for property_id in HISTORY_SPANS:
        origins = (
            _origins(property_id)[-3:-2] if property_id == 5 else _origins(property_id)
        )
        for offset in origins + rng.sample(origins, len(origins) // 4):
            level = rng.choice([1.1, 1.1, 3.0])

            def predict(ds, level=level):
                typical_value = level + (ds % 24) / 10 + rng.random() / 9
                return _maybe_edge_case(rng, typical_value, None, NAN, chance=0.02)

            steps = _maybe_edge_case(
                rng, range(1, 25), range(1, 9), range(-30, 40), [1, 1.5, 2], chance=0.2
            )
            rows = forecast(
                offset,
                predict,
                property_id,
                range(1, 25) if property_id == 5 else steps,
            )
            origin = hour(offset + _maybe_edge_case(rng, 0, -0.5, 6))
            forecasts.append([row | {"origin": origin} for row in rows])
    return [row for rows in forecasts for row in rows]


def _outlooks(rng):
    rows = []
    for property_id in HISTORY_SPANS:
        for offset in _origins(property_id):
            for lead_time in rng.sample(
                [0, 0.25, 0.5, 3, -0.25], rng.choice([1, 1, 2])
            ):
                hours = _maybe_edge_case(rng, range(-2, 30), range(1, 20), [0.5, 1, 2])
                for row in outlook(offset - lead_time, property_id, hours=hours):
                    temp = _maybe_edge_case(
                        rng, rng.gauss(0, 5), None, NAN, chance=0.005
                    )
                    rows += [row | {"temp_outside": temp}] * _maybe_edge_case(rng, 1, 2)
    return rows


def _requests(rng):
    rows = []
    for property_id in HISTORY_SPANS:
        for offset in _origins(property_id) * 2:
            requested_id = _maybe_edge_case(rng, property_id, None, 99)
            rows.append(
                request(
                    len(rows),
                    offset + _maybe_edge_case(rng, 0, 0.75, 2, 9, chance=0.3),
                    requested_id,
                )
            )
    dates = [
        "2024-03-31",
        "2024-03-31T03:30",
        "2024-03-31 03:00:00.123",
        "2024-03-31T03:00:00.1",
    ]
    dates += [
        "2023-02-29",
        "2024-03-30T24:00",
        "2024-03-30T15:00:60",
        "2024-03-30T15",
        "2024-3-30",
    ]
    dates += [
        "2024-03-30T15:00:00Z",
        "2024-03-30\n",
        " 2024-03-30",
        "0000-01-01",
        "٢٠٢٤-03-30",
    ]
    bodies = [
        json.dumps({"from_date": text})
        for text in [*dates, None, 20240330, ["2024-03-30"]]
    ]
    valid = bodies[0]
    bodies += [
        valid + " x",
        valid + valid,
        valid + "]",
        f"{valid},{valid}",
        f"[{valid}]",
        f"\n {valid}\t",
    ]
    bodies += [valid.replace('"', "'"), valid.upper(), valid[:-1]]
    bodies += ["", "null", "7", "{}", f'{{"a":{valid}}}']
    bodies += [
        '{"from_date": 1, "from_date": "2024-03-30"}',
        valid[:-1] + ', "from_date": null}',
    ]
    payloads = [None, *bodies, *map(json.dumps, bodies), json.dumps(json.dumps(valid))]
    rows += [
        request(len(rows) + i, 0) | {"payload": text} for i, text in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 20)


def _models(rng):
    def sample_weights(n, scale):
        return [rng.gauss(0, scale) for _ in range(n)]

    model_specs = [
        (1, 2, -300),
        (1, 1, -120),
        (1, 4, -47.5),
        (1, 3, -47.5),
        (1, 5, -47.25),
    ]
    model_specs += [(2, 1, 0), (4, 1, -500_000), (6, 1, 0), (8, 1, 500), (42, 1, 0)]
    return [
        model(
            run_id,
            *spec,
            trained_until=hour(spec[2] - 30.25),
            base_level=rng.gauss(0.5, 1),
            trend_slope=rng.gauss(0, 1e-3),
            holiday_weight=-0.3,
            temp_weight=0.05,
            yearly_weights=sample_weights(12, 0.1),
            weekly_weights=sample_weights(6, 0.1),
            daily_weights=sample_weights(12, 0.1),
            lag_weights=[sample_weights(24, 0.05) for _ in range(24)],
        )
        for run_id, spec in enumerate(model_specs)
    ]


def _uploads(rng):
    columns = [
        "Time",
        "Property_id",
        "Consumption",
        "Temp_outside",
        "Year",
        "Month",
        "Day",
        "Hour",
    ]
    timestamps = ["2024-03-31T03:00:00", " 2024-03-29 15:00:00 "]
    timestamps += ["2024-02-30 00:00:00", "2024-03-29", ""]
    int_values = ["1.0", " 2 ", '"3"', "1.00", "-1", "", "9" * 18, "9" * 19, "1\t", "١"]
    float_values = ["", "NA", "NaN", "nan", "-0", "+.5", "5.", "1e-3", "1e999"]
    float_values += ['"0,5"', '" 2 "', "1d", "."]

    def generate_field(column):
        if column == "Time":
            return _maybe_edge_case(rng, str(hour(rng.randrange(5))), *timestamps)
        if column in ("Consumption", "Temp_outside"):
            return _maybe_edge_case(rng, "0.1", *float_values, chance=0.4)
        if column == "Note":
            return rng.choice(["", '"a, ""b"", c"', '""', "ä", "x\ry"])
        return _maybe_edge_case(rng, "8", *int_values, chance=0.08)

    headers = [
        columns,
        columns[::-1],
        ["Note", *columns, "Note"],
        columns[1:],
        [*columns, "Day"],
    ]
    files = [
        ("readings", ",", text)
        for text in ("", "\n", "\ufeff", "\na,b", ",".join(columns))
    ]
    for header in headers * 2:
        lines = [
            ",".join(map(generate_field, header))
            for _ in range(1100 if len(files) == 5 else 30)
        ]
        lines = [
            _maybe_edge_case(rng, x, "", " ", x + ",", x[25:].replace('"', ""))
            for x in lines
        ]
        header_line = ",".join(
            _maybe_edge_case(rng, column, f'"{column}"') for column in header
        )
        text = rng.choice(["\n", "\r\n"]).join([header_line, *lines])
        files.append(
            (
                "readings",
                ",",
                rng.choice(["", "\ufeff"]) + text + rng.choice(["", "\n"]),
            )
        )
    files += [
        (
            "lab",
            ";",
            '"a;b";a;a;;t\r\n1;1.5;TRUE;;2024-03-31T03:00:00\r\n-2;NaN;false;"";\r\n1;2\r\n',
        ),
        (
            "lab",
            ";",
            f"big;padded;late\n{'9' * 19}; 1;2024-01-01 24:00:00\n\n1e999;2;\n",
        ),
        ("inventory", ",", 'only\n""\n\n+7\n'),
        ("Readings", ",", "a,b"),
    ]
    return [
        {
            "upload_id": 100 - i,
            "folder": folder,
            "object_name": f"file-{i % 7}.csv",
            "field_sep": separator,
            "uploaded_at": hour(i),
            "csv_text": text,
        }
        for i, (folder, separator, text) in enumerate(files)
    ]


def _training_runs(rng):
    def make_metric():
        return {
            "metric_name": rng.choice(
                ["rmse", "rmse", "r2", "mae", "RMSE", "Loss", None]
            ),
            "epoch_no": rng.choice([None, 1, 2, 2]),
            "metric_value": rng.choice([0.1, 0.3, 0.3, 0.8, 0.9, 1.5, None, NAN, -INF]),
        }

    def make_artifact(n_classes):
        weights = [
            [rng.choice([-1.0, 0.5]) for _ in range(2)] for _ in range(n_classes)
        ]
        return {
            "means": [1.0, -2.0],
            "scales": [0.5, 4.0],
            "weights": weights,
            "intercepts": [0.25] * n_classes,
        }

    return [
        {
            "run_id": run_id,
            "experiment_name": rng.choice(["demo", "Demo", ""]),
            "property_id": rng.choice([None, None, 1, 1, 3]),
            "run_state": rng.choice(RUN_STATES),
            "created_at": hour(rng.randrange(3)),
            "finished_at": rng.choice([None, hour(4), hour(5)]),
            "model_uri": _maybe_edge_case(
                rng, f'store://models.invalid/"ä"/{run_id}', None
            ),
            "params": rng.choice(
                [None, {}, {"alpha": " 0.50"}, {"alpha": None, "l1_ratio": "1"}]
            ),
            "metrics": _maybe_edge_case(
                rng,
                [_maybe_edge_case(rng, make_metric(), None) for _ in range(12)],
                None,
                [],
            ),
            "artifact": rng.choice([None, make_artifact(1), make_artifact(3)]),
        }
        for run_id in range(150)
    ]


def _scoring_requests(rng, runs):
    vectors = [
        "[1, 2.5]",
        "[-3e2, 0]",
        "[1, -2]",
        "[null, 1]",
        "[1e999, 1]",
        "[]",
        "[1, 2, 3]",
    ]
    invalid_instances = ["[]", "[1]", '"[[1, 2]]"', '[["NaN", 2]]']
    invalid_instances += [
        f"[[1, 2], {vector}]" for vector in ('["1", 2]', "null", "[true]", "[[1]]")
    ]
    valid = '{"instances": [[1, 2]]}'
    malformed = [
        None,
        "",
        "{}",
        valid + " x",
        f"[{valid}]",
        valid.upper(),
        json.dumps(valid),
        valid[:-4],
    ]
    malformed += [f'{{"instances": {instances}}}' for instances in invalid_instances]

    def make_payload():
        well_formed = (
            f'{{"x": {{}}, "instances": [{",".join(rng.sample(vectors, 3))}]}}'
        )
        return _maybe_edge_case(rng, well_formed, *malformed, chance=0.5)

    rows = [
        {
            "request_id": request_id,
            "run_id": _maybe_edge_case(rng, rng.choice(runs)["run_id"], None, -1),
            "received_at": hour(0),
            "payload": make_payload(),
        }
        for request_id in range(300)
    ]
    return rows + rng.sample(rows, 20)


def _lab_samples(rng):
    rows = []
    for sample_id in range(900):
        model_name = rng.choice(["a", "a", "A", "no_baseline", "patchy"])
        role = (
            "current"
            if model_name == "no_baseline"
            else rng.choice(["reference", "current"])
        )
        shift = 0.8 if (model_name, role) == ("a", "current") else 0
        features = [round(rng.gauss(shift * (i < 7), 1), i % 3) for i in range(11)]
        quality = round(6 + features[0] - features[1] / 2 + rng.gauss(0, 0.5))
        features[7:10] = [
            1e4 + features[7] / 100,
            0.1,
            None if model_name == "patchy" else features[2] * 2,
        ]
        rows.append(
            {
                "sample_id": sample_id * 4,
                "model_name": model_name,
                "dataset_role": _maybe_edge_case(rng, role, "Current", chance=0.03),
                "sampled_at": _maybe_edge_case(rng, hour(rng.uniform(-200, 200)), None),
                **{
                    f"f{i}": _maybe_edge_case(rng, value, None, NAN, INF, chance=0.01)
                    for i, value in enumerate(features, 1)
                },
                "quality": _maybe_edge_case(rng, quality, None, chance=0.02),
            }
        )
    return rows + [
        rows[0] | {"sample_id": 1, "model_name": "other", "dataset_role": "spare"}
    ]


def _metric_samples(rng):
    container_labels = [
        {"id": "/", "kubernetes_io_hostname": node} for node in ("a", "")
    ]
    container_labels += [
        {"image": "i", "name": f"k8s_{i}\n", "pod_name": f"p{i // 2}"} for i in range(3)
    ]
    container_labels += [
        {"image": "i", "name": "k8s_"},
        {"image": "i", "name": "x_k8s_"},
        {},
    ]
    monitor_labels = [
        {"instance": "a"},
        {"instance": "a", "app": "x"},
        {"instance": "b"},
    ]
    monitor_labels += [{"instance": ""}, {}]
    model_labels = [
        {"model_name": "m"},
        {"model_name": "m", "feature": "F", "kind": "target"},
    ]
    model_labels += [{"dataset": "current", "kind": "prediction"}]
    model_labels += [{"dataset": "reference", "feature": "f"}]
    metric_families = {
        "container_{}_bytes": (
            ["memory_working_set", "memory_usage", "fs_usage", "fs_limit"],
            container_labels,
        ),
        "container_{}_total": (
            ["cpu_usage_seconds", "network_receive_bytes", "network_transmit_bytes"],
            container_labels,
        ),
        "machine_{}": (["memory_bytes", "cpu_cores"], container_labels[:2]),
        "{}": (["model_mae", "model_mape", "retrain_total"], monitor_labels),
        "data_drift:{}": (
            [
                "dataset_drift",
                "n_drifted_features",
                "share_drifted_features",
                "p_value",
            ],
            model_labels,
        ),
        "num_target_drift:{}": (["count", "drift"], model_labels),
        "reference_{}": (["dataset_hash"], model_labels[:1]),
    }
    rows = []
    for pattern, (names, label_sets) in metric_families.items():
        for name, labels in (
            (pattern.format(n), labels) for n in names for labels in label_sets
        ):
            # Start at 23:40 and cross midnight, which is a boundary for all tick blocks.
            second = 31_200 + rng.choice([0, 0.5, 7])
            value = 0.0
            while second < 37_000:
                value = _maybe_edge_case(
                    rng, value, 0.0, 0.0, 0.25, 1.0, 32.0, chance=0.2
                )
                value += rng.randrange(9) if name.endswith("_total") else 0
                shuffled_labels = dict(rng.sample(sorted(labels.items()), len(labels)))
                for observed in _maybe_edge_case(
                    rng, [value], [value, value], [value, value + 2], [NAN], [INF]
                ):
                    row = sample(second, name, observed, **shuffled_labels)
                    delay = timedelta(seconds=_maybe_edge_case(rng, 0, 400, 4000))
                    rows.append(row | {"received_at": row["ts"] + delay})
                second += _maybe_edge_case(
                    rng, 15, 1, 60, 299, 300, 315, 900, chance=0.15
                )
    return sorted(rows, key=lambda row: row["received_at"])
