"""Small synthetic versions of the standard tables, with edge cases and malformed rows."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from beamsift.schema import EVENT_COLUMNS, MEASUREMENTS
from tests.support import csv_line, timestamp_at_hour, make_separable_events

_FAULT_OVERRIDES = [
    {"label": None},
    {"label": nan},
    {"label": -999.0},
    {"label": 2.0},
    {"label": -0.0},
    {"label": inf},
    {"f0": None},
    {"f0": -1.0},
    {"f0": -1.0, "f3": -2.0},
    {"f3": -999.0},
    {"f3": nan},
    {"f3": inf},
    {"f7": -inf},
    {"f8": 0.5, "f12": nan},
    {"f9": -999.5},
    {"f25": 1e30},
    {"f25": -999.0, "f26": None},
    {"f25": nan},
    dict.fromkeys(EVENT_COLUMNS),
    {"run_id": None, "recorded_at": None},
    {"event_id": -(2**63)},
    {"event_id": 2**63 - 1},
    {"recorded_at": datetime(1969, 12, 31, 23, 30)},
]

_EDGE_CASE_FIELDS = [
    "",
    " ",
    "NaN",
    "nan",
    "-NaN",
    " 7\t",
    "+.5",
    "5.",
    "1e-3",
    "1E+2",
    "-999",
    "-9.99e2",
]
_MALFORMED_FIELDS = [
    "n/a",
    "1 2",
    "1e",
    ".",
    "-",
    "1.2.3",
    "--1",
    "é",
    "١٢",
    " 1",
    "1\n",
    "#1",
    "\x001",
]

EDGE_CASE_NAMES = [
    "Boost_Base",
    ' a,"b" ',
    "two\nlines",
    "back\\slash",
    "",
    "\U0001d6fd",
    "～",
    "#x",
]


def _make_events(count: int, seed: int, first_id: int) -> list[dict]:
    """Generate events with constant ``f1`` and null ``f6``, injecting faults into some rows."""
    rows = make_separable_events(count, seed, first_id)
    for index, row in enumerate(rows):
        row |= {
            "run_id": index % 4,
            "recorded_at": timestamp_at_hour(index * 0.7),
            "f1": 0.1,
            "f6": None,
        }
    for row, overrides in zip(rows[::2], _FAULT_OVERRIDES):
        row |= overrides
    return rows


def _make_feed() -> list[dict]:
    rows = _make_events(60, seed=2, first_id=100)
    for index, row in enumerate(rows):
        row["sent_at"] = timestamp_at_hour(index * 0.7) + timedelta(
            hours=[0, 1, 1.001, -2, 30][index % 5]
        )
    return rows + rows[:7] + [rows[-1]] * 30


def _make_lines() -> list[dict]:
    valid_lines = [csv_line(row) for row in make_separable_events(8, seed=3)]
    fields = valid_lines[0].split(",")
    texts = [
        None,
        "",
        " \t\r",
        " ",
        ",",
        "," * 28,
        *valid_lines,
        valid_lines[0],
        valid_lines[1] * 80,
    ]
    texts += [
        ",".join(EVENT_COLUMNS),
        " label ,1",
        valid_lines[2].replace(",", ";"),
        valid_lines[3] + ",",
    ]
    texts += [valid_lines[4] + ",-999", ",".join(fields[:11]), valid_lines[5] + "\r"]
    for position in (0, 5, len(MEASUREMENTS)):
        texts += [
            ",".join([*fields[:position], value, *fields[position + 1 :]])
            for value in _EDGE_CASE_FIELDS + _MALFORMED_FIELDS
        ]
    file_names = ["a.csv", "A.csv", "a (1).csv", "", "in/=%é*?.csv", "x" * 300]
    return [
        {
            "line_id": index * 3,
            "file_name": file_names[index % len(file_names)],
            "line_no": index // len(file_names) + 1,
            "landed_at": timestamp_at_hour(0),
            "line_text": text,
        }
        for index, text in enumerate(texts)
    ]


def _make_predictions(events: list[dict]) -> list[dict]:
    rng = np.random.default_rng(4)
    rows = []

    def add_prediction(model: str, event: dict, score: float, **overrides) -> None:
        outputs = {
            "probability": [1 - score, score],
            "raw_prediction": [0.0, rng.normal(score)],
        }
        scored_at = timestamp_at_hour(event["event_id"] % 3 * 23.99)
        rows.append(
            event | {"model_name": model, "scored_at": scored_at} | outputs | overrides
        )

    unmatched_events = [
        {"event_id": 900 + index, "label": float(index % 2)} for index in range(6)
    ]
    for index, event in enumerate(events + unmatched_events):
        score = float(
            np.clip(rng.normal(0.6 if event["label"] == 1 else 0.4, 0.3), 0, 1)
        )
        add_prediction("boost_base", event, score)
        add_prediction("twin", event, score)
        add_prediction("forest_base", event, round(rng.uniform(score, 1), 1))
        add_prediction("constant", event, 0.1)
        if index % 5:
            add_prediction("linear_base", event, score**8, label=float(index % 3 > 0))
        if event["label"] == 1:
            add_prediction("signal_only", event, rng.random())
        add_prediction(
            EDGE_CASE_NAMES[index % len(EDGE_CASE_NAMES)],
            event,
            [0.0, -0.0, 0.5, 1.0, 0.25][index % 5],
        )

    malformed_outputs = [
        None,
        [],
        [0.5],
        [0.5, None],
        [0.5, nan],
        [0.0, 1.5],
        [0.0, -inf],
        [None, 0.3, 0.1],
    ]
    for event, outputs in zip(events[50:], malformed_outputs * 3):
        add_prediction("bad_scores", event, 0.5, probability=outputs)
        add_prediction("bad_raw_scores", event, rng.random(), raw_prediction=outputs)
        add_prediction("no_scores", event, 0.5, probability=None)
    add_prediction("one_row", events[1], 0.7)
    return rows + rows[::40] + [rows[7]] * 300


def _make_updates(feed: list[dict]) -> list[dict]:
    labels = [0.0, 1.0, None, nan, 1.0, 2.0, -999.0]
    epsilon = timedelta(microseconds=1)
    max_delay = timedelta(hours=48)
    delays = [
        timedelta(0),
        -epsilon,
        max_delay,
        max_delay + epsilon,
        max_delay - epsilon,
        timedelta(seconds=1.9),
    ]
    targets = [
        (row["event_id"], row["recorded_at"] or timestamp_at_hour(0))
        for row in feed * 2
    ]
    targets += [
        (event_id, timestamp_at_hour(5)) for event_id in [1, 2, 3, 5, 7777] * 13
    ]
    rows = [
        {
            "update_id": index,
            "event_id": event_id,
            "issued_at": event_time + delays[index % len(delays)],
            "label": labels[index % len(labels)],
        }
        for index, (event_id, event_time) in enumerate(targets)
    ]
    return rows + rows[::9]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for each standard table, keyed by table name."""
    events = _make_events(130, seed=1, first_id=1)
    feed = _make_feed()
    tags = ["", None, ' x, "y" ', "naïve\r\nteam", "ends in \\", " ", '""', "null"]
    return {
        "collisions": events,
        "collision_feed": feed,
        "collision_lines": _make_lines(),
        "predictions": _make_predictions(events),
        "label_updates": _make_updates(feed),
        "production_runs": [
            {"run_id": 0, "campaign": " A"},
            {"run_id": 1},
            {"run_id": 9},
        ],
        "model_catalog": [
            {"model_name": name, "team_tag": tag}
            for name, tag in zip(["boost_base", "unused", *EDGE_CASE_NAMES], tags * 2)
        ],
    }
