"""Generate a small dataset covering the edge cases that the input tables may contain.

All data is synthetic, and the malformed CSV lines and receipts are intentional. The data is skewed
so that one customer has a third of the rows, and timestamps cluster around New York's DST gap.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from ledgerwood.functions.event_time import (
    datetime_to_epoch_millis,
    format_epoch_millis,
)
from ledgerwood.lifecycle import MODEL_NAME, Status, Step
from ledgerwood.schema import (
    DECLARED_LABELS,
    FEATURES,
    LOG_SCHEMA,
    NUMBER_COLUMNS,
    RAW_COLUMNS,
)
from ledgerwood.sources.registry import NODE_SCHEMA, VERSION_SCHEMA
from ledgerwood.sources.run_log import EVENT_SCHEMA
from ledgerwood.sources.saved_model import METRIC_SCHEMA
from tests.builders import (
    DELIVERY_SCHEMA,
    HEADER,
    LINE_SCHEMA,
    PREDICTION_SCHEMA,
    RECEIPT_SCHEMA,
    REQUEST_SCHEMA,
    STAGED_SCHEMA,
    node,
    record,
    version,
    write_parquet,
)

SCHEMAS = {
    "customer_csv_lines": LINE_SCHEMA,
    "customer_rows": DELIVERY_SCHEMA,
    "feature_log": LOG_SCHEMA,
    "staged_features": STAGED_SCHEMA,
    "id_csv_lines": LINE_SCHEMA,
    "inference_requests": REQUEST_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "run_events": EVENT_SCHEMA,
    "training_receipts": RECEIPT_SCHEMA,
    "run_metrics": METRIC_SCHEMA,
    "model_versions": VERSION_SCHEMA.partition(", artifact_uri")[0],
    "forest_nodes": NODE_SCHEMA,
}

# The last two strings sort differently by code point than by UTF-16 code unit.
_TEXTS = [
    "",
    " ",
    "\t",
    "N/A",
    "null",
    "#1",
    "a,b",
    'say "hi"',
    "back\\slash",
    "it's",
    "a.b`c",
]
_TEXTS += ["${env:HOME}", "café", "café", "﻿mark", "x" * 300, "～", "\U0001f600"]
_IDS = [f"c{n}" for n in range(30)] + ["C1", "c1 ", *_TEXTS]
_LABELS = ["North East", "North_East", "male", "07", "Süd", "SÜd", *_TEXTS]
_NUMBERS = [None, 0, -1, 7, 50, 51, 2**31 - 1, -(2**31)]
_NUMBER_FIELDS = ["+42", "007", " 37", "41.5", "1e3", "-", "2147483648", "٤٢", "12"]
_FILES = ["a.csv", "A.csv", "_x y+z%20.csv", "in/ü=1.csv", "", "長" * 90 + ".csv"]
_DST_GAP_HOUR = datetime(2025, 3, 9, 2)
_EVENT_TIMES = [
    "2025-03-09T02:30:00Z",
    "2025-03-09T01:00:00.999Z",
    "2025-03-09T02:59:59.999999Z",
    "2024-02-29T23:00:00Z",
    "1969-12-31T23:59:59.999500Z",
]
_BAD_EVENT_TIMES = [
    None,
    "",
    "2025-02-29T00:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09 02:30:00",
]
_BAD_EVENT_TIMES += [
    "2025-03-09T02:30:00.5Z",
    "2025-03-09T02:30:00z",
    "2025-03-09T02:30:00Z\n",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write each table as three Parquet files, with rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        for part in range(3):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet", schema, rows[part::3]
            )


def write_empty_tables(data_dir: Path) -> None:
    """Write populated model registry tables and empty versions of all other tables."""
    generator = _EdgeCaseGenerator(0)
    for name, schema in SCHEMAS.items():
        rows = (
            getattr(generator, name)()
            if name in ("model_versions", "forest_nodes")
            else []
        )
        write_parquet(data_dir / f"{name}.parquet", schema, rows)


class _EdgeCaseGenerator(Random):
    def customer_rows(self) -> list[dict]:
        dates = [date(2025, 3, 9), date(2025, 7, 7), date(2025, 7, 8)]
        rows = [
            {"delivery_date": self.choice(dates), **self._raw()} for _ in range(240)
        ]
        return _add_row_ids(
            "row_id", [*self._with_copies(rows), {"delivery_date": date(2025, 7, 9)}]
        )

    def customer_csv_lines(self) -> list[dict]:
        def make_line() -> str:
            values = self._raw() | {
                self.choice(NUMBER_COLUMNS): self.choice(_NUMBER_FIELDS)
            }
            fields = [self._field(values[column]) for column in RAW_COLUMNS] + [
                "more",
                "",
            ]
            return ",".join(fields[: self.choice([12] * 8 + [1, 5, 13, 14])])

        reversed_header = ",".join(reversed(RAW_COLUMNS))
        quoted_header = ",".join(f'"{column}"' for column in RAW_COLUMNS)
        return self._lines(
            [
                HEADER.title(),
                quoted_header,
                reversed_header,
                f"{HEADER},",
                "",
                make_line(),
            ],
            make_line,
        )

    def id_csv_lines(self) -> list[dict]:
        def make_line() -> str:
            return self._field(self._customer(None, "stranger")) + self.choice(
                ["", "", ",more"]
            )

        return self._lines(
            ["Customer_ID", "customer_id", "c1", "", "c2", "c3"], make_line
        )

    def feature_log(self) -> list[dict]:
        timestamps = [datetime(2025, month, 1) for month in range(1, 8)] + [
            datetime(2025, 4, 20)
        ]
        write_times = [
            datetime_to_epoch_millis(ts)
            for ts in timestamps + [self._time() for _ in range(12)]
        ]
        rows = []
        for record_id in self.sample(range(10_000), 450):
            write_time = self.choice(write_times)
            created_time = format_epoch_millis(
                write_time if self.random() < 0.8 else self.choice(write_times)
            )
            row = record(record_id, self._customer(), write_time, created_time)
            row |= {"is_deleted": True} if self.random() < 0.15 else self._state()
            row |= {"folder_hour": "23"} if self.random() < 0.1 else {}
            rows.append(
                row | ({"region_west": None} if write_time == write_times[2] else {})
            )
        return self._with_copies(rows)

    def staged_features(self) -> list[dict]:
        rows = [
            {
                "received_at": self.choice([self._time(), datetime(2025, 7, 1)]),
                "customer_id": self._customer(None, "newcomer"),
                "created_time": self.choice(_EVENT_TIMES * 5 + _BAD_EVENT_TIMES),
                "region_south": self.choice([None] * 9 + [0]),
                **self._state(),
            }
            for _ in range(150)
        ]
        return self._with_copies(_add_row_ids("record_id", rows))

    def inference_requests(self) -> list[dict]:
        rows = [
            {
                "list_name": self.choice(["a", "A", "", "a"]),
                "customer_id": self._customer(*[None] * 20, "stranger"),
                "requested_at": self._time()
                + timedelta(days=self.choice([0, 0, 0, -99, 99])),
            }
            for _ in range(150)
        ]
        return _add_row_ids("request_id", rows)

    def prediction_log(self) -> list[dict]:
        rows = [
            {
                "run_id": f"run-{self.randrange(self.choice([6, 40]))}",
                "model_id": self.choice([1, 5, 6, 6, 99]),
                "scored_at": self.choice([self._time(), datetime(2025, 6, 1)]),
                "customer_id": self._customer("stranger"),
                "prediction": self.choice(
                    [1.0] * 12 + [0.0, 0.0, -0.0, 0.5, None, float("nan")]
                ),
                "target": self.choice(["1"] * 12 + ["0", "N/A", "", "1.0", None]),
            }
            for _ in range(250)
        ]
        return self._with_copies(rows)

    def run_events(self) -> list[dict]:
        def make_asset_ref() -> dict:
            return {
                "run_id": f"run-{self.randrange(8)}",
                "asset": self.choice(list(Step)).value,
            }

        model_uris = [
            f"models:/{MODEL_NAME}{suffix}"
            for suffix in ("/5", "/005", "/4", "@champion", "/")
        ]
        metadata_values = {
            "model_uri": [
                *model_uris,
                "runs:/training-1/model",
                f"models:/x/{'9' * 30}",
                None,
            ],
            "raw_data": ["s3://bucket/a", "s3://bucket/b", "", None],
            "output_path": ["s3://bucket/out", None],
            "run_id": ["../up", None],
            "created_time": ["2025-05-01T00:00:00.000Z"],
        }
        events = [
            {
                **make_asset_ref(),
                "status": self.choice([*Status, *[Status.SUCCEEDED] * 3, "succeeded"]),
                "event_time": self._time(),
                "reason": self.choice([None, "", "out of memory"]),
                "metadata": [None]
                + [
                    {"entry_key": key, "entry_value": self.choice(metadata_values[key])}
                    for key in [*metadata_values] * 2
                ],
                "upstream": self.choice(
                    [
                        None,
                        [],
                        [None, {"asset": "x"}, make_asset_ref()],
                        [make_asset_ref()],
                    ]
                ),
            }
            for _ in range(200)
        ]
        cycle = [
            {"run_id": f"ring-{n}", "asset": Step.TRAINING.value} for n in range(12)
        ]
        cycle_events = [
            {
                **step,
                "status": "SUCCEEDED",
                "event_time": self._time(),
                "upstream": [cycle[n - 1]],
            }
            for n, step in enumerate(cycle)
        ]
        cycle_events[0]["metadata"] = [
            {"entry_key": "raw_data", "entry_value": "s3://bucket/ring"}
        ]
        return _add_row_ids("event_id", self._with_copies(events + cycle_events))

    def training_receipts(self) -> list[dict]:
        def make_body() -> str:
            uris = [
                "s3://bucket//a/b",
                "s3://bucket/",
                "s3://bucket",
                "/plain",
                "a\nb",
                None,
            ]
            fields = {
                "run_id": self.choice([*(f"training-{n}" for n in range(40)), None]),
                "run_name": self.choice(_TEXTS),
                "artifact_uri": self.choice(uris),
                "RUN_ID": "other",
                "nested": {"run_id": "inner"},
            }
            text = json.dumps(fields, indent=self.choice([None, 4]))
            malformed = [
                text[:-5],
                f"{text} x",
                f"{text},{text}",
                f"[{text}]",
                "",
                "null",
                "{'a': 1}",
            ]
            return self.choice([text] * 20 + ["{}", f" {text}\n", *malformed])

        rows = [{"written_at": self._time(), "body": make_body()} for _ in range(150)]
        return _add_row_ids("receipt_id", rows)

    def run_metrics(self) -> list[dict]:
        names = ["accuracy"] * 3 + [
            "Accuracy",
            "macro avg_f1-score",
            "weighted avg_f1-score",
        ]
        rows = [
            {
                "training_run_id": f"training-{self.randrange(45)}",
                "metric": self.choice(names),
                "metric_value": self.choice(
                    [0.75, float("nan"), 0.1, *[0.7500001, 0.9] * 6]
                ),
                "logged_at": self._time(),
            }
            for _ in range(300)
        ]
        return _add_row_ids("metric_id", rows)

    def model_versions(self) -> list[dict]:
        valid_signature = [
            {"feature": feature, "data_type": "int"} for feature in FEATURES
        ]
        drifted_signature = [
            None,
            {"feature": None},
            {"feature": "age"},
            {"feature": "Age"},
        ]
        return [
            version(1, signature=drifted_signature),
            version(5, signature=valid_signature),
            version(6, "champion", "audited", signature=valid_signature[::-1]),
            version(7, "challenger", signature=valid_signature),
            version(
                9,
                "champion",
                model_name="Other",
                training_run_id="training-1",
                signature=[],
            ),
        ]

    def forest_nodes(self) -> list[dict]:
        def build_subtree(tree_id: int, node_id: int) -> list[dict]:
            probability = self.randrange(9) / 8
            if node_id > 14 or self.random() < 0.2:
                return [node(tree_id, node_id, probability)]
            left, right = 2 * node_id + 2, 2 * node_id + 1
            split = (
                left,
                right,
                self.choice(FEATURES[:7]),
                self.choice([0.0, 0.5, 7.0, 50.0]),
            )
            return [
                node(tree_id, node_id, probability, split),
                *build_subtree(tree_id, left),
                *build_subtree(tree_id, right),
            ]

        return [
            {"model_id": model["model_id"], **fields}
            for model in self.model_versions()
            for tree_id in range(4)
            for fields in build_subtree(tree_id, 0)
        ]

    def _customer(self, *extra_ids: str | None) -> str | None:
        return "shared" if self.random() < 1 / 3 else self.choice([*_IDS, *extra_ids])

    def _time(self) -> datetime:
        offset = timedelta(
            minutes=15 * self.randrange(-4, 8), microseconds=self.choice([0, 1999])
        )
        return _DST_GAP_HOUR + offset

    def _raw(self) -> dict:
        labels = {
            column: self.choice(self.choice([declared_labels, [None, *_LABELS]]))
            for column, declared_labels in DECLARED_LABELS.items()
        }
        numbers = {column: self.choice(_NUMBERS) for column in NUMBER_COLUMNS}
        target = self.choice(["0", "1"] * 4 + [" 1", "yes", None])
        return {
            "customer_id": self._customer(None),
            "target": target,
            **labels,
            **numbers,
        }

    def _state(self) -> dict:
        """Return one of a few feature states, so that customers often get no-op updates."""
        choose = Random(self.choice([0, 0, 0, 0, 1, 2, 3, 4, 5])).choice
        values = {
            name: choose(_NUMBERS if name in NUMBER_COLUMNS else [0, 1])
            for name in FEATURES
        }
        return values | {
            choose(FEATURES): None,
            "target": choose(["0", "1", "1", "N/A", None]),
        }

    def _field(self, value: object) -> str:
        text = "" if value is None else str(value)
        if self.random() < 0.1 or any(char in text for char in ',"\\'):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    def _lines(self, headers: list[str], make_line) -> list[dict]:
        rows = []
        for name, header in zip(_FILES, headers, strict=True):
            lines = [
                header,
                "",
                *(make_line() for _ in range(25)),
                "   ",
                "\t",
                headers[1],
                '""',
            ]
            file_info = {"file_name": name, "landed_at": self._time()}
            rows += [
                {**file_info, "line_no": n, "line_text": text}
                for n, text in enumerate(lines, 1)
            ]
        headerless_row = {
            "file_name": "b",
            "landed_at": self._time(),
            "line_no": 2,
            "line_text": make_line(),
        }
        return _add_row_ids("line_id", self._with_copies([*rows, headerless_row]))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)


def _add_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]
