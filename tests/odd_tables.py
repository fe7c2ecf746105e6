"""Generate small raw tables of edge cases: ties, boundary values, hot keys, unusual strings and malformed files.

All names, keys and deliberately corrupted strings are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from chartlake.entities import DATA_COLUMNS
from chartlake.functions.cells import NULL_MARKERS
from tests.support import write_tables

KEYS = ["hot"] * 8 + [
    "Unknown",
    "p1",
    "P1",
    "p1 ",
    "é",
    "😀",
    "￮",
    *(f"k{i}" for i in range(9)),
]
TEXTS = [
    "Nan",
    "Null",
    " NA",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    " padded ",
    "back\\slash",
    "Ünï",
    "#x",
]
VALUES = [
    "-999",
    "-999.0",
    "-999.00",
    " -999",
    "0",
    "-0",
    "7",
    "+.5",
    "5.",
    "2.410e+01",
    " 12 ",
    "9.995",
    "14.995",
    "19.99",
    "20",
    "24.995",
    "25",
    "31.5",
    "18",
    "22",
    "23",
    "400",
    "24,1",
    "<5",
    "1d",
    "Infinity",
    "1e999",
    "0x1A",
    "1_0",
    "٣",
    "7\n",
    "MISSING_DATA",
]
INVALID_TIMESTAMPS = [
    "2023-03-07",
    "03/07/2023 10:00",
    "2023-02-30T00:00:00Z",
    "1970-01-01T00:00:00Z",
    "2023-03-07T24:00:00Z",
    "1899-12-31T23:59:59Z",
    "2023-03-07T10:00:00",
    "2023-03-07T10:00:60Z",
    "2023-03-07T10:00:00Z\n",
    "1900-01-01T00:00:00Z",
]
BIRTHDATES = [
    "1960-01-01",
    "1960-01-02",
    "1985-01-01",
    "2007-01-01",
    "2007-01-02",
    "2025-01-01",
    "2025-01-02",
    "2024-01-01",
    "2099-12-31",
    "1900-01-01",
    "2023-02-29",
    "02/03/1959",
    "1980-5-5",
]
# Covers times around the load cutoffs, exactly two weeks apart, and in the DST gap of some time zones.
LANDING_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 3, 26, 2, 30, 0, 1),
    datetime(2023, 12, 18),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 14, 12),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 11, 1),
    datetime(2024, 12, 20),
]
EVENT_TIMES = [
    datetime(2023, 3, 12) + timedelta(days=30 * step, seconds=offset)
    for step in range(14)
    for offset in (-1, 0, 0, 1, 9000)
]

MALFORMED_FILES = [
    "",
    "\n \n",
    "a,,b\n1,2,3",
    "a,A\n1,2",
    "a,b\n1,2,3",
    'a,b\n"1,2',
    'a,b\n"1"x,2',
    'a,b\n1,2\n"3" ,4',
    '"a\n1',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "text",
    "5",
    "null",
    '"a"',
    '[{"id": "a"}]',
    '{"id": "a"} x',
    '{"id": "a"}]',
    '{"id":"a"},{}',
    "{'id': 1}",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(random.Random(seed))
    files = generator.files()
    return write_tables(
        folder,
        patients=generator.uploads("patients", 90),
        observations=generator.uploads("observations", 900),
        encounters=generator.uploads("encounters", 300),
        bronze_files=files,
        arrival_events=generator.notices([file["file_key"] for file in files]),
        json_payloads=generator.payloads(),
        recovery_runs=generator.runs(),
    )


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def time(self) -> str:
        return (
            self.pick(INVALID_TIMESTAMPS)
            if self.chance.random() < 0.1
            else self.pick(EVENT_TIMES).strftime("%Y-%m-%dT%H:%M:%SZ")
        )

    def cell(self, entity: str, column: str) -> str | None:
        if self.chance.random() < 0.05:
            return self.pick([None, *NULL_MARKERS])
        if column.endswith("_at"):
            return self.time()
        encounter_ids = ["visit"] * 10 + [f"e{i}" for i in range(40)]
        choices = {
            "patient": KEYS if entity == "patients" else [*KEYS, "unlisted"],
            "id": (
                encounter_ids
                if entity == "encounters"
                else [f"o{i}" for i in range(300)]
            ),
            "encounter": [*encounter_ids, "nowhere"],
            "birthdate": BIRTHDATES,
            "gender": ["F", "f", " M"],
            "record_no": [f"n{i}" for i in range(400)],
            "member_no": ["SELF-PAY"] * 150 + [f"n{i}" for i in range(400)],
            "code": (
                ["inpatient", "inpatient", "emergency", "INPATIENT", "urgent"]
                if entity == "encounters"
                else ["bmi", "bmi", "resp_rate", "pain_score", "heart_rate", "BMI"]
            ),
            "value": VALUES,
            "units": ["u", "u", "v"],
            "facility": ["North", "North", "north", "Unknown", 'St "Ann", East'],
            "cost": VALUES,
            "consent": ["true", "FALSE", "True"],
            "household_size": ["1", "+2", " 3 ", "007"],
            "big.`number`": ["1", "9223372036854775807", "9223372036854775808"],
        }
        return self.pick(choices.get(column, TEXTS))

    def uploads(self, entity: str, count: int) -> list[dict]:
        rows = []
        while len(rows) < count:
            is_duplicate = rows and self.chance.random() < 0.25
            row = (
                dict(self.pick(rows))
                if is_duplicate
                else {name: self.cell(entity, name) for name in DATA_COLUMNS[entity]}
            )
            rows.append(
                {
                    **row,
                    "landed_at": self.pick(LANDING_TIMES),
                    "source_file": f"bronze/{self.chance.randrange(6)}_{entity}.csv",
                }
            )
        return rows

    def files(self) -> list[dict]:
        key_templates = [
            "bronze/{}_patients.csv",
            "{}_observations.csv",
            "patients/{}_encounters.csv",
            "x/{}_observations_patients.csv",
        ]
        files = []
        for i in range(70):
            key = [*key_templates, "patients/{}_devices.csv", "bronze/{}_Patients.csv"][
                i % 6
            ].format(i)
            entity = next(
                (name for name in DATA_COLUMNS if name in key.rpartition("/")[2]),
                "observations",
            )
            content = (
                MALFORMED_FILES[i] if i < len(MALFORMED_FILES) else self.content(entity)
            )
            files.append(
                {
                    "file_key": key,
                    "landed_at": self.pick(LANDING_TIMES),
                    "content": content,
                }
            )
        return files

    def content(self, entity: str) -> str:
        extra_columns = [
            "value",
            "cost",
            "consent",
            "household_size",
            "big.`number`",
            "source_file",
            "names",
            'a "b", c',
            "_header",
            " ",
        ]
        columns = [name for name in DATA_COLUMNS[entity] if self.chance.random() < 0.95]
        columns += [
            name
            for name in extra_columns
            if name not in columns and self.chance.random() < 0.15
        ]
        if self.chance.random() < 0.3:
            self.chance.shuffle(columns)
        records = [
            [self.cell(entity, name) for name in columns]
            for _ in range(self.pick([0, 1, 5, 12]))
        ]
        records = [
            record[:-2] if self.chance.random() < 0.1 else record for record in records
        ]
        lines = []
        for fields in [
            [self.pick([str.lower, str.lower, str.upper])(name) for name in columns],
            *records,
        ]:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            lines += [
                buffer.getvalue().removesuffix("\r\n"),
                *self.pick([[], [], [], [""], ["  "]]),
            ]
        return (
            self.pick(["", "\ufeff", "\n"])
            + self.pick(["\n", "\r\n", "\r"]).join(lines)
            + self.pick(["", "\n"])
        )

    def notices(self, file_keys: list[str]) -> list[dict]:
        events = []
        for event_id in range(70):
            objects = [
                {"bucket": "lake", "object_key": self.pick([*file_keys, None, "tmp/x"])}
                for _ in range(self.pick([0, 1, 1, 3]))
            ]
            records = self.pick(
                [objects, objects, objects, objects + objects, [*objects, None], None]
            )
            event = {
                "event_id": event_id,
                "event_time": self.pick(LANDING_TIMES),
                "records": records,
            }
            events += [event] * self.pick([1, 1, 2])
        return events

    def payloads(self) -> list[dict]:
        payloads = list(MALFORMED_PAYLOADS)
        received_times = [LANDING_TIMES[0]] * len(payloads)
        for _ in range(200):
            observed_at = self.pick(EVENT_TIMES)
            fields = {
                name: self.cell("observations", name)
                for name in ("id", "patient", "code", "units")
            }
            fields["observed_at"] = self.pick(
                [observed_at.strftime("%Y-%m-%dT%H:%M:%SZ")] * 5 + [self.time()]
            )
            fields["value"] = self.pick(
                [
                    7,
                    21.5,
                    -999,
                    -999.0,
                    1e-3,
                    True,
                    None,
                    {"a": 1},
                    [1],
                    self.pick(VALUES),
                ]
            )
            fields |= self.pick(
                [
                    {},
                    {},
                    {"ID": "other", "more": {"id": "nested"}},
                    {"code": 5},
                    {"units": 'é"\\\n'},
                ]
            )
            fields.pop(self.pick([*fields, *range(20)]), None)
            payloads.append(
                self.pick(["", " \n"]) + json.dumps(fields, indent=self.pick([None, 1]))
            )
            delays = [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                -timedelta(1),
            ]
            received_times.append(observed_at + self.pick(delays))
        return [
            {"payload_id": payload_id, "received_at": received_at, "payload": payload}
            for payload_id, (received_at, payload) in enumerate(
                zip(received_times, payloads)
            )
        ]

    def runs(self) -> list[dict]:
        start_times = [
            self.pick(LANDING_TIMES[:-1]) + timedelta(hours=self.pick([0, 0, -1, 5]))
            for _ in range(25)
        ]
        return [
            {
                "run_id": run_id,
                "started_at": start,
                "finished_at": self.pick(
                    [
                        None,
                        *(
                            start + timedelta(hours=hours)
                            for hours in (-1, 0, 0.5, 2, 900)
                        ),
                    ]
                ),
                "status": self.pick(["succeeded"] * 4 + ["Succeeded", "failed", None]),
                "entities": self.pick(
                    [
                        None,
                        [],
                        list(DATA_COLUMNS),
                        ["patients", "patients", None],
                        ["other", "ENCOUNTERS"],
                    ]
                ),
            }
            for run_id, start in enumerate(start_times)
        ]
