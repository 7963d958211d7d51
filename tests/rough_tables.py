"""Generate a dirty copy of the source tables: nulls, ties, key skew, duplicates and edge-case text.

All corrupted values and documents here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns by table. If the first is a unique key, no duplicate rows are added either.
REQUIRED_COLUMNS = {
    "billing_summary": ["bill_id", "posted_at"],
    "invoice_master": ["invoiceno"],
    "meters_to_bill": ["accountno"],
    "meter_reading": ["reading_id"],
    "account_usage": ["reading_id"],
    "code_lists": ["code", "list_name"],
    "account_master": ["accountno"],
    "service_meters": ["row_no"],
    "service_export": ["row_no", "export_date"],
    "member_annual_meeting": ["memberno"],
    "weather_lines": ["fetch_id", "fetched_at", "line_no", "page_date", "station"],
    "landed_files": ["file_id", "feed", "file_name", "modified_at", "origin"],
    "meter_inspections": ["inspection_id"],
}
TABLES_ALLOWING_DUPLICATES = {
    "invoice_master",
    "meters_to_bill",
    "account_usage",
    "member_annual_meeting",
    "weather_lines",
}
SKEW_COLUMN_BY_TABLE = {
    "meters_to_bill": "frommeterreadingid",
    "meter_reading": "meterno",
    "account_master": "location_id",
    "service_meters": "meter_book",
    "service_export": "phone",
    "member_annual_meeting": "dts",
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        'a"b',
        "a,b",
        "x\\",
        '\\"',
        "1\n2",
        "1\r\n2",
        "1\r2",
        "\tt\t",
        "\xa0n\xa0",
        "é😀",
    ),
    *(
        "#c",
        "NULL",
        "\\N",
        '""',
        "O'x<&>",
        "{counts}",
        "123456789",
        "123456789\n",
        "007",
        "%41/=:",
    ),
]
DST_TRANSITION_TIMES = [
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 11, 6, 1, 30, 0, 500),
]
EDGE_CASE_MEASUREMENTS = [
    "",
    "1.",
    ".5",
    "-",
    "+1",
    "1e3",
    " 1",
    "-0",
    "-10000",
    "N/A",
    "Calm",
    "NaN",
    "١",
    "32",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2016-02-30 00:00:00",
        "2016-01-01 24:00:00",
        "2016-01-01 00:00:60",
        "2016-1-1 00:00:00",
    ),
    *(
        "2016-01-01T00:00:00",
        "2016-03-13 02:00:00",
        "2016-11-06 01:30:00",
        "0000-01-01 00:00:00",
    ),
]
EDGE_CASE_COUNTS = r'1.0 1e2 -1 "007" 999999999 1000000000 "1\n" true [1] 0 90'.split()
EDGE_CASE_AREAS = [
    "{}",
    '""',
    "0",
    "[null]",
    "[[]]",
    "[{},1]",
    "[{}]",
    '[{"County":5},{"County":"5"}]',
]
EDGE_CASE_LISTING_LINES = [
    "Chain FORWARD (policy ACCEPT 1 packets, 2 bytes)",
    "Chain FORWARD a b 3K c 4",
    " Chain FORWARD (policy ACCEPT 1 packets, 2 bytes) a b",
    "007 08 ACCEPT a b c d s d",
    "3 9 ACCEPT a b c d s d",
    "3 4 ACCEPT a b c d s+ d",
    "1\t2\vx\fa b c d é\xa0😀 $1 ACCEPT\r",
    "1 2 ACCEPT a b c d s",
    "1234567890123456789 1 ACCEPT a b c d s d",
    "1 2 accept a b c d s d",
]


class DirtyDataGenerator(random.Random):
    def time(self, value):
        hour = value.replace(minute=0, second=0, microsecond=0)
        midnight = hour.replace(hour=0)
        shifted = hour + timedelta(days=self.choice([0, 1, -1, 7, -40]))
        before_midnight = midnight - timedelta(microseconds=1)
        return self.choice(
            [
                midnight,
                midnight,
                before_midnight,
                shifted,
                self.choice(DST_TRANSITION_TIMES),
            ]
        )

    def value(self, value, replacements=(), nullable=True):
        draw = self.random()
        if draw < 0.015 and nullable:
            return None
        if isinstance(value, list):
            duplicates = value[:1] if draw < 0.12 else []
            return (
                [] if draw < 0.03 else [self.value(item) for item in value + duplicates]
            )
        if isinstance(value, dict):
            return {name: self.value(field) for name, field in value.items()}
        if draw < 0.04 and replacements:
            return self.choice(replacements)
        if draw < 0.06 and isinstance(value, str):
            return self.choice(
                [
                    self.choice(EDGE_CASE_TEXTS),
                    value.lower(),
                    value + self.choice(EDGE_CASE_TEXTS),
                ]
            )
        if draw < 0.15 and isinstance(value, datetime):
            return self.time(value)
        if draw < 0.3 and isinstance(value, Decimal):
            return self.choice(
                [Decimal(0), Decimal(0), -value, Decimal("-0.5"), Decimal(250)]
            )
        return value

    def weather_line(self, line):
        fields = (line or "")[:-6].split(",")
        if len(fields) != 14:
            return self.choice([line, ":,", None])
        fields[self.randrange(13)] = self.choice([*EDGE_CASE_MEASUREMENTS, "20", "40"])
        random_time = f"{fields[13][:11]}{self.randrange(24):02}:00:00"
        fields[13] = self.choice(
            [fields[13], random_time, random_time, self.choice(EDGE_CASE_TIMESTAMPS)]
        )
        line_ending = self.choice(["<br />", "😀😀😀😀😀,", "<br /> \r", "<br />\xa0"])
        return self.choice(["", " "]) + ",".join(fields) + line_ending

    def poll(self, body, counties):
        entry = f'{{"County":{json.dumps(self.choice(counties))},"Count":{self.choice(EDGE_CASE_COUNTS)}}}'
        malformed = [
            f"{body} x",
            f"{body},{body}",
            f"{body}]",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        return self.choice(
            [
                self.choice(
                    [*malformed, "null", "{}", '{"areas":5,"seal":5,"corrupt":"x"}']
                ),
                f'{{"Areas":{self.choice(EDGE_CASE_AREAS)}}}',
                f' {{"Areas":[{entry}]}}\n',
                body.replace('"Areas": [{', f'"Areas": [{entry},{{'),
            ]
        )

    def landed_file(self, row, counties_by_origin):
        if row["feed"] == "outage":
            row["body"] = self.poll(
                row["body"] or "{}", counties_by_origin.get(row["origin"], ["x"])
            )
        elif row["feed"] == "counters":
            lines = (row["body"] or "").split("\n") + self.choices(
                EDGE_CASE_LISTING_LINES, k=4
            )
            row["body"] = "\n".join(self.sample(lines, len(lines)))
        else:
            row["file_name"] = self.choice(["a", "a.B.Ç", "b.", ".c"])
            row["body"] = self.choice(["é", "ab", "", None])

    def rows(self, name, rows, counties_by_origin):
        if name == "weather_lines":
            rows = list(
                {(row["fetch_id"], row["line_no"]): row for row in rows}.values()
            )
            for row in self.sample(rows, len(rows) // 8):
                row["line"] = self.weather_line(row["line"])
            return rows
        protected_columns = (
            {"feed"}
            if name in TABLES_ALLOWING_DUPLICATES
            else {"feed", REQUIRED_COLUMNS[name][0]}
        )
        samples = self.choices(rows, k=40)
        replacements = {
            c: [sample[c] for sample in samples]
            for c in rows[0]
            if c not in protected_columns
        }
        for row in rows:
            if name == "code_lists" and row["list_name"] != "county":
                continue
            for column, values in replacements.items():
                row[column] = self.value(
                    row[column], values, column not in REQUIRED_COLUMNS[name]
                )
            if name in SKEW_COLUMN_BY_TABLE and self.random() < 0.2:
                row[SKEW_COLUMN_BY_TABLE[name]] = replacements[
                    SKEW_COLUMN_BY_TABLE[name]
                ][0]
            if name == "landed_files" and self.random() < 0.3:
                self.landed_file(row, counties_by_origin)
        return rows


def write_dirty_copy(source, target, seed=1):
    generator = DirtyDataGenerator(seed)
    counties_by_origin = {}
    for code in pq.read_table(source / "code_lists.parquet").to_pylist():
        counties_by_origin.setdefault(code["parent_code"], []).append(
            code["description"]
        )
    for name in REQUIRED_COLUMNS:
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = generator.rows(name, source_table.to_pylist(), counties_by_origin)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += generator.choices(rows, k=len(rows) // 20)
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), target / f"{name}.parquet"
        )
