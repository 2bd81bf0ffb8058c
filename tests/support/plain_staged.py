"""Reference parsing and validation of staged files and values, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime

from tests.support.data import DataFolder
from tests.support.plain_files import clean, parse_csv_strict

NULL_MARKERS = {"N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "nan", "None"}
FLAGS = {
    **dict.fromkeys(("Y", "YES", "TRUE", "1"), True),
    **dict.fromkeys(("N", "NO", "FALSE", "0"), False),
}
NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER_PATTERN = re.compile(r"([+-]?[0-9]+)(\.0+)?")


def to_flag(text: str | None) -> bool | None:
    return FLAGS.get((text or "").upper())


def to_date(text: str | None) -> date | None:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d{8}|[A-Za-z]+ \d\d?, \d{4}", text or ""
    ):
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y%m%d", "%b %d, %Y", "%B %d, %Y"):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


@dataclass
class StagedFile:
    """A parsed staged CSV file. `header` is None if the file is unreadable."""

    file_id: int
    batch_id: int
    table_name: str
    header: list[str] | None
    rows: list[list]

    def has(self, columns: list[str]) -> bool:
        return bool(columns) and set(columns) <= set(self.header or ())

    def values(self, columns: list[str]) -> list[tuple]:
        return [
            tuple(
                row[self.header.index(name)] if name in self.header else None
                for name in columns
            )
            for row in self.rows
        ]


def staged_cell(text: str) -> str | None:
    return None if clean(text) in NULL_MARKERS else clean(text)


def read_staged(content: bytes) -> tuple[list[str] | None, list[list]]:
    header, *body = parse_csv_strict(content) or [None]
    if any(len(record) > len(header) for record in body):
        return None, []
    return header, [
        [*map(staged_cell, row), *[None] * (len(header) - len(row))] for row in body
    ]


def staged_files(data: DataFolder) -> list[StagedFile]:
    return [
        StagedFile(
            file["file_id"],
            file["batch_id"],
            file["table_name"],
            *read_staged(file["content"]),
        )
        for file in data.rows("staged_files")
    ]


def _validate_table(
    file: StagedFile | None, parent: StagedFile | None, rule: dict
) -> dict:
    if file is None or file.header is None:
        return {("missing" if file is None else "unreadable", "error"): 1}
    violation_counts = {
        ("empty", "error"): int(not file.rows),
        ("duplicate_columns", "error"): sum(
            count > 1 for count in Counter(file.header).values()
        ),
        ("missing_columns", "error"): len(
            set(rule["required_columns"]) - set(file.header)
        ),
    }
    if file.has(rule["key_columns"]):
        keys = file.values(rule["key_columns"])
        violation_counts["duplicate_key", "warning"] = len(keys) - len(set(keys))
        violation_counts["null_key", "warning"] = sum(None in key for key in keys)
    foreign_key_columns = rule["link_columns"]
    if (
        parent
        and parent.rows
        and parent.has(foreign_key_columns)
        and file.has(foreign_key_columns)
    ):
        orphan_keys = set(file.values(foreign_key_columns)) - set(
            parent.values(foreign_key_columns)
        )
        violation_counts["orphans", "warning"] = sum(
            None not in key for key in orphan_keys
        )
    return violation_counts


def findings(data: DataFolder) -> list[tuple]:
    files = {(file.batch_id, file.table_name): file for file in staged_files(data)}
    rules = data.rows("table_rules")
    return [
        (batch_id, rule["table_name"], *check, count)
        for batch_id in {batch_id for batch_id, _ in files}
        for rule in rules
        for check, count in _validate_table(
            files.get((batch_id, rule["table_name"])),
            files.get((batch_id, rule["parent_table"])),
            rule,
        ).items()
        if count
    ]


def expected_loaded_rows(files: list[StagedFile], rule: dict) -> list[tuple]:
    columns = rule["column_names"]
    return [
        tuple(
            to_flag(cell) if "flag" in name else cell
            for name, cell in zip(columns, row)
        )
        for file in files
        if file.table_name == rule["table_name"]
        for row in file.values(columns)
    ]


def group_cells_by_column(data: DataFolder) -> dict[tuple[str, str], list]:
    cells_by_column = defaultdict(list)
    for file in staged_files(data):
        for row in file.rows:
            for name, cell in zip(file.header, row):
                cells_by_column[file.table_name, name].append(cell)
    return cells_by_column


def infer_type(name: str, values: list[str]) -> str:
    name = name.lower()
    max_length = max(map(len, values), default=0)
    type_rules = [
        ("cui" in name, "VARCHAR(20)"),
        (name == "ndc11", "VARCHAR(11)"),
        ("flag" in name, "BOOLEAN"),
        ("date" in name, "DATE"),
        (not values, "TEXT"),
        (
            "code" in name and all(re.fullmatch("[+-]?[0-9]+", v) for v in values),
            "INTEGER",
        ),
        ("code" in name, "VARCHAR(50)"),
        (all(map(INTEGER_PATTERN.fullmatch, values)), "INTEGER"),
        (all(map(NUMBER_PATTERN.fullmatch, values)), "NUMERIC"),
        (all(value.upper() in FLAGS for value in values), "BOOLEAN"),
        *[(max_length <= width, f"VARCHAR({width})") for width in (50, 200, 500)],
    ]
    return next((sql_type for matches, sql_type in type_rules if matches), "TEXT")


def is_castable(value: str, sql_type: str) -> bool:
    if sql_type.startswith("VARCHAR"):
        return len(value) <= int(sql_type[8:-1])
    if sql_type == "INTEGER":
        return -(2**63) <= int(INTEGER_PATTERN.fullmatch(value)[1]) < 2**63
    return {"BOOLEAN": to_flag, "DATE": to_date}.get(sql_type, str)(value) is not None
