"""Plain-Python helpers for Jalali dates, text normalization and file parsing."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

TODAY = date(2024, 4, 6)


def days_in_jalali_month(year, month):
    return (
        31
        if month <= 6
        else 30 if month <= 11 or year % 33 in (1, 5, 9, 13, 17, 22, 26, 30) else 29
    )


@cache
def jalali_days():
    """Map every Jalali (year, month, day) from 1300 to 1449 to its Gregorian date."""
    days = [
        (y, m, d)
        for y in range(1300, 1450)
        for m in range(1, 13)
        for d in range(1, days_in_jalali_month(y, m) + 1)
    ]
    start_date = date(2024, 3, 20) - timedelta(days.index((1403, 1, 1)))
    return {parts: start_date + timedelta(offset) for offset, parts in enumerate(days)}


@cache
def jalali_parts():
    return {day: parts for parts, day in jalali_days().items()}


def parse_jalali_date(text, separator=""):
    match = re.fullmatch(
        separator.join(["([0-9]{4})", "([0-9]{2})", "([0-9]{2})"]), text or ""
    )
    return jalali_days().get(tuple(map(int, match.groups()))) if match else None


def integer(text):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_timestamp(text, fmt="%Y-%m-%dT%H:%M:%S"):
    try:
        timestamp = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(fmt) == text else None


def normalize_persian_letters(text):
    return text.replace("ي", "ی").replace("ى", "ی").replace("ك", "ک")


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[name] for name in key_columns)
            )
        ].append(row)
    return groups


def files(landed_files, *kinds, owned=True):
    """Return files of the given kinds in order of receipt. If `owned` is true, require a non-null ref_key."""
    selected = [
        file
        for file in landed_files
        if file["kind"] in kinds and (file["ref_key"] is not None or not owned)
    ]
    return sorted(selected, key=lambda file: (file["received_at"], file["file_id"]))


def lines(text):
    return [line for line in text.replace("\r\n", "\n").split("\n") if line]


def parse_csv_rows(file, num_columns, encoding="utf-8"):
    data = lines(file["body"].decode(encoding))[1:]
    return [
        [
            field or None
            for field in (line.split(",") + [""] * num_columns)[:num_columns]
        ]
        for line in data
    ]


def parse_xml_records(file, *record_tags):
    """Parse an XML feed page into (tag, fields) records. Return an empty list if the XML is malformed."""
    try:
        results = minidom.parseString(file["body"]).getElementsByTagNameNS(
            "*", "Result"
        )
    except ExpatError:
        return []

    def get_text(element):
        is_nil = any(
            key.split(":")[-1] == "nil" and text == "true"
            for key, text in element.attributes.items()
        )
        return (
            None
            if is_nil
            else "".join(node.data for node in element.childNodes) or None
        )

    return [
        (
            record.localName,
            {
                field.localName: get_text(field)
                for field in reversed(record.childNodes)
                if field.localName
            },
        )
        for result in results
        for record in result.childNodes
        if record.localName in record_tags
    ]
