"""Locale-independent parsing and formatting of dates that appear in free text."""

import re
from contextlib import suppress
from datetime import date

MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
# Order matters: an ambiguous date is parsed with the first matching format.
DATE_FORMATS = (
    *(
        "{y}-{m:02}-{d:02}",
        "{y}/{m:02}/{d:02}",
        "{d:02}.{m:02}.{y}",
        "{d:02}-{m:02}-{y}",
    ),
    *(
        "{m:02}/{d:02}/{y}",
        "{d:02}/{m:02}/{y}",
        "{d}.{m}.{y}",
        "{m}/{d}/{y}",
        "{d}/{m}/{y}",
    ),
    *("{name} {d}, {y}", "{d} {name} {y}", "{name:.3} {d}, {y}", "{d} {name:.3} {y}"),
)

_MONTH_NUMBERS = {
    word: number for number, name in enumerate(MONTHS, 1) for word in (name, name[:3])
}
_MONTH_NAME_PATTERN = f"(?:{'|'.join(_MONTH_NUMBERS)})"
# Matches a superset of the strings that DATE_FORMATS can produce.
DATE_PATTERN = (
    r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|(?<![0-9]\.)[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4}"
    rf"|(?:{_MONTH_NAME_PATTERN} [0-9]{{1,2}},|[0-9]{{1,2}} {_MONTH_NAME_PATTERN}) [0-9]{{4}}"
)


def format_date(day: date, date_format: str) -> str:
    return date_format.format(
        y=day.year, m=day.month, d=day.day, name=MONTHS[day.month - 1]
    )


def parse_date(text: str) -> tuple[date, str]:
    """Return the parsed date and its format. Raises ValueError if no format matches exactly."""
    numbers = [
        _MONTH_NUMBERS.get(token) or int(token) for token in re.findall(r"\w+", text)
    ]
    for date_format in DATE_FORMATS:
        parts = dict(
            zip(
                re.findall(r"{(\w)", date_format.replace("name", "m")),
                numbers,
                strict=True,
            )
        )
        with suppress(ValueError):
            parsed_date = date(parts["y"], parts["m"], parts["d"])
            if format_date(parsed_date, date_format) == text:
                return parsed_date, date_format
    raise ValueError("not a date in a known layout")
