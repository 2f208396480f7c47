"""Date and time expressions for station timestamps.

Station timestamps have no time zone or daylight saving (TIMESTAMP_NTZ). These expressions avoid ``date_trunc``
and casts to TIMESTAMP so that results never depend on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from plumecast.functions.sql import string

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000

ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def timestamp_literal(value: str) -> str:
    """Build a TIMESTAMP_NTZ literal from an ISO date or timestamp."""
    return f"TIMESTAMP_NTZ {string(value)}"


def parse_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or with a ``T`` separator). Other formats and invalid dates yield null."""
    return (
        f"if({text} RLIKE {string(ISO_TIME)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def hours_since_epoch(ts: str) -> str:
    """Return whole hours since the Unix epoch, used as a row's index in an hourly series."""
    return f"(unix_date(to_date({ts})) * 24L + hour({ts}))"


def hour_start(epoch_hours: str) -> str:
    """Convert hours since the epoch to a timestamp. The inverse of :func:`hours_since_epoch`."""
    return f"({EPOCH} + ({epoch_hours}) * INTERVAL 1 HOUR)"


def plus_hours(ts: str, hours: int) -> str:
    return f"({ts} + INTERVAL {hours} HOURS)"


def hour_instant(ts: str) -> str:
    """Return the start of the hour as a TIMESTAMP, which watermarks require, treating station time as UTC."""
    return f"timestamp_micros({hours_since_epoch(ts)} * {MICROS_PER_HOUR}L)"


def epoch_micros(ts: str) -> str:
    micros_in_hour = (
        f"minute({ts}) * 60000000L + bigint(extract(SECOND FROM {ts}) * 1000000)"
    )
    return f"({hours_since_epoch(ts)} * {MICROS_PER_HOUR}L + {micros_in_hour})"


def hours_between(start: str, end: str) -> str:
    """Return the whole hours elapsed from ``start`` to a later ``end``."""
    return f"(({end} - {start}) DIV INTERVAL 1 HOUR)"


def week_start(ts: str) -> str:
    """Return the Monday of the timestamp's week as a date."""
    return f"trunc(to_date({ts}), 'week')"


def day_and_week_windows(ts: str) -> list[dict[str, str]]:
    """Return the daily and weekly reporting windows containing a timestamp, as records for ``explode_records``."""
    return [
        {"window_days": "1", "window_start": f"to_date({ts})"},
        {"window_days": "7", "window_start": week_start(ts)},
    ]


def cyclical_encoding(value: str, period: int) -> tuple[str, str]:
    """Encode a periodic value as sine and cosine, so the end of the cycle is adjacent to its start."""
    angle = f"2 * pi() * {value} / {period}"
    return f"sin({angle})", f"cos({angle})"


@dataclass(frozen=True)
class Calendar:
    """Named, contiguous time segments. The last one is open-ended."""

    starts: Mapping[str, str]

    def __post_init__(self) -> None:
        start_dates = list(self.starts.values())
        if not start_dates or start_dates != sorted(set(start_dates)):
            raise ValueError(
                f"A calendar needs strictly rising start dates, got {start_dates}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.starts)

    @property
    def batches(self) -> tuple[str, ...]:
        """The names of the segments after the first two (train and validation)."""
        return self.names[2:]

    @property
    def periods(self) -> Self:
        """This calendar with train and validation merged into ``reference``, the drift baseline for each batch."""
        start = self.starts[self.names[0]]
        return replace(
            self,
            starts={
                "reference": start,
                **{batch: self.starts[batch] for batch in self.batches},
            },
        )

    def start_of(self, name: str) -> str:
        return timestamp_literal(self.starts[name])

    def name_of(self, ts: str = "ts") -> str:
        """Return the name of the segment containing a timestamp, or null before the first segment."""
        cases = (
            f"WHEN {self.since(name, ts)} THEN {string(name)}"
            for name in reversed(self.names)
        )
        return f"CASE {' '.join(cases)} END"

    def since(self, name: str, ts: str = "ts") -> str:
        """Check whether a timestamp falls in the named segment or a later one."""
        return f"{ts} >= {self.start_of(name)}"

    def within(self, name: str, ts: str = "ts") -> str:
        """Check whether a timestamp falls in the named segment, using plain comparisons for predicate pushdown."""
        later_names = self.names[self.names.index(name) + 1 :]
        end_clause = (
            f" AND {ts} < {self.start_of(later_names[0])}" if later_names else ""
        )
        return f"({self.since(name, ts)}{end_clause})"


@dataclass(frozen=True)
class TrailingCalendar(Calendar):
    """Segments whose starts are hour offsets from each row's ``anchor`` column. Negative offsets precede it."""

    starts: Mapping[str, int]
    anchor: str

    def start_of(self, name: str) -> str:
        return plus_hours(self.anchor, self.starts[name])
