"""Date and time SQL expressions that are independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that.
"""

from datetime import datetime

TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(moment: datetime) -> str:
    """Build a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def to_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]``, with a space or ``T`` separator; null for any other input."""
    return rf"CASE WHEN {text} RLIKE r'^{TIME_PATTERN}\z' THEN try_cast({text} AS timestamp_ntz) END"


def cut_to_second(moment: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return f"({moment} - make_dt_interval(0, 0, 0, extract(SECOND FROM {moment}) % 1))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return f"cast({cut_to_second(end)} - {cut_to_second(start)} AS bigint)"


def epoch_seconds(moment: str) -> str:
    """Return whole seconds since the Unix epoch."""
    return f"cast({moment} - {_EPOCH} AS bigint)"


def quarter_hour_of(moment: str) -> str:
    """Truncate a timestamp to the start of its 15-minute interval."""
    since_midnight = (
        f"make_dt_interval(0, hour({moment}), minute({moment}) - minute({moment}) % 15)"
    )
    return f"(cast({to_date(moment)} AS timestamp_ntz) + {since_midnight})"


def to_date(moment: str) -> str:
    """Cast a timestamp to a date."""
    return f"cast({moment} AS date)"


def month_start(moment: str) -> str:
    """Return the first day of the month for a timestamp or date."""
    return f"trunc({to_date(moment)}, 'MM')"


def format_month(moment: str) -> str:
    """Format as ``yyyy-MM``."""
    return f"left(cast({moment} AS string), 7)"


def clock_text(moment: str) -> str:
    """Format as ``HH:mm:ss``."""
    return f"substr(cast({moment} AS string), 12, 8)"


def format_timestamp(moment: str) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss``."""
    return f"left(cast({moment} AS string), 19)"


def microsecond_text(moment: str) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return f"concat({format_timestamp(moment)}, '.', rpad(substr(cast({moment} AS string), 21), 6, '0'))"
