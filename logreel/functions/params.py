"""Parsing job parameters given as wall-clock text in a zone."""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from logreel.functions.time import WALL_CLOCK_FORMAT

_PY_FORMAT = "%Y-%m-%d %H:%M:%S"


def local_to_instant(text: str, zone: str | None = None) -> datetime:
    """The UTC instant of strict ``yyyy-MM-dd HH:mm:ss`` text in ``zone``.

    Raises ``ValueError`` for text of another form, an unknown zone, or a
    local time skipped by a clock change; a repeated local time takes the
    earlier instant.
    """
    if len(text) != len(WALL_CLOCK_FORMAT) or text[10] != " ":
        raise ValueError(f"not yyyy-MM-dd HH:mm:ss: {text!r}")
    local = datetime.strptime(text, _PY_FORMAT)
    tz = ZoneInfo(zone) if zone else timezone.utc
    aware = local.replace(tzinfo=tz, fold=0)
    instant = aware.astimezone(timezone.utc)
    if instant.astimezone(tz).replace(tzinfo=None) != local:
        raise ValueError(f"{text!r} does not exist in {zone}")
    return instant
