"""Column functions shared by jobs: zone-free event times, calendar parts, text fields."""

from encore.functions.timefns import (
    calendar_parts,
    event_date,
    event_time,
    millis_to_timestamp,
    start_time,
    week_start,
)
from encore.functions.text import file_day, platform, states
