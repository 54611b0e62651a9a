"""Default job parameters. Jobs never read the system clock, so every run is reproducible."""

from datetime import date

RUN_DATE = date(2024, 4, 6)

# Stored timestamps are wall-clock time at UTC+03:30.
UTC_OFFSET_SECONDS = 12_600

# Fixed public holidays as Jalali (month, day).
HOLIDAYS = (
    (1, 1),
    (1, 2),
    (1, 3),
    (1, 4),
    (1, 12),
    (1, 13),
    (3, 14),
    (3, 15),
    (11, 22),
    (12, 29),
)

# Month length used for lookback periods.
DAYS_PER_MONTH = 30
