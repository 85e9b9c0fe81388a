"""Reporting dates for the predefined queries. Jobs take their dates as arguments."""

from datetime import date, datetime

YEAR = 2024
RUN_DATE = date(2025, 5, 1)
AS_OF = date(2025, 4, 15)
AS_OF_TIME = datetime(2025, 4, 15, 20)
