"""Default run parameters of the delivered extracts.

The extracts cover work done up to 2024-06-30, and changes are captured from
2024-07-01 on. The daily run these defaults describe runs at midday of
2024-07-01. Every job accepts its parameters as arguments; none reads the
clock.
"""

#: Run instant of the daily report.
AS_OF = "2024-07-01 12:00:00"
#: Run day of the form report (its midnight decides section validity).
RUN_DAY = "2024-07-01 00:00:00"
#: Form report defaults: company and inclusive done-date range.
COMPANY = "K10"
FROM_DATE = "2023-01-01 00:00:00"
TO_DATE = "2023-12-31 00:00:00"
#: The filtered form report's patterns.
FILTERED = {"group": "MECH%", "department": "D1", "section": "P%", "technique": "V"}
#: Done day of the one-day republication.
DONE_DAY = "2024-06-30"
#: Capture instant for the point-in-time reconstruction of work orders.
CAPTURE_AT = "2024-07-04 00:00:00"
#: Instants of the daily runs of the week after the delivered extracts.
WEEK_OF_RUNS = [f"2024-07-{day:02d} 12:00:00" for day in range(1, 9)]
