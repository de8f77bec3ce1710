"""Constants that define the scope of the study, shared by all jobs."""

from datetime import date

COUNTRY = "Nigeria"
COUNTRY_CODE = "NG"

# Inclusive date range for flood reports and station histories.
STUDY_START = date(2014, 1, 1)
STUDY_END = date(2023, 12, 31)

# Jobs never read the system clock, so reruns are reproducible. Scheduled runs pass their own date.
DEFAULT_RUN_DATE = date(2025, 7, 1)

# Measures provided by every weather source, in degrees Celsius, percent and millimetres.
MEASURES = ("temperature", "humidity", "precipitation")
MEASURE_COLUMNS = dict.fromkeys(MEASURES, "double")
