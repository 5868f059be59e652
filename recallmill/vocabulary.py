"""Labels and limits of the recall domain."""

from datetime import date

# Severity classes, most severe first.
CLASS_I = "Class I"
SEVERITY_CLASSES = (CLASS_I, "Class II", "Class III")
NOT_YET_CLASSIFIED = "Not Yet Classified"
CLASSIFICATIONS = (*SEVERITY_CLASSES, NOT_YET_CLASSIFIED)

# Recall statuses, least resolved first.
TERMINATED = "Terminated"
STATUSES = ("Ongoing", "Completed", TERMINATED)

# Recall initiator labels.
VOLUNTARY = "Voluntary: Firm initiated"
MANDATED = "FDA Mandated"
UNKNOWN_INITIATOR = "Unknown"

# Placeholder values the API returns for blank fields.
BLANK_VALUES = ("", "N/A")

# Fallback cause category when no keyword rule matches.
OTHER = "Other"

# The country whose states are mapped, its alternative spellings, and its non-state postal codes.
UNITED_STATES = "United States"
UNITED_STATES_SPELLINGS = (UNITED_STATES, "USA", "US")
NON_STATE_CODES = ("DC", "PR", "GU", "VI")
NUMBER_OF_STATES = 50

# Event size buckets in display order, and the inclusive upper bounds of the middle three.
SIZE_BUCKETS = ("1 (single recall)", "2–5", "6–20", "21–100", "100+")
SIZE_BUCKET_LIMITS = (5, 20, 100)
MEGA_EVENT_SIZE = 100

# Initiation years requested by a pull, and the API's pagination limits.
PULL_YEARS = range(2004, 2027)
PAGE_SIZE = 1000
OFFSET_CAP = 25000
MAX_PAGES_PER_RANGE = OFFSET_CAP // PAGE_SIZE + 1

# Default as-of date for relative ranges and open durations, fixed so results are reproducible.
AS_OF = date(2026, 6, 30)


def class_column(classification: str) -> str:
    """Return the column name for a classification, such as ``class_ii``."""
    return classification.lower().replace(" ", "_")
