"""Default parameters of the detection pipeline.

These values define the behaviour users rely on; every operator takes them as
keyword arguments so a deployment can override them.
"""

# Valid temperature range, both ends inclusive.
MIN_VALID_READING = -100.0
MAX_VALID_READING = 200.0

# Readings further than this many population standard deviations from their
# window's mean are anomalies (strictly greater).
THRESHOLD_SIGMA = 3.0

# Scores are rounded to this many decimals before the threshold test, so exact
# ties (nine equal readings and one outlier score exactly 3) are stable.
SCORE_DECIMALS = 9

# Deduplication memory, in milliseconds of arrival time.
DEDUP_TTL_MS = 10 * 60 * 1000

# Tumbling window size on ingest time.
WINDOW_MS = 60 * 1000

# Bounded disorder of the event-time watermark and the late-data grace period.
WATERMARK_DELAY_MS = 5 * 1000
ALLOWED_LATENESS_MS = 10 * 1000

# Idle source timeout after which open windows are closed.
IDLE_TIMEOUT_MS = 15 * 1000

HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS

# Intake outcomes: (status, reason) in the order the checks run.
STATUS_METHOD = 405
STATUS_BAD = 400
STATUS_ACCEPTED = 202
REASON_METHOD = "Only POST is supported"
REASON_MISSING = "Missing required field(s)"
REASON_NOT_NUMERIC = "ts and reading must be numeric"
REASON_RANGE = "Reading out of valid range"
REASON_ACCEPTED = "Accepted"
REASON_PAYLOAD_SIZE = "Payload size out of bounds"

# Tenant load tiers.
TIERS = ("heavy", "medium", "light")
DEFAULT_TIER = "light"
TOPIC_PREFIX = "measurements-"
