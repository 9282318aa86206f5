"""Default thresholds, window lengths and file name formats for the jobs."""

# The event type that records a star.
STAR_EVENT = "WatchEvent"

# Hourly files are named YYYY-MM-DD-H followed by one of these suffixes.
ARCHIVE_SUFFIX = ".json.gz"
CACHE_SUFFIX = ".parquet"

# Lag from the start of an hour until its data is final, and the retention period for that data.
FINAL_LAG_HOURS = 2
RETENTION_DAYS = 365

# A week is compacted into one storage unit this many days after it ends.
COMPACT_AFTER_DAYS = 7

# Hot list: window length, number of entries, and number of top entries to summarize.
WINDOW_HOURS = 24
HOT_LIST_SIZE = 1000
SUMMARY_COUNT = 50

# Row limits for an ad hoc leaderboard, a daily leaderboard, and each leaderboard in the digest.
LEADERBOARD_SIZE = 100
BOARD_SIZE = 50
DIGEST_SIZE = 10

# Number of days in a growth curve.
CURVE_DAYS = 90

# Streaks: minimum number of hot days, minimum stars per hot day, and lookback window.
STREAK_DAYS = 3
HOT_DAY_STARS = 50
STREAK_LOOKBACK_DAYS = 14

# Acceleration: minimum stars on the current day, and number of prior days in the baseline mean.
MIN_TODAY_STARS = 20
BASELINE_DAYS = 7

# Ghost repository candidates: minimum stars gained, and lookback window.
GHOST_MIN_STARS = 30
GHOST_LOOKBACK_DAYS = 7

# Maximum concurrent requests to the archive and to any other external service.
MAX_DOWNLOADS = 8
MAX_REQUESTS = 10
