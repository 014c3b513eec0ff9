"""Default values for arguments shared across jobs."""

# A call is a repeat if the gap since the previous call is below this threshold.
INTERVAL_SECONDS = 1800

# Maximum delay (inclusive) for matching a release report to a call attempt.
RELEASE_WINDOW_SECONDS = 7200

# Base folders of the file paths in the packet table, the listing and the ledger.
CAPTURE_FOLDER = "/captures"
EXTRACT_FOLDER = "/extracts"

# UTC date that separates historical data from the week to be predicted or merged.
CUTOFF_DATE = "2024-03-11"
