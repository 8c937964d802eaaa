"""Thresholds and alert messages for the login failure detectors."""

# Number of consecutive failures that triggers an alert.
FAILURE_THRESHOLD = 2

# Arrival-order detector: the last failure must occur less than this many seconds after the first.
CONSECUTIVE_WITHIN_SECONDS = 2
CONSECUTIVE_MESSAGE = "login fail in {seconds} seconds."

# Equivalent limit for the event-time detector. Attempts less than PATTERN_LATENESS_SECONDS late are reordered.
PATTERN_WITHIN_SECONDS = 3
PATTERN_LATENESS_SECONDS = 5
PATTERN_MESSAGE = "login fail!"

# A burst includes failures up to this many seconds (inclusive) after its first failure.
BURST_SPAN_SECONDS = 2
BURST_MESSAGE = "login fail in %d seconds for %d times."
