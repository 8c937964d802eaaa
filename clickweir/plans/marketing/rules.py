"""Labels for the total rows in the marketing reports."""

ALL_CHANNELS = "app marketing"
ALL_BEHAVIORS = "total"
