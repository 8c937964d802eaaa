"""App promotion events by channel."""
