"""DataFrame-to-DataFrame operators over quotes, schedules, picks and runs."""
