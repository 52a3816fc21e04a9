"""Column expressions: period and scenario parsing, calendars, text cleaning, patterns."""
