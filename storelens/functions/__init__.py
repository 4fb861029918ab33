"""Column expressions shared by the analyses: dates and weeks, ratios and
rounding, text parsing and recoding."""
