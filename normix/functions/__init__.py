"""Column expressions: mixture densities in log space, text parsing, calendar keys."""
