"""Weather pipeline: the observation table, its temperature replica and its reports."""
