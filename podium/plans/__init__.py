"""Jobs composed from the operators: the batch pipeline, checks, reports and rankings."""
