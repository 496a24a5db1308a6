"""Job plans built from the operators: enrichment, history, reports, checks."""
