"""DataFrame-to-DataFrame operators: ingest rules, enrichment, spending, budgets, fraud, models."""
