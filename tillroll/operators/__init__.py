"""DataFrame operators: cleaning, aggregates, tests, models and text."""
