"""Models trained on the ledger: classifiers, name matching, forecasts and peer groups."""
