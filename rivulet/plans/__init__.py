"""Query plans: reports and declared jobs built from the operators."""
