"""Monthly acquisition cohorts, customer retention and time to repeat purchase."""
