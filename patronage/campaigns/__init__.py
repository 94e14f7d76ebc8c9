"""Marketing campaigns: revenue potential, audience selection and holdout groups."""
