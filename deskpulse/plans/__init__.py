"""Report and job plans: each builds a DataFrame from the helpdesk tables."""
