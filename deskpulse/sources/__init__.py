"""Readers and writers for the helpdesk tables and the reports."""
