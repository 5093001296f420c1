"""Filters, scopes, periods, search, joins and link operators over typed CRM tables."""
