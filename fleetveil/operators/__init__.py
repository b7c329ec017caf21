"""Operators: policy control, anonymisation techniques, joins and scans."""
