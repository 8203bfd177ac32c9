"""Dashboards, cards and other reports on the star schema."""
