"""Procurement analytics on Spark: typed star schema, red flags, scorecards and drill-downs."""
