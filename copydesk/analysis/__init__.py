"""Report diagnostics: completeness breakdowns, root cause analysis of metric changes, and source data quality."""
