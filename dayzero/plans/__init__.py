"""Jobs that combine several analyses and publish them: exports, reports and ad hoc requests."""
