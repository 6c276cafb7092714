"""DataFrame operators: metric tables, reports, profiles, quality, analytics."""
