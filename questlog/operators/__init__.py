"""DataFrame-to-DataFrame operators: cleaning, sessions, facts, dimensions, queries, reports."""
