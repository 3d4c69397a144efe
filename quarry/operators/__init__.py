"""DataFrame-to-DataFrame operators. None creates a session or collects table-sized data."""
