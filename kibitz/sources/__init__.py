"""Sources and sinks: stored tables, raw PGN text, staged archives, report stores."""
