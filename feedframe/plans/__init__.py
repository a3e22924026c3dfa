"""Jobs, feed loads, daily loads and ready-made reports over stored tables."""
