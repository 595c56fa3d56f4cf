"""Action history reports: windowed counts, event sequences and user-device graphs."""
