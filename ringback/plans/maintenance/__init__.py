"""Call table maintenance: layouts, samples, statistics and derived state."""
