"""Models that are fitted across panels."""
