"""Data marts for titles, genres, regions, series and people."""
