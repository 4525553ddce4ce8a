"""Input table readers and idempotent writers that never duplicate rows on retry."""
