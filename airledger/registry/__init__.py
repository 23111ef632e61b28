"""Bulk maintenance of the station and device registries."""
