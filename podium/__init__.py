"""podium: Spark-native preparation and analysis of sports-results tables.

The package turns raw athlete entries, a country-code lookup, medal tallies
and a feed of CSV lines into a cleaned, enriched table and a set of profiles,
checks and rankings over it. Every step is a DataFrame transformation that
Spark plans and distributes; see the README for the module map.
"""

__all__ = ["schemas", "presets"]
