"""Domain-independent algorithms for joins, row numbering and comparison at scale, used by sources and operators."""
