"""Text corpus preparation for language model training: extraction, filtering, deduplication, redaction and packing.

Per-document operators return their input with additional columns. Existing columns with the same names are
overwritten; all others pass through unchanged. Nothing else in Cratewise depends on this package.
"""
