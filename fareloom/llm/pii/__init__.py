"""Detect and redact personally identifiable information (PII) using only SQL expressions.

High-recall patterns generate overlapping candidate spans (:mod:`.candidates`), boosted trees score
them on format and context (:mod:`.features`, :mod:`.boosting`), and a calibrated threshold selects
the spans to redact (:mod:`.detector`). :mod:`.examples` provides a training set when no annotated
data is available.
"""
