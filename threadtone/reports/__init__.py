"""DataFrame transformations that build report tables.

Inputs are comment table rows (``comments``), which may need additional columns: ``scored``
comments have ``sentiment_label`` and ``sentiment_score``, ``phrased`` comments have ``phrases``,
and ``analysed`` comments have all three.
"""
