"""Sector weights: the fraction of a horizontal sector attributed to construction, by type, area and year.

There are three representations. *Shares* are the raw rows of the source file. A *matrix* is the user-maintained,
editable table and may contain duplicate keys. *Weights* are ready to join, with one row per key and the columns
``weight_type``, ``geo``, ``year``, ``horizontal_code`` and ``weight``.
"""
