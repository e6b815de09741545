"""Data quality checks for any DataFrame.

A check returns the rows that violate its rule and passes if the result is empty. A comparison with
null is not a violation unless the check says otherwise. Use :mod:`lakemarts.quality.report` to run
several checks at once.

All checks except those comparing adjacent rows also accept the counted tables from
:mod:`lakemarts.operators.counted`.
"""
