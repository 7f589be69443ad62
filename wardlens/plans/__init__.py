"""Hospital statistics jobs, with one package per subject area.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a data
directory, and an ``sql`` directory with the plain SQL equivalent of each result that has one.
"""
