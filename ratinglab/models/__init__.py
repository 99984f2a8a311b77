"""Fitting, tuning, evaluating and applying rating predictors.

Per-user, per-movie and per-genre parameters stay in distributed tables. Only scalars and
fixed-size results are collected to the driver.
"""
