"""Small hand-built raw tables for model tests. All values are made up for the tests."""

from datetime import date


def item(pid, amount, price, currency):
    return (pid, amount, price, currency, [])


# 2026-05-15 12:00:00 UTC and 2026-07-15 12:00:00 UTC
MAY15 = 1778846400
JUL15 = 1784116800
