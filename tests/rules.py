"""Plain-Python versions of the text rules, used as brute-force references by the tests."""

from __future__ import annotations

import math
import re
from decimal import Decimal

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", re.ASCII)
SALES = re.compile(r"(\d+(?:,\d{3})*(?:\.\d+)?)([KkMm]?)", re.ASCII)
DIGITS = re.compile(r"(\d+)([KkMm]?)", re.ASCII)
MULT = {"": 1, "k": 1000, "m": 1000000}


def money_ref(s):
    if s is None:
        return 0.0
    t = s.replace("$", "").replace(",", "").strip(" \t\n\r\f\v")
    return float(t) if DECIMAL.match(t) else 0.0


def double_ref(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    return float(t) if DECIMAL.match(t) else None


def whole_ref(s):
    d = double_ref(s)
    if d is None or not math.isfinite(d) or d != int(d) or abs(d) > 2 ** 63 - 1:
        return None
    return int(d)


def sales_ref(s):
    m = SALES.search(s) if s is not None else None
    if not m:
        return 0
    units = math.floor(Decimal(m.group(1).replace(",", "")) * MULT[m.group(2).lower()])
    return units if abs(units) <= 2 ** 63 - 1 else 0


def sales_literal_ref(s):
    m = DIGITS.search(s) if s is not None else None
    if not m:
        return 0
    units = int(m.group(1)) * MULT[m.group(2).lower()]
    return units if units <= 2 ** 63 - 1 else 0
