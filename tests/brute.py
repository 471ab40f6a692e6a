"""Plain-Python restatements of the line rules and the fingerprint, used as test oracles.

They follow the rules literally on one row at a time, which is exactly what the Spark
versions must not do at scale; here they only check small inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

SALES_FIELDS = ["order_id", "order_date", "customer_id", "product_id", "store_id", "quantity", "unit_price_cents", "updated_at"]

_DATE_FORMS = [
    re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    re.compile(r"[0-9]{8}"),
    re.compile(r"[0-9]{4}-W[0-9]{2}(-[0-9])?"),
    re.compile(r"[0-9]{4}W[0-9]{2}[0-9]?"),
]


def parse_date(s):
    if s is None or not any(f.fullmatch(s) for f in _DATE_FORMS):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


_TS = re.compile(
    r"(?P<d>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}-W[0-9]{2}-[0-9]|[0-9]{4}-W[0-9]{2}|[0-9]{8}|[0-9]{4}W[0-9]{3}|[0-9]{4}W[0-9]{2})"
    r"(?:.(?P<t>[0-9]{2}(?:(?P<c1>:?)[0-9]{2}(?:(?P=c1)[0-9]{2}(?:[.,][0-9]+)?)?)?)"
    r"(?P<z>Z|[+-][0-9]{2}(?:(?P<c2>:?)[0-9]{2}(?:(?P=c2)[0-9]{2}(?:[.,][0-9]+)?)?)?)?)?",
    re.S,
)


def parse_timestamp(s):
    """(value, zoned) or None."""
    if s is None:
        return None
    m = _TS.fullmatch(s)
    if not m:
        return None
    try:
        value = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    return value.replace(tzinfo=None), value.tzinfo is not None


_INT = re.compile(r"\s*[+-]?[0-9]+(_[0-9]+)*\s*")


def parse_int(s):
    if s is None or not _INT.fullmatch(s):
        return None
    return int(s)


def validate_sales_line(fields: dict):
    """(reason, typed) for one line given as {field: text}."""
    if any(fields.get(k) in (None, "") for k in SALES_FIELDS):
        return "missing_field", None
    d = parse_date(fields["order_date"])
    if d is None:
        return "bad_date", None
    ts = parse_timestamp(fields["updated_at"])
    if ts is None:
        return "bad_timestamp", None
    if ts[1]:
        return "zoned_timestamp", None
    q, p = parse_int(fields["quantity"]), parse_int(fields["unit_price_cents"])
    if q is None or p is None:
        return "bad_integer", None
    if not (1 <= q <= 1_000_000 and 0 <= p <= 1_000_000_000):
        return "out_of_range", None
    typed = dict(fields)
    typed.update(order_date=d, updated_at=ts[0], quantity=q, unit_price_cents=p)
    return None, typed


def file_bytes(header, line_end, lines, fields):
    """Bytes of a delivered file; ``lines`` is a list of (line_no, {field: text})."""
    if header is None:
        return b""
    le = {"LF": "\n", "CRLF": "\r\n"}[line_end]
    order = [h.lower() for h in header.split(",")]
    out = [header + le]
    for _, row in sorted(lines, key=lambda x: x[0]):
        vals = [row.get(n) for n in order if n in fields]
        out.append(",".join(v for v in vals if v is not None) + le)
    return "".join(out).encode("utf-8")


def batch_hash(sales: bytes, changes: bytes) -> str:
    return hashlib.sha256(sales + b"\0" + changes).hexdigest()
