"""Normalisation of the free-text codes the operational workbooks send.

About 2% of status, channel, flag and transporter values differ from the
canonical spelling only by case or surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the coded text columns, keyed by their lower-case form.
ORDER_STATUSES = {"delivered": "Delivered", "delayed": "Delayed", "pending": "Pending"}
DELIVERY_STATUSES = {"on time": "On Time", "delayed": "Delayed", "partial": "Partial"}
CHANNELS = {"gt": "GT", "mt": "MT", "horeca": "HoReCa"}
REORDER_FLAGS = {"yes": "YES", "no": "NO"}


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c) -> Column:
    """Lower-case the ASCII letters only.

    The coded columns (status, channel, flag, carrier) are ASCII, and a plain
    character translation avoids the Unicode case-mapping tables that ``lower``
    loads, which are costly to initialise and unnecessary here.
    """
    return F.translate(_col(c), _UPPER, _LOWER)


def ascii_upper(c) -> Column:
    return F.translate(_col(c), _LOWER, _UPPER)


def folded(c) -> Column:
    """Trimmed, lower-case text for comparisons that ignore case and spacing."""
    return ascii_lower(F.trim(_col(c)))


def is_code(c, code: str) -> Column:
    """True when the text equals ``code`` ignoring case and surrounding spaces (null is false)."""
    return F.coalesce(folded(c) == F.lit(code.lower()), F.lit(False))


def canonical(c, spellings: dict[str, str]) -> Column:
    """Map known codes to their canonical spelling; keep other text trimmed; keep null."""
    col = _col(c)
    key = folded(col)
    out = F.trim(col)
    for low, canon in reversed(list(spellings.items())):
        out = F.when(key == F.lit(low), F.lit(canon)).otherwise(out)
    return out


def transporter_key(c="transporter_name") -> Column:
    """Transporters are grouped by their trimmed lower-case name."""
    return folded(c)
