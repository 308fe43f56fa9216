"""What counts as a word: a run of bytes other than the ASCII space and \\x09-\\x0D.

Inside tasks ``bytes.split()`` cuts at exactly these characters and ``bytes.lower()`` lower-cases
exactly A-Z, so texts are handled as UTF-8 bytes and never need a pattern there.
"""

from __future__ import annotations

import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes | None]:
    """The strings of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()
