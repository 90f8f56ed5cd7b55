"""Words of letters and digits, taken from UTF-8 bytes: a table lowers A-Z and blanks what separates words."""

from __future__ import annotations

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_LOWER = bytes(range(256)).lower()
_TABLE = bytes(b if b in _WORD_BYTES else 32 for b in _LOWER)


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case; null has none."""
    return text.translate(_TABLE).split() if text else []
