"""Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case.

Texts are handled as UTF-8 bytes. Each byte is replaced by exactly one byte, so a position in
the folded text is also a position in the original.
"""

from __future__ import annotations


def _fold(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalnum():
        return ord(chr(byte).lower()) if byte < 0x80 else byte
    return 0x20


#: A word as a regular expression over the original text.
PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLDED = bytes(_fold(b) for b in range(256))


def fold(text: str | None) -> bytes:
    """The text's bytes in lower case, with a space for every byte that is in no word."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED)


def words(text: str | None) -> list[bytes]:
    return fold(text).split()
