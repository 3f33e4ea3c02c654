"""Words of a text as runs of non-space bytes, the definition the text operators share.

Space is the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return.  Other spaces of Unicode belong to words.
"""

from __future__ import annotations


def byte_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8; none for a null text."""
    return [] if text is None else text.encode().split()


def lower_byte_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8 with A-Z in lower case, other letters as they are."""
    return [] if text is None else text.encode().lower().split()
