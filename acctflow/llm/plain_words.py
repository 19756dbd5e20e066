"""Words of letters and digits, taken from UTF-8 bytes without decoding them."""

from __future__ import annotations

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
#: Bytes of other characters stay, so all of these belong to words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null."""
    return (text or b"").translate(TO_WORDS).split()
