"""Word splitting on UTF-8 bytes, shared by the operators that read whole texts in tasks.

Working on bytes keeps every non-ASCII character intact, since only ASCII bytes are changed or
split on, and is several times faster than working on Python strings.
"""

from __future__ import annotations

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Letters A-Z become lower case; every other ASCII byte but digits and a-z becomes a space.
WORDS_ONLY = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but ASCII white space; none for a null text."""
    return (text or b"").translate(LOWER).split()


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return (text or b"").translate(WORDS_ONLY).split()
