"""Words of a text inside Python tasks, by the rule of ``words``."""

from __future__ import annotations

# Lower-cases A-Z; all ASCII but letters and digits separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8, in order; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
