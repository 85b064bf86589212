"""Tokenizer profiles as Spark column expressions.

A profile turns a line of text into words in three steps: split the line into
pieces, normalise each piece, and decide whether empty results are kept. Every
step is a built-in Spark expression (Java regex, `lower`, `trim`), so tokenizing
stays inside whole-stage code generation and never crosses into Python.

Profiles:

* ``unicode``  - split at white-space runs, lower-case, turn every run of
  characters that are not letters, digits or ``_`` into one space, trim,
  drop empties.  A piece is never split again: ``don't`` gives ``don t``.
* ``ascii``    - split at every single space, lower-case, delete everything
  except ``a-z 0-9 _``, tab..CR and space, trim spaces, drop empties.
* ``lower``    - split at white-space runs, drop empties, lower-case.
* ``verbatim`` - split at white-space runs, drop empties.
* ``space``    - split at every single space and keep every piece.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CRLF, lone CR or lone LF.
EOL = r"\r\n|\r|\n"
# White space as Python's str.split() sees it: tab..CR, the four information
# separators U+001C..U+001F, NEL U+0085, and every Unicode Z* separator.
WHITESPACE = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"
# Complement of Python's Unicode \w: anything that is not a letter, a number or '_'.
NON_WORD = r"[^\p{L}\p{N}_]+"
# Complement of Java's ASCII [\w\s] after lower(): keeps a-z, 0-9, '_', tab..CR and space.
NON_ASCII_WORD = r"[^a-z0-9_\t-\r ]"

PROFILES = ("unicode", "ascii", "lower", "verbatim", "space")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(line: Column | str) -> Column:
    """Non-empty pieces of a line split at white-space runs (null line -> null)."""
    return F.array_remove(F.split(_col(line), WHITESPACE), "")


def split_space(line: Column | str) -> Column:
    """Pieces of a line split at every single space; empty pieces are kept."""
    return F.split(_col(line), " ")


def unicode_clean(piece: Column | str) -> Column:
    """Normalise a piece or a whole text with the unicode cleaner."""
    return F.trim(F.regexp_replace(F.lower(_col(piece)), NON_WORD, " "))


def ascii_clean(piece: Column | str) -> Column:
    """Normalise a piece with the ascii cleaner (non-ASCII letters vanish)."""
    return F.trim(F.regexp_replace(F.lower(_col(piece)), NON_ASCII_WORD, ""))


@dataclass(frozen=True)
class Profile:
    """How a profile splits a line and cleans a piece.

    ``clean`` is None when pieces are kept as split; ``keep_empty`` says whether
    an empty cleaned piece is still a word.
    """

    name: str
    split_on_space: bool
    clean: Callable[[Column], Column] | None
    keep_empty: bool

    def pieces(self, line: Column | str) -> Column:
        """Array of raw pieces of a line, before cleaning."""
        return split_space(line) if self.split_on_space else split_whitespace(line)

    def normalize(self, piece: Column | str) -> Column:
        """Cleaned form of one raw piece (may be '' unless ``keep_empty``)."""
        return _col(piece) if self.clean is None else self.clean(_col(piece))

    @property
    def cleans(self) -> bool:
        return self.clean is not None

    def tokens(self, line: Column | str) -> Column:
        """Array of the kept tokens of a line, in order."""
        pieces = self.pieces(line)
        if not self.cleans:
            return pieces
        cleaned = F.transform(pieces, lambda p: self.normalize(p))
        return cleaned if self.keep_empty else F.array_remove(cleaned, "")


_PROFILES = {
    "unicode": Profile("unicode", False, unicode_clean, False),
    "ascii": Profile("ascii", True, ascii_clean, False),
    "lower": Profile("lower", False, F.lower, False),
    "verbatim": Profile("verbatim", False, None, False),
    "space": Profile("space", True, None, True),
}


def profile(name: str) -> Profile:
    """Look up a tokenizer profile by name."""
    try:
        return _PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; choose one of {PROFILES}") from None


def tokens(line: Column | str, profile_name: str = "unicode") -> Column:
    """Array of kept tokens of a line under a profile."""
    return profile(profile_name).tokens(line)


def first_token(line: Column | str) -> Column:
    """First non-empty white-space piece of a line, exactly as written; null if none."""
    return F.get(split_whitespace(line), 0)


def split_lines(text: Column | str) -> Column:
    """Lines of a text column, terminators removed (CRLF, CR or LF)."""
    return F.split(_col(text), EOL)
