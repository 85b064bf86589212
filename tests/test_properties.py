"""Property tests: the tokenizer profiles against plain-Python versions of their rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordloom.functions.tokenize import tokens

# Characters long established in Unicode (so Java's and Python's tables agree):
# ASCII, Latin-1, Latin Extended-A, Greek, Cyrillic, a few CJK ideographs,
# combining accents, and several kinds of white space and punctuation.
ALPHABET = (
    "abcXYZ019_ -'.,!?;:\"()[]{}/\\@#%&*+=<>|~`^$"
    "\t\n\x0b\x0c\r\x1c\x1d\x85\xa0\u2003\u3000\u200b"
    "àéîõüçñßÀÉÎÕÜÇÑøåæœ"
    "ĀāĞğİıŁłŒœ"
    "αβγδΣσςΩΆ"
    "жЖщЩяЯ"
    "中文字"
    "\u0301\u0308"
    "½²³¹"
)

_WORD_RUN = re.compile(r"[^\w]+")


def python_unicode(line: str) -> list[str]:
    out = []
    for piece in line.split():
        cleaned = _WORD_RUN.sub(" ", piece.lower()).strip(" ")
        if cleaned:
            out.append(cleaned)
    return out


def python_ascii(line: str) -> list[str]:
    out = []
    for piece in line.split(" "):
        cleaned = re.sub(r"[^a-z0-9_\t-\r ]", "", piece.lower()).strip(" ")
        if cleaned:
            out.append(cleaned)
    return out


lines = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_profiles_match_python_rules(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "id int, line string")
    got = df.select(
        "id",
        tokens("line", "unicode").alias("u"),
        tokens("line", "ascii").alias("a"),
        tokens("line", "lower").alias("l"),
        tokens("line", "verbatim").alias("v"),
        tokens("line", "space").alias("s"),
    ).collect()
    for row in got:
        line = batch[row.id]
        assert list(row.u) == python_unicode(line), line
        assert list(row.a) == python_ascii(line), line
        assert list(row.l) == [p.lower() for p in line.split()], line
        assert list(row.v) == line.split(), line
        assert list(row.s) == line.split(" "), line
