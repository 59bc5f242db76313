"""White-space handling and line splitting for uploaded text.

FASTQ text is judged line by line. A line is blank when it holds only white
space in the Unicode sense, widened by the four information separators
U+001C to U+001F, which is how Python's ``str.isspace`` and ``str.strip``
see white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, plus the information separators U+001C-U+001F.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
WHITE_SPACE = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
BLANK_LINE = r"\A" + WHITE_SPACE_CLASS + r"*\z"
LEADING_WHITE_SPACE = r"\A" + WHITE_SPACE_CLASS + r"+"
# Tried only where a run of white space begins, so a long run inside a text costs its length once.
TRAILING_WHITE_SPACE = "(?<!" + WHITE_SPACE_CLASS + ")" + WHITE_SPACE_CLASS + r"++\z"
BYTE_ORDER_MARK = "\ufeff"


def strip_white_space(text: Column) -> Column:
    """Remove white space from both ends of ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def drop_byte_order_mark(text: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def is_blank(line: Column) -> Column:
    """Whether a line holds only white space. Its first character mostly tells, which spares the pattern."""
    return ~F.ascii(line).between(33, 126) & line.rlike(BLANK_LINE)


def without_carriage_return(line: Column) -> Column:
    """Remove one CR from the end of a line."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def kept_lines(text: Column, drop_carriage_return: bool = True) -> Column:
    """Split ``text`` at LF into the array of lines a FASTQ reader keeps.

    With ``drop_carriage_return`` a CR that ends a piece is removed, so CRLF
    files read like LF files. Empty and white-space-only pieces are dropped,
    leading white space goes from the first kept line and trailing white
    space from the last; inner lines keep theirs. Stripping the whole text
    before the split does both trims at once, since everything before the
    first kept line and after the last is white space. The file stays in one
    row, so numbering its lines needs no window and no shuffle.
    """
    pieces = F.split(strip_white_space(text), "\n", -1)
    if drop_carriage_return:
        pieces = F.transform(pieces, without_carriage_return)
    return F.filter(pieces, lambda x: ~is_blank(x))
