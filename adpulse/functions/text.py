"""Line cutting and word splitting with the exact semantics of the log jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at "\n" or "\r\n"; a lone "\r" stays part of the line.
LINE_BREAK = "\r?\n"


def cut_lines(content: Column) -> Column:
    """Array of the lines of a whole text.

    Splits at ``\\n`` or ``\\r\\n``; a final line ending does not add an empty line, and empty
    content has no lines.
    """
    parts = F.split(content, LINE_BREAK, -1)
    n = F.size(parts)
    return (
        F.when(content == "", F.array().cast("array<string>"))
        .when(content.endswith("\n"), F.slice(parts, 1, n - 1))
        .otherwise(parts)
    )


def split_words(line: Column) -> Column:
    """Tokens of a line split on the single space character.

    Empty tokens at the end of the line are dropped, all others kept: an empty line gives one
    empty token, a line of only spaces gives none, leading or doubled spaces give empty tokens.
    Tabs, punctuation and case are part of tokens.
    """
    body = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def strip_final_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by logs written on another platform."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
