"""Column expressions for the text layer of extended-format logs.

Everything here is a built-in Spark expression, so it runs inside the JVM and,
except for the quoted-value path, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark that some writers put before the first line of a file.
BOM = "\ufeff"

# Directive names that carry meaning; every other '#' line is a comment.
VERSION, FIELDS, DATE = "#Version", "#Fields", "#Date"

# Quoted-value tokenizer: from the end of the previous match, either a quoted
# value (doubled quotes inside) or an unquoted value that does not start with a
# quote, followed by one separator.  The line gets one separator appended first.
_TOKEN = r'\G("(?:[^"]++|"")*+"|(?!")[^{sep}]*+){sep}'
SPACE_TOKEN = _TOKEN.format(sep=" ")
TAB_TOKEN = _TOKEN.format(sep="\t")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(line, line_no) -> Column:
    """Drop a byte-order mark from the first line of a file only."""
    line, line_no = _col(line), _col(line_no)
    return F.when(line_no == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)


def is_directive(line) -> Column:
    """A directive is any line whose first character is '#'."""
    return _col(line).startswith("#")


def is_data(line) -> Column:
    """A non-empty line that is not a directive; the first one ends the header."""
    line = _col(line)
    return (F.length(line) > 0) & ~line.startswith("#")


def directive_parts(line) -> Column:
    """Split a directive on a colon followed by spaces, trailing empty parts dropped.

    Removing the run of separators at the end of the line first gives exactly the
    parts that a split dropping trailing empty strings would keep.
    """
    return F.split(F.regexp_replace(_col(line), r"(: +)+\z", ""), ": +", -1)


def directive_name(line) -> Column:
    """Name of a well-formed directive ('#Date', ...), null when it splits into other than two parts."""
    parts = directive_parts(line)
    return F.when(F.size(parts) == 2, F.get(parts, 0))


def directive_value(line) -> Column:
    """Value of a well-formed directive, verbatim; null when the line is not one."""
    parts = directive_parts(line)
    return F.when(F.size(parts) == 2, F.get(parts, 1))


def split_field_list(value) -> Column:
    """Split a #Fields value on each single whitespace character, trailing empties dropped.

    Two separators in a row declare a field named by the empty string; a value
    that is all whitespace declares no field at all.
    """
    trimmed = F.regexp_replace(_col(value), r"\s+\z", "")
    return (
        F.when(_col(value).isNull(), F.lit(None))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s", -1))
    )


def split_values(line, sep) -> Column:
    """Split a record line into values by one space or one tab, honouring double quotes.

    Quotes protect separators and a doubled quote inside quotes is one quote;
    adjacent separators enclose an empty value.  A quote inside an unquoted value
    is literal.  Malformed quoting (an unclosed quote, or text after a closing
    quote) gives null.  ``sep`` is a column holding ' ' or '\\t', or such a string.
    Lines without any quote take the plain split, which stays in generated code.
    """
    line = _col(line)
    sep = F.lit(sep) if isinstance(sep, str) and sep in (" ", "\t") else _col(sep)
    plain = F.when(sep == "\t", F.split(line, "\t", -1)).otherwise(F.split(line, " ", -1))
    quoted = F.when(sep == "\t", quoted_split(line, "\t")).otherwise(quoted_split(line, " "))
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def quoted_split(line: Column, sep: str) -> Column:
    """Tokenize a line holding quotes; null when the quoting is malformed."""
    pattern = SPACE_TOKEN if sep == " " else TAB_TOKEN
    tokens = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(pattern), F.lit(1))
    well_formed = F.length(F.array_join(tokens, sep)) == F.length(line)
    return F.when(well_formed, F.transform(tokens, unquoted))


def unquoted(token: Column) -> Column:
    """A value as written without its quotes, doubled ones inside taken as one."""
    inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), inner).otherwise(token)


def raw_values(line, sep) -> Column:
    """The values of a well-formed record line as written, quotes included; joined by ``sep`` they give the line."""
    line, sep = _col(line), _col(sep)
    tokens = lambda char, pattern: F.when(F.instr(line, '"') == 0, F.split(line, char, -1)).otherwise(
        F.regexp_extract_all(F.concat(line, F.lit(char)), F.lit(pattern), F.lit(1)))
    return F.when(sep == "\t", tokens("\t", TAB_TOKEN)).otherwise(tokens(" ", SPACE_TOKEN))


def quote_value(value, sep: str) -> Column:
    """Quote a value when it holds the separator or a quote; the inverse of splitting."""
    v = _col(value)
    needs = (F.instr(v, sep) > 0) | (F.instr(v, '"') > 0)
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
