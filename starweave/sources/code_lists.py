"""Parsing code-list text into lookup tables.

Two formats are read from a table of text lines ``(file, line_no, line)``:

* the curated port list: one ``'CODE' = 'LABEL'`` line per port, labels padded
  with spaces, a doubled quote standing for a quote;
* the SAS format file: ``value NAME`` headers opening named lists, code lines
  with a bare integer or a quoted code, ``/* */`` comments that may span lines,
  and CRLF line ends.

Both are expressed with regular expressions and window functions over the line
numbers, so the text never leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A port-list line: quote, code, quote, optional tabs or spaces, '=', optional
# tabs or spaces, quote, label (a doubled quote stands for a quote), quote.
PORT_LINE = r"^'([^']*)'[ \t]*=[ \t]*'((?:[^']|'')*)'$"

# A code line in the SAS format file: a quoted code or a bare integer, '=',
# then a quoted label. Anything after the label (such as ' ;') is ignored.
QUOTED_CODE_LINE = r"^\s*'([^']*)'\s*=\s*'((?:[^']|'')*)'"
INTEGER_CODE_LINE = r"^\s*(\d+)\s*=\s*'((?:[^']|'')*)'"
LIST_HEADER = r"^\s*value\s+(\S+)"

# Labels starting with these words mark codes that are not valid.
INVALID_LABEL_PREFIXES = ("INVALID", "Collapsed", "No PORT", "No Country")
# Codes that stand for an unknown or unreported value.
INVALID_CODES = ("XXX", "888", "UNK")


def read_label_lines(spark: SparkSession, path: str, file: str) -> DataFrame:
    """The lines of one code-list text file as ``(file, line_no, line)``, without
    white space at their ends."""
    text = spark.read.text(path, wholetext=True)
    return (text.select(F.posexplode(F.split("value", "\n")).alias("place", "line"))
            .select(F.lit(file).alias("file"), (F.col("place") + 1).alias("line_no"),
                    F.regexp_replace("line", r"\s+$", "").alias("line")))


def clean_label(raw: Column) -> Column:
    """Unescape doubled quotes and strip leading and trailing white space."""
    return F.regexp_replace(F.regexp_replace(raw, "''", "'"), r"^\s+|\s+$", "")


def port_code_list(label_lines: DataFrame, file: str = "port_list") -> DataFrame:
    """The curated port list as ``(ordinal, code, label)``; ordinal = line number.

    Lines not of the ``'CODE' = 'LABEL'`` form are skipped. Codes whose labels
    mark them as not valid are kept: the list is trusted as curated.
    """
    lines = label_lines.where(F.col("file") == F.lit(file))
    return (lines.where(F.col("line").rlike(PORT_LINE))
            .select(F.col("line_no").alias("ordinal"),
                    F.regexp_extract("line", PORT_LINE, 1).alias("code"),
                    clean_label(F.regexp_extract("line", PORT_LINE, 2)).alias("label")))


def _opens(text: Column) -> Column:
    """Whether text outside a comment leaves one open."""
    return F.regexp_replace(text, r"/\*.*?\*/", "").contains("/*")


def label_code_lists(label_lines: DataFrame, file: str = "sas_labels") -> DataFrame:
    """Every named code list in a SAS format file, with a validity flag.

    Returns ``(format, ordinal, code, label, is_valid)``, one row per code line
    outside comments; ``format`` is the list opened by the closest ``value``
    header above the line and ``ordinal`` its line number.

    Whether a comment is open is carried across lines by the last line that
    settled it, and the list name by the last header seen; both
    are windows over one file, whose size is that of a format file, not of data.
    """
    by_file = Window.partitionBy("file").orderBy("line_no")
    text = F.regexp_replace("line", r"\r+$", "")
    lines = (label_lines.where(F.col("file") == F.lit(file))
             .select("file", "line_no", text.alias("text")))
    # Whether a comment is open after a line, if none or one was open before it.
    # Comments do not nest: inside one only its end counts, outside only a start.
    t = F.col("text")
    from_closed = _opens(t)
    from_open = F.when(t.contains("*/"), _opens(F.regexp_replace(t, r"^.*?\*/", ""))).otherwise(True)
    settled = F.when(from_closed | ~from_open, from_closed)  # else the state stays as it was
    lines = lines.withColumn("_open_before", F.coalesce(
        F.last(settled, ignorenulls=True).over(by_file.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(False)))
    # Drop the tail of a comment carried in from earlier lines, then whole
    # comments within the line, then a comment left open at the line end.
    t = F.when(F.col("_open_before"),
               F.when(t.contains("*/"), F.regexp_replace(t, r"^.*?\*/", "")).otherwise(F.lit("")))\
        .otherwise(t)
    t = F.regexp_replace(F.regexp_replace(t, r"/\*.*?\*/", ""), r"/\*.*$", "")
    lines = lines.withColumn("code_text", t)
    header = F.when(F.col("code_text").rlike(LIST_HEADER),
                    F.regexp_extract("code_text", LIST_HEADER, 1))
    lines = lines.withColumn(
        "format", F.last(header, ignorenulls=True)
        .over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    quoted = F.col("code_text").rlike(QUOTED_CODE_LINE)
    integer = F.col("code_text").rlike(INTEGER_CODE_LINE)
    code = F.when(quoted, F.regexp_extract("code_text", QUOTED_CODE_LINE, 1))\
        .otherwise(F.regexp_extract("code_text", INTEGER_CODE_LINE, 1))
    raw_label = F.when(quoted, F.regexp_extract("code_text", QUOTED_CODE_LINE, 2))\
        .otherwise(F.regexp_extract("code_text", INTEGER_CODE_LINE, 2))
    label = clean_label(raw_label)
    codes = (lines.where(quoted | integer)
             .select("format", F.col("line_no").alias("ordinal"), code.alias("code"),
                     label.alias("label")))
    invalid = F.lit(False)
    for prefix in INVALID_LABEL_PREFIXES:
        invalid = invalid | F.col("label").startswith(prefix)
    invalid = invalid | F.col("code").isin(list(INVALID_CODES))
    return codes.withColumn("is_valid", ~invalid)
