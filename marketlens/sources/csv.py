"""Reading headed CSV exports into all-text tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values read as missing, as a pandas-style CSV reader does by default.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_tokens_to_null(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn empty fields and exact null tokens into NULL; other text is kept as is."""
    return df.select(*[
        F.when((F.col(c) == F.lit("")) | F.col(c).isin(*tokens), F.lit(None).cast("string"))
        .otherwise(F.col(c)).alias(c)
        for c in df.columns
    ])


def csv_records(spark: SparkSession, path: str) -> RDD:
    """The records of headed CSV files as text, without the headers; quoted line breaks stay in their record.

    Files are split by size. A first pass finds which parts begin inside quotes. A record belongs to
    the part it begins in, which is given the few lines that lie in the next.
    The functions inside travel with their code, so workers need not have this library.
    """
    in_quotes = r'(?:[^"]++|"")*+'
    # A line that starts outside quotes and ends inside them: whole fields, then a quoted one without its closing quote.
    ends_open = re.compile(rf'(?:(?:"{in_quotes}"[^,]*+|[^",][^,]*+|),)*+"{in_quotes}\Z')
    rest_of_field = re.compile(rf'{in_quotes}"[^,]*+')

    def ends_quoted(line: str, quoted: bool) -> bool:
        """Whether the line break after `line` lies inside quotes, given whether the one before it does."""
        if '"' not in line:
            return quoted
        if not quoted:
            return ends_open.match(line) is not None
        rest = rest_of_field.match(line)
        return rest is None or ends_open.match(line, rest.end() + 1) is not None

    def quotes_of_part(index: int, part: Iterator[tuple[int, str]]) -> Iterator[tuple[int, bool, bool, bool]]:
        """The part, whether it begins a file, and whether it ends inside quotes if it begins outside, and if it begins inside."""
        begins_file, outside, inside = False, False, True
        for offset, line in part:
            begins_file |= offset == 0
            if '"' in line:
                outside, inside = ends_quoted(line, outside), ends_quoted(line, inside)
        yield index, begins_file, outside, inside

    def rest_of_record(part: Iterator[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
        """The first lines of a part that begins inside quotes, up to the end of that record, and whether it ends there."""
        found, quoted = [], True
        for _, line in part:
            found.append(line)
            quoted = ends_quoted(line, True)
            if not quoted:
                break
        yield found, not quoted

    lines = spark.sparkContext.newAPIHadoopFile(
        path.replace(",", "\\,"), "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n"})
    quoted, begins_quoted = False, set()
    for index, begins_file, outside, inside in sorted(lines.mapPartitionsWithIndex(quotes_of_part).collect()):
        quoted = quoted and not begins_file
        if quoted:
            begins_quoted.add(index)
        quoted = inside if quoted else outside
    parts = sorted(begins_quoted)
    rests = dict(zip(parts, spark.sparkContext.runJob(lines, rest_of_record, parts))) if parts else {}
    # Files whose header ends with CR/LF end all records so.
    ending = "\r" if any(line.endswith("\r") for _, line in lines.take(1)) else ""

    def records(index: int, part: Iterator[tuple[int, str]]) -> Iterator[str]:
        held, quoted, header = [], index in begins_quoted, False
        skipping = quoted
        for offset, line in part:
            header |= offset == 0
            quoted = ends_quoted(line, quoted)
            if skipping:
                skipping = quoted
                continue
            held.append(line)
            if not quoted:
                record, held = "\n".join(held).removesuffix(ending), []
                if record and not header:
                    yield record
                header = header and not record
        while held:
            index += 1
            rest, ended = rests.get(index, ([], True))
            held += rest
            if ended:
                yield "\n".join(held).removesuffix(ending)
                return

    return lines.mapPartitionsWithIndex(records)


def read_raw_csv(spark: SparkSession, path: str, mode: str = "FAILFAST", multi_line: bool = True) -> DataFrame:
    """Read a headed, comma-separated export with every column as text.

    Quoting is RFC 4180 (``"`` quotes, doubled ``""`` inside), so quoted commas
    and line breaks stay inside one value.  Large files are split.  ``multi_line``
    allows quoted line breaks, which takes a pass over the file to find them (records end
    with LF or CR/LF); exports that have none can pass ``False``.  A record with
    too few or too many fields fails the read (``mode='FAILFAST'``) instead of
    being padded.
    """
    header = (
        spark.read.option("header", True).option("inferSchema", False).option("multiLine", multi_line)
        .option("quote", '"').option("escape", '"').option("mode", mode)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None).option("emptyValue", "")
        .option("encoding", "UTF-8")
    )
    columns = header.csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = header.option("enforceSchema", True).schema(schema)
    raw = reader.option("header", False).option("lineSep", "\n").csv(csv_records(spark, path)) if multi_line else reader.csv(path)
    return null_tokens_to_null(raw)
