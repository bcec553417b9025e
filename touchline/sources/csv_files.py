"""CSV import and export for the ten source tables.

A table is stored at ``<folder>/<table>.csv``, as one file or a directory of files that each have a
header. An optional ``row_counts.json`` manifest declares how many rows the sender wrote. Records
end in CRLF or LF, and quoted content is preserved byte for byte. Files in a directory may be
gzipped.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from touchline.functions.csv_fields import (
    format_field,
    is_valid_record,
    parse_field,
    parse_record,
)
from touchline.operators.ranking import with_partitioned_running_totals
from touchline.operators.reshape import (
    evaluate_once,
    create_literal_df,
    make_struct,
    union_all,
)
from touchline.sources.concurrency import run_concurrently
from touchline.sources.files import Location
from touchline.sources.schemas import (
    EDITION_COLUMNS,
    SOURCE_TABLES,
    drop_edition_columns,
)
from touchline.sources.scratch import materialize, workspace
from touchline.sources.tables import Tables

_ROW_COUNTS_FILE = "row_counts.json"
_ROWS_PER_FILE = 2_000_000
# The bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
# Sentinel for a quoted empty field, used only for files whose values cannot contain a line feed.
_QUOTED_EMPTY_PLACEHOLDER = "\n"

# The provider's file names, where they differ from the table names.
_PROVIDER_NAMES = {
    "match_results": "matches",
    "defence_stats": "defencestats",
    "team_totals": "teamstats",
    "player_totals": "playersstats",
}


def write_csv(
    df: DataFrame,
    path: str,
    keep_empty: Collection[str] = (),
    compression: str | None = None,
) -> int:
    """Write UTF-8 CSV with a header, CRLF line endings and minimal quoting; return the row count.

    Empty strings are written as nulls, except in the ``keep_empty`` columns. Records are formatted
    here because Spark's CSV writer normalizes line breaks inside values. Each task writes its own
    partition, in files small enough for one task to read if ``compression`` is not splittable.
    """

    def serialize_column(name: str, dtype: str) -> Column:
        value = (
            format_field(col(name), name in keep_empty)
            if dtype == "string"
            else col(name)
        )
        return coalesce(value.cast("string"), lit(""))

    header = ",".join(df.columns)
    line = concat_ws(",", *[serialize_column(*column) for column in df.dtypes])
    indexed = evaluate_once(df, _place=monotonically_increasing_id())
    row_count, min_row_id = indexed.agg(count("*"), F.min("_place")).first()
    is_first_in_file = col("_place").bitwiseAND(_ROW_INDEX_MASK) % _ROWS_PER_FILE == 0
    lines = indexed.select(
        concat(when(is_first_in_file, f"{header}\r\n").otherwise(""), line)
    )
    if min_row_id != 0:
        # The first task writes a file even if its partition is empty, so give it a header.
        lines = create_literal_df(df.sparkSession, [make_struct(line=header)]).union(
            lines
        )
    lines.write.option("maxRecordsPerFile", _ROWS_PER_FILE).text(
        path, compression, "\r\n"
    )
    return row_count


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV files at ``path`` with the given schema. See ``CsvFiles``."""
    return CsvFiles(spark, path).read(schema)


class CsvFiles:
    """Reader for one table's UTF-8 CSV files. ``records`` is the count from an initial scan.

    Uncompressed files are split across tasks. Files with one record per line use Spark's CSV
    reader. In any other file, lines are merged into records by counting quotes, which shuffles
    only that file. A file with no header or with an unclosed quote is rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        lines = spark.read.text(path, lineSep="\n")
        line = _strip_carriage_return(col("value"))
        is_blank = ~col("value").contains(",") & ~line.rlike(r"[^\x00-\x20]")
        has_valid_quoting = ~col("value").contains('"') | is_valid_record(line)
        is_complete_record = ~is_blank & has_valid_quoting & ~line.contains("\r")
        file_stats = lines.groupBy(_file_path().alias("name")).agg(
            count("*").alias("lines"),
            F.sum(_quote_parity()).alias("turns"),
            bool_and(is_complete_record).alias("by_line"),
        )
        # Safe to collect: one row per file is smaller than Spark's own file listing.
        files = file_stats.collect()
        if not files or len(files) < len(lines.inputFiles()):
            raise ValueError(f"{path} has a file without a header")
        if unclosed_quote_files := [file.name for file in files if file.turns % 2]:
            raise ValueError(f"a quote in {unclosed_quote_files[0]} is never closed")

        self._line_files = [file.name for file in files if file.by_line]
        self.records = sum(file.lines - 1 for file in files if file.by_line)
        self._joined: DataFrame | None = None
        if multiline_files := [file.name for file in files if not file.by_line]:
            self._joined = _merge_multiline_records(
                lines.filter(_file_path().isin(multiline_files))
            )
            self.records += self._joined.count()

    def read(self, schema: StructType, keep_empty: Collection[str] = ()) -> DataFrame:
        """Read the rows, mapping fields to ``schema`` by position and ignoring header names.

        An empty field is null, unless it is quoted and in a ``keep_empty`` column. The read fails
        on a wrong field count (e.g. a blank line) or a value that cannot be parsed as its type.
        """
        dfs = [self._split_lines(schema.names)] if self._line_files else []
        if self._joined is not None:
            dfs.append(_split_records(self._joined, schema.names))
        nullable_columns = [name for name in schema.names if name not in keep_empty]
        raw_df = union_all(dfs).withColumns(
            {name: nullif(name, lit("")) for name in nullable_columns}
        )
        return raw_df.select(
            [_parse_or_fail(field).alias(field.name) for field in schema]
        )

    def _split_lines(self, columns: list[str]) -> DataFrame:
        raw_df = self._spark.read.csv(
            self._path,
            schema=StructType([StructField(name, StringType()) for name in columns]),
            header=True,
            encoding="UTF-8",
            escape='"',
            # Defaults to the NUL character, which would then be dropped from quoted values.
            charToEscapeQuoteEscaping='"',
            emptyValue=_QUOTED_EMPTY_PLACEHOLDER,
            mode="FAILFAST",
        )
        return raw_df.filter(_file_path().isin(self._line_files)).replace(
            _QUOTED_EMPTY_PLACEHOLDER, ""
        )


def _file_path() -> Column:
    return col("_metadata.file_path")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _quote_parity() -> Column:
    """Return 1 if a line has an odd quote count (it opens or closes a multiline record), else 0."""
    line = col("value")
    return when(line.contains('"'), regexp_count(line, lit('"')) % 2).otherwise(0)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into complete records in a ``text`` column, skipping each file's header."""
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    indexed = lines.select(_file_path(), position, "value", _quote_parity()).toDF(
        "file", "place", "value", "turn"
    )
    with workspace(lines.sparkSession) as materialize_temp:
        increments = {"line_no": lit(1), "turns": col("turn")}
        with_totals = with_partitioned_running_totals(
            indexed, ["file"], ["place"], increments, materialize_temp
        )
        is_multiline = (col("turns") % 2 == 1) | (col("turn") == 1)
        record_id = when(is_multiline, -ceil(col("turns") / 2)).otherwise(
            col("line_no")
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "value")))
        records = with_totals.groupBy("file", record_id).agg(
            F.min("line_no").alias("line_no"),
            _strip_carriage_return(array_join(sorted_lines["value"], "\n")).alias(
                "text"
            ),
        )
        error_message = format_string(
            "%s: stray quote or line break in line %d", "file", "line_no"
        )
        is_data_row = when(is_valid_record(col("text")), col("line_no") > 1)
        return materialize(
            records.filter(is_data_row.otherwise(raise_error(error_message)))
        )


def _split_records(records: DataFrame, columns: list[str]) -> DataFrame:
    fields = col("fields")
    error_template = "[MALFORMED_RECORD] %s: wrong number of fields in line %d"
    error_message = format_string(error_template, "file", "line_no")
    validated = when(size(fields) == len(columns), fields).otherwise(
        raise_error(error_message)
    )
    parsed = evaluate_once(records, fields=parse_record(col("text")))
    return parsed.select(
        [get(validated, i).alias(name) for i, name in enumerate(columns)]
    )


def _parse_or_fail(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    error_message = format_string(
        f"{field.name}: '%s' is no {field.dataType.simpleString()}", raw_value
    )
    parsed_value = coalesce(
        parse_field(raw_value, field.dataType), raise_error(error_message)
    )
    return when(raw_value.isNotNull(), parsed_value)


def export_csv(
    spark: SparkSession, tables: Tables, output_dir: str, compression: str | None = None
) -> None:
    """Export the ten source tables as CSV to a new directory, with a row count manifest."""
    row_counts = {}

    def export_table(table_name: str) -> None:
        path = f"{output_dir}/{table_name}.csv"
        required_columns = SOURCE_TABLES[table_name].required
        row_counts[table_name] = write_csv(
            tables[table_name], path, required_columns, compression
        )

    run_concurrently(spark, SOURCE_TABLES, export_table)
    Location(spark, f"{output_dir}/{_ROW_COUNTS_FILE}").create_text(
        json.dumps(row_counts, sort_keys=True)
    )


@dataclass(frozen=True)
class CsvFolder:
    """A directory containing the ten source tables as CSV.

    Pass ``edition`` as (competition_id, year) if the files cover a single tournament and
    therefore omit those two columns.
    """

    spark: SparkSession
    folder: str
    edition: tuple[int, int] | None = None

    def path(self, table_name: str) -> str:
        """Return a table's CSV path, falling back to the provider's file name."""
        for stem in (table_name, _PROVIDER_NAMES.get(table_name, table_name)):
            if Location(self.spark, path := f"{self.folder}/{stem}.csv").exists():
                return path
        raise FileNotFoundError(f"{self.folder} has no {table_name}.csv")

    def read(self, table_name: str) -> tuple[DataFrame, int]:
        """Return a table as a typed DataFrame, along with the record count of its files."""
        spec = SOURCE_TABLES[table_name]
        files = CsvFiles(self.spark, self.path(table_name))
        if self.edition is None:
            return files.read(spec.schema, spec.required), files.records
        df = files.read(drop_edition_columns(spec.schema), spec.required)
        edition_values = dict(zip(EDITION_COLUMNS, map(lit, self.edition)))
        return df.withColumns(edition_values).to(spec.schema), files.records

    def declared_rows(self) -> dict[str, int]:
        """Return the expected row counts from the manifest, which may be absent or omit tables."""
        manifest = Location(self.spark, f"{self.folder}/{_ROW_COUNTS_FILE}")
        row_counts = json.loads(manifest.read_text()) if manifest.exists() else {}
        if unknown_tables := row_counts.keys() - SOURCE_TABLES.keys():
            raise ValueError(
                f"{manifest.path} names unknown tables: {sorted(unknown_tables)}"
            )
        return row_counts

    def listing(self) -> DataFrame:
        """List the path, size and modification time of every file without reading its content."""
        files = self.spark.read.format("binaryFile").load(
            [self.path(n) for n in SOURCE_TABLES]
        )
        return files.select("path", "length", "modificationTime")
