"""Land extracts that arrive as CSV files: whole records in Bronze, broken ones in quarantine.

A record is broken if it has too few or too many fields, or a value that does
not fit its column's type.  Spark notes such a record's text while it reads;
nothing else about a value can break a record, as business columns are text.
Both tables come from the same files and the same rule, so every record is in
exactly one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.sources.layers import write_table
from tillroll.sources.raw import EXTRACTS, RAW_SCHEMAS, RECORD_TEXT, read_csv_records


def whole_records(records: DataFrame) -> DataFrame:
    """Records that fit their schema; empty text counts as NULL."""
    columns = [f for f in records.schema if f.name != RECORD_TEXT]
    kept = records.filter(F.col(RECORD_TEXT).isNull())
    return kept.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == StringType() else f.name for f in columns])


def broken_records(records: DataFrame, extract: str) -> DataFrame:
    """Records that do not fit: their first field, what is wrong, and their text in the file."""
    names = RAW_SCHEMAS[extract].names
    # Commas inside quotes separate nothing.
    unquoted = F.regexp_replace(RECORD_TEXT, '"[^"]*"', "")
    fields = F.char_length(unquoted) - F.char_length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    reason = (
        F.when(fields < len(names), F.lit("too_few_fields")).when(fields > len(names), F.lit("too_many_fields")).otherwise(F.lit("bad_value"))
    )
    return records.filter(F.col(RECORD_TEXT).isNotNull()).select(
        F.lit(extract).alias("table_name"),
        F.nullif(names[0], F.lit("")).alias("first_field"),
        reason.alias("reason"),
        F.col(RECORD_TEXT).alias("record"),
    )


def land_csv(spark: SparkSession, csv_dir: str, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load ``<csv_dir>/<extract>.csv`` (a file or a folder of files) of all five extracts.

    Writes ``<root>/bronze/<extract>`` and ``<root>/quarantine/csv_records``,
    each replacing its earlier copy, and returns them as stored.
    """
    bronze, broken = {}, []
    for name in EXTRACTS:
        # Stored whole: a query that skips a column would not see that its value is bad.
        records = read_csv_records(spark, f"{csv_dir}/{name}.csv", name).checkpoint()
        bronze[name] = write_table(whole_records(records), root, "bronze", name)
        broken.append(broken_records(records, name))
    return bronze, write_table(reduce(DataFrame.unionByName, broken), root, "quarantine", "csv_records")


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and their characters for every column of every table, to compare with the sender's.

    ``characters`` counts code points, 0 if there is no value; it is NULL for
    columns that are not text.  Each table is read once.
    """

    def totals(name: str, df: DataFrame) -> DataFrame:
        per_column = [
            F.struct(
                F.lit(f.name.lower()).alias("column_name"),
                F.count(F.col(f.name)).alias("filled"),
                (F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) if f.dataType == StringType() else F.lit(None)).cast("bigint").alias("characters"),
            )
            for f in df.schema
        ]
        one = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*per_column).alias("columns"))
        return one.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
            "table_name", "column_name", "row_count", "filled", "characters"
        )

    return reduce(DataFrame.unionByName, [totals(name, df) for name, df in tables.items()])
