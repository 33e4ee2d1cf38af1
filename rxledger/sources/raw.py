"""Readers for raw claim-feed extracts.

A raw extract is text: every data column is a string exactly as delivered,
followed by the ingest columns ``source_file`` and ``line_no`` (and
``received_at`` on feed tables) that give file order. Readers bind columns by
name, normalise header spelling, and turn missing-value markers into nulls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ISO_DATE, PLAIN_DECIMAL_MINUS, UNSIGNED_WHOLE_NUMBER, money_or_null, null_markers, whole_number
from ..model import CLAIMS, TABLES, TableSpec


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names, so ``' Claim_ID '`` binds as ``claim_id``."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def apply_null_markers(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace missing-value markers by null in the given text columns, keeping column order."""
    wanted = set(columns)
    return df.select(*[null_markers(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def bind_raw(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a raw table's columns by name in declared order, with null markers applied."""
    df = normalize_headers(df)
    ingest = ["source_file", "line_no"] + (["received_at"] if spec.feed and "received_at" in df.columns else [])
    data = [null_markers(c).alias(c) for c in spec.raw_columns]
    return df.select(*data, *[F.col(c) for c in ingest])


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw extract stored as Parquet (text columns plus ingest columns)."""
    return bind_raw(spark.read.parquet(path), TABLES[table])


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw extract with its text exactly as delivered: missing-value markers stay text."""
    return normalize_headers(spark.read.parquet(path))


def read_csv_extract(spark: SparkSession, path: str, table: str | None = None, multiline: bool = True) -> DataFrame:
    """Read delivered CSV files with header as text, adding file-order ingest columns.

    ``source_file`` is the file name and ``line_no`` the 1-based data record
    within the file. Record numbers are derived without a global sort: each
    scan split counts its rows, a small per-split table turns the counts into
    offsets, and every row adds its position inside the split.
    """
    df = (
        spark.read.option("header", True).option("multiLine", multiline).option("quote", '"')
        .option("escape", '"').option("mode", "PERMISSIVE").csv(path)
    )
    df = normalize_headers(df)
    data_cols = [c for c in df.columns if c not in ("source_file", "line_no")]
    rows = df.select(
        *data_cols,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = rows.groupBy("source_file", "_split").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    in_file = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    numbered = rows.join(splits, ["source_file", "_split"]).withColumn(
        "line_no", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    out = numbered.select(*data_cols, "source_file", "line_no")
    out = apply_null_markers(out, data_cols)
    if table is not None:
        spec = TABLES[table]
        out = out.select(*spec.raw_columns, "source_file", "line_no")
    return out


#: Most columns of a delivered file.
MOST_FIELDS = 64


def _longest_header(spark: SparkSession, path: str) -> int:
    """Fields of the longest header of some CSV files, or more: commas inside quotes count too.

    A header that goes on after its first line may have ``MOST_FIELDS``.
    """
    lines = spark.read.text(path).where((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
    count = lambda mark: F.length("value") - F.length(F.replace("value", F.lit(mark)))
    fields = F.when(count('"') % 2 == 0, count(",") + 1).otherwise(MOST_FIELDS)
    headers = lines.select(F.col("_metadata.file_path").alias("path"), fields.alias("fields"), F.monotonically_increasing_id().alias("place"))
    longest = headers.groupBy("path").agg(F.min_by("fields", "place").alias("fields")).agg(F.max("fields")).first()[0]
    return min(longest or 1, MOST_FIELDS)


def _bound(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], fields: int) -> Iterator[pa.RecordBatch]:
    """Picks the named columns of each file by its own header, which is the file's first record, and numbers its lines."""
    path, places, line = None, [], 0
    for batch in batches:
        paths = batch.column("path").dictionary_encode()
        code = np.asarray(paths.indices)
        begins = np.append(0, np.flatnonzero(np.diff(code)) + 1) if code.size else code
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), code.size]):
            run, own = batch.slice(a, b - a), paths.dictionary[int(code[a])].as_py()
            if own != path:
                header = [(run.column(k)[0].as_py() or "").strip("\ufeff \t\r\n").lower() for k in range(fields)]
                missing = [n for n in names if n not in header]
                if missing:
                    raise ValueError(f"{own} has no column {', '.join(missing)}")
                path, places, line, run = own, [header.index(n) for n in names], 0, run.slice(1)
            numbers = pa.array(np.arange(line + 1, line + 1 + run.num_rows, dtype=np.int32))
            line += run.num_rows
            yield pa.RecordBatch.from_arrays([*(run.column(k) for k in places), run.column("source_file"), numbers], [*names, "source_file", "line_no"])


def read_csv_delivery(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Delivered CSV files of one table as text, with ``source_file`` and ``line_no``.

    Columns are bound by the header of each file, so files may order them
    differently; case and outer white space of the names make no difference,
    other columns are ignored. Quoted fields keep line breaks and quotes. A
    file without one of the columns fails the job. A file that lies in a folder
    ``source_file=<name>`` goes by that name. Each file is read in one piece, as
    only its beginning tells whether a line break is quoted.
    """
    # Each field that a record lacks costs Spark's reader more time than the record itself, so no more are asked for than the headers have.
    fields = _longest_header(spark, path)
    lines = (
        spark.read.schema(", ".join([*(f"_f{k} string" for k in range(fields)), "source_file string"])).option("header", False).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path)
    )
    named = lines.select(
        *[f"_f{k}" for k in range(fields)], F.coalesce("source_file", "_metadata.file_name").alias("source_file"), F.col("_metadata.file_path").alias("path"))
    columns = ", ".join(f"{c} string" for c in spec.raw_columns)
    return named.mapInArrow(lambda batches: _bound(batches, spec.raw_columns, fields), f"{columns}, source_file string, line_no int")


def typed_claims(raw_claims: DataFrame) -> DataFrame:
    """Raw claims with types for the dashboard, cleansing nothing.

    Dates are parsed when they are valid ``yyyy-MM-dd`` text, amounts when they
    are plain decimals that fit decimal(10,2), counts when they are digits with
    an optional zero fraction; anything else is null. Rows are neither trimmed
    nor deduplicated.
    """
    date = F.when(F.col("service_date").rlike(ISO_DATE), F.try_to_date(F.col("service_date"), "yyyy-MM-dd"))
    return raw_claims.select(
        "claim_id", "patient_id", "drug_id", "prescriber_id", "payer_id",
        date.alias("service_date"),
        "claim_status",
        *[money_or_null(c, PLAIN_DECIMAL_MINUS).alias(c) for c in CLAIMS.money_bounds],
        "diagnosis_code", "denial_reason",
        *[whole_number(c, UNSIGNED_WHOLE_NUMBER).alias(c) for c in ("days_supply", "quantity_dispensed")],
        "source_file", "line_no",
    )
