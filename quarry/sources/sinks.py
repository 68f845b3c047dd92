"""Writers for job results.

Writers never overwrite the folder a job reads from, never force one output file
unless asked (one task would then write everything) and leave compression and save
mode to the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mode(df: DataFrame, mode: str):
    return df.write.mode(mode)


def write_lines(df: DataFrame, path: str, line: Column | None = None, mode: str = "overwrite",
                compression: str | None = None, single_file: bool = False) -> None:
    """Write one text line per row. ``line`` formats the row; by default the single
    string column of ``df`` is written. ``single_file`` writes one sorted file, which
    is only sensible for small results."""
    out = df.select((line if line is not None else F.col(df.columns[0])).alias("value"))
    if single_file:
        out = out.coalesce(1)
    writer = _mode(out, mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Tab-separated lines, one per row, columns in order."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    write_lines(df, path, F.concat_ws("\t", *cols), mode=mode, single_file=single_file)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """CSV without header by default; overwrites by default."""
    df.write.mode(mode).csv(path, header=header)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
               partition_by: list[str] | None = None) -> None:
    """JSON objects, one per line, optionally compressed and split into folders."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_json_arrays(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Each row as a JSON array of its values, such as ``[1.5,"a"]``, one per line."""
    line = F.to_json(F.array(*[F.col(c).cast("variant") for c in df.columns]))
    write_lines(df, path, line, mode=mode)


def write_table(df: DataFrame, path: str, keys: list[str] | None = None, mode: str = "overwrite",
                fmt: str = "parquet", options: dict | None = None,
                partition_by: list[str] | None = None) -> None:
    """Store a keyed table.

    Rows are range-partitioned and sorted by ``keys`` so that each output file covers
    a narrow key range: lookups by key then skip most files through min/max statistics,
    and a key-value store connector receives its rows in key order. Range partitioning
    splits a hot key across files when the key is compound. ``mode='overwrite'``
    replaces previous contents and ``mode='append'`` adds to them.
    """
    out = df
    if keys:
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer.save(path)
    else:
        writer.save()


def write_new_table(df: DataFrame, path: str, source_paths: list[str], keys: list[str] | None = None) -> None:
    """Write a derived table to a new location; refuses to write over one of its inputs
    or over an existing folder, since a table cannot be replaced while it is being read."""
    norm = path.rstrip("/")
    if any(norm == p.rstrip("/") for p in source_paths):
        raise ValueError(f"refusing to write {path} over one of the job's inputs")
    write_table(df, path, keys=keys, mode="errorifexists")
