"""ZIP archives of CSV shards: unpack them on the executors and land their tables.

Each archive's directory is read first; then every member is a task's work of
its own, so one large archive is unpacked by many tasks.  An archive inside an
archive is unpacked like any member and opened in the next turn.  A member is
written under a temporary name and then renamed, so a retried task never leaves
a half-written file.
"""

from __future__ import annotations

import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.session import job_dir, materialize
from siteledger.sources.csv_ingest import list_files, normalize_headers, read_csv_strings, shard_headers, split_header
from siteledger.sources.stored import replace_table, stored_table

_MEMBERS = "archive string, path string, folder string, name string, member string"


def _safe_member(name: str) -> str:
    clean = posixpath.normpath(name.replace("\\", "/"))
    if clean.startswith("/") or clean == ".." or clean.startswith("../"):
        raise ValueError(f"archive member escapes the target folder: {name!r}")
    return clean


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The files in each archive: the name it has there and its path below the archive's folder."""
    for batch in batches:
        rows = []
        for archive, path, folder in zip(batch["archive"], batch["path"], batch["folder"]):
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as raw, zipfile.ZipFile(raw) as packed:
                rows += [(archive, path, folder, info.filename, posixpath.join(folder, _safe_member(info.filename)))
                         for info in packed.infolist() if not info.is_dir()]
        yield pd.DataFrame(rows, columns=["archive", "path", "folder", "name", "member"])


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Write each member to its target."""
    for batch in batches:
        sizes = []
        for path, name, target in zip(batch["path"], batch["name"], batch["target"]):
            store, inner = fs.FileSystem.from_uri(path)
            out, final = fs.FileSystem.from_uri(target)
            out.create_dir(posixpath.dirname(final), recursive=True)
            part, size = f"{final}.part-{uuid.uuid4().hex}", 0
            with (store.open_input_file(inner) as raw, zipfile.ZipFile(raw) as packed, packed.open(name) as source,
                  out.open_output_stream(part) as sink):
                while chunk := source.read(1 << 20):
                    size += sink.write(chunk)
            out.move(part, final)
            sizes.append(size)
        yield batch.assign(bytes=sizes)


def _spread(df: DataFrame) -> DataFrame:
    """One row per task, or a few of them once there are very many."""
    return df.repartition(max(1, min(df.count(), 10000)))


def _own_names(members: DataFrame) -> DataFrame:
    """Put the archive's name into the file names of members whose path occurs in several archives."""
    known = members.groupBy("member").agg(F.count(F.lit(1)).alias("times"))
    stem = F.regexp_extract("archive", r"([^/]+?)(\.[^./]*)?$", 1)
    mark = F.concat(F.lit("."), stem, F.lit("-"), F.lower(F.hex(F.crc32(F.col("path").cast("binary")))))
    marked = F.concat(F.regexp_extract("member", r"(?s)^(.*?)(\.[^./]*)?$", 1), mark,
                      F.regexp_extract("member", r"(?s)^(.*?)(\.[^./]*)?$", 2))
    return members.join(known, "member").withColumn("member", F.when(F.col("times") > 1, marked).otherwise(F.col("member"))).drop("times")


def expand_archives(spark: SparkSession, archives: DataFrame, target_uri: str) -> DataFrame:
    """Unpack every archive in ``archives`` (a ``path`` column) below ``target_uri``.

    Returns one row per file written: ``archive`` (the outermost one),
    ``member`` (path below the target) and ``bytes``.  An inner ``x.zip``
    becomes folder ``x``.  Where several archives hold the same path, each file
    gets its archive's name in its own.  Members that would land outside the
    target are an error.
    """
    target = target_uri.rstrip("/")
    nested_dir = job_dir(spark, "stage", "nested_archives", uuid.uuid4().hex)
    nested_dir = nested_dir if "://" in nested_dir else f"file://{nested_dir}"
    todo = archives.select(F.col("path").alias("archive"), "path", F.lit("").alias("folder")).distinct()
    listed = []
    while True:
        found = materialize(_spread(todo).mapInPandas(_list_members, _MEMBERS), "archive_members")
        inner = F.lower("member").endswith(".zip")
        listed.append(found.filter(~inner))
        nested = found.filter(inner)
        if nested.isEmpty():
            break
        # Numbered by content, not by position: a retried task gives a nested archive the same place.
        place = F.concat(F.lit(f"{nested_dir}/"), F.sha2(F.concat_ws("\n", "path", "name"), 256), F.lit(".zip"))
        opened = materialize(_spread(nested.withColumn("target", place)).mapInPandas(
            _unpack, f"{_MEMBERS}, target string, bytes long"), "nested_archives")
        todo = opened.select("archive", F.col("target").alias("path"), F.expr("substr(member, 1, length(member) - 4)").alias("folder"))
    members = _own_names(reduce(DataFrame.union, listed)).select(*_MEMBERS.replace(" string", "").split(", "))
    files = members.withColumn("target", F.concat(F.lit(f"{target}/"), "member"))
    return materialize(_spread(files).mapInPandas(_unpack, f"{_MEMBERS}, target string, bytes long"), "expanded").select(
        "archive", "member", "bytes")


def land_tables(spark: SparkSession, files: DataFrame, dest: str) -> DataFrame:
    """Store many all-text tables at once; ``files`` names each CSV's ``path`` and ``table_name``.

    One scan per column layout feeds a single write, partitioned by table, so
    the number of jobs doesn't grow with the tables.  All shards of a table must
    have the same columns, in any order.  Returns each table's name, number of
    files and rows; :func:`landed_table` reads one back.
    """
    heads = shard_headers(files).join(files, "path")
    layouts = (heads.groupBy("table_name", "header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
               .orderBy("table_name", F.element_at("paths", 1)).collect())
    columns: dict[str, list[str]] = {}
    scans, counts = [], {}
    for row in layouts:
        names = normalize_headers(split_header(row.header))
        if sorted(names) != sorted(columns.setdefault(row.table_name, names)):
            raise ValueError(f"shards of table {row.table_name!r} have columns {names} and {columns[row.table_name]}")
        scans.append(read_csv_strings(spark, row.paths, names).select(
            F.lit(row.table_name).alias("_table"), F.struct(*names).alias("_row")).select("_table", "_row.*"))
        counts[row.table_name] = counts.get(row.table_name, 0) + len(row.paths)
    if not scans:
        return spark.createDataFrame([], "table_name string, files bigint, row_count bigint")
    stored = replace_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans), f"{dest.rstrip('/')}/rows", ("_table",))
    catalog = spark.createDataFrame([(name, counts[name], columns[name]) for name in columns],
                                    "table_name string, files bigint, columns array<string>")
    replace_table(catalog, f"{dest.rstrip('/')}/tables")
    sizes = stored.groupBy(F.col("_table").cast("string").alias("table_name")).agg(F.count(F.lit(1)).alias("row_count"))
    return catalog.join(sizes, "table_name", "left").select("table_name", "files", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def landed_table(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """One of the tables that :func:`land_tables` stored, with its own columns only."""
    found = stored_table(spark, f"{dest.rstrip('/')}/tables").filter(F.col("table_name") == name).first()
    if found is None:
        raise ValueError(f"no table {name!r} was landed at {dest}")
    return stored_table(spark, f"{dest.rstrip('/')}/rows").filter(F.col("_table") == name).select(*found.columns)


def _table_name(name: Column) -> Column:
    """The name as :func:`siteledger.sources.csv_ingest.normalize_header` gives it."""
    return F.btrim(F.regexp_replace(F.lower(F.trim(name)), "[^0-9a-z]+", "_"), F.lit("_"))


def _below(root: str) -> Column:
    """The file's path below the root folder."""
    return F.ltrim(F.element_at(F.split("path", F.lit(f"\\Q{root.split('://')[-1].rstrip('/')}\\E"), 2), 2), F.lit("/"))


def ingest_by_directory(spark: SparkSession, root: str, dest: str, default_name: str) -> DataFrame:
    """One all-text table per first-level folder below ``root``, from the CSVs directly in it.

    CSVs lying directly in ``root`` form a table named ``default_name`` (the
    data set's name).
    """
    files = list_files(spark, root, "*.csv").select("path", F.split(_below(root), "/").alias("parts")).filter(F.size("parts") <= 2)
    named = F.when(F.size("parts") == 1, F.lit(default_name)).otherwise(F.col("parts")[0])
    return land_tables(spark, files.select("path", _table_name(named).alias("table_name")), dest)


def ingest_by_file(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """One all-text table per ``.csv`` or ``.CSV`` file at any depth, named by its stem.

    Two files whose stems normalise to one table name are rejected rather
    than overwriting each other.
    """
    stem = F.regexp_extract("path", r"([^/]+)\.[cC][sS][vV]$", 1)
    files = list_files(spark, root, "*.[cC][sS][vV]").select("path", _table_name(stem).alias("table_name"))
    double = files.groupBy("table_name").agg(F.min("path").alias("a"), F.max("path").alias("b")).filter("a < b").first()
    if double:
        raise ValueError(f"files {double.a!r} and {double.b!r} both become table {double.table_name!r}")
    return land_tables(spark, files, dest)
