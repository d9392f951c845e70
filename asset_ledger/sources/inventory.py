"""The inventory table on shared storage: create, read and write.

A table location holds one folder per complete write, ``version-NNNNNNNNNN``.
A write goes to a folder no one reads yet, and Spark's output committer marks
it complete with ``_SUCCESS`` only when every task has finished, so readers
always see the last complete write and a failed run leaves the previous one
in place.  Writing a new version never touches the version being read, which
is how an upsert can read and replace the same table.

A location may also be a plain parquet file or folder (for example an exported
table), which is then read as a single version, or the name of a catalog table.
A named table points at its newest version: a write moves it there once it is complete.

A version may be stored in parts by a hash of the dashboard id (``part=K-of-N``).  Then later
versions hold only the parts that they changed, each of them whole, and a part is read from the
newest complete version that has it.

A write may also store an update, ``update-NNNNNNNNNN``: the rows of only those dashboards that it
changed, all rows of each. A dashboard's rows are then those of the newest complete write that has it,
back to the last version; the next version takes the updates in.

The row changes of a write are stored as ``_changes/version-NNNNNNNNNN`` beside the
versions, before the version itself, and count once the version is complete.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.schema import INVENTORY_COLUMNS, INVENTORY_COMMENT, INVENTORY_SCHEMA
from asset_ledger.session import new_location

VERSION_PREFIX = "version-"
UPDATE_PREFIX = "update-"
PART = "part"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    """Whether anything is stored at ``location``."""
    fs, path = _fs(spark, location)
    return bool(fs.exists(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder rather than a file."""
    fs, path = _fs(spark, location)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def is_named(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is the name of a table in the catalog rather than a path."""
    return "/" not in location and spark.catalog.tableExists(location)


def folder(spark: SparkSession, location: str) -> str:
    """The folder with the versions of the table at ``location``, a path or a catalog name."""
    if not is_named(spark, location):
        if "/" not in location:
            raise ValueError(f"no table named {location}; a path needs a slash")
        return location.rstrip("/")
    stored = spark.sql(f"DESCRIBE TABLE EXTENDED {location}").where("col_name = 'Location'").first()
    if stored is None:
        raise ValueError(f"{location} is a view and can't be written")
    path = stored["data_type"].rstrip("/")
    parent, _, last = path.rpartition("/")
    return parent if last.startswith(VERSION_PREFIX) else f"{path}-versions"


def _listed(spark: SparkSession, pattern: str) -> str:
    """The paths that match a pattern, as one text."""
    fs, path = _fs(spark, pattern)
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.commons.lang3.ArrayUtils.toString(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path)))


def versions(spark: SparkSession, location: str, prefix: str = VERSION_PREFIX) -> list[tuple[int, bool]]:
    """(number, complete) of each version folder, or update folder, at ``location``, ascending."""
    paths = _listed(spark, f"{location.rstrip('/')}/{prefix}*{{,/_SUCCESS}}")
    found = re.findall(rf"/{prefix}(\d{{10}})(/_SUCCESS)?(?=[,}}])", paths)
    complete = {int(n) for n, success in found if success}
    return [(n, n in complete) for n in sorted({int(n) for n, _ in found})]


def part_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """The folder that holds each part of a table now; none if its latest version isn't in parts."""
    base = location.rstrip("/")
    complete = {n for n, done in versions(spark, base) if done}
    # One listing tells a table that isn't in parts, however many versions it has.
    if not complete or f"/{PART}=" not in _listed(spark, f"{version_path(base, max(complete))}/{PART}=*"):
        return {}
    paths = _listed(spark, f"{base}/{VERSION_PREFIX}*/{PART}=*")
    found = [(int(n), part) for n, part in re.findall(rf"/{VERSION_PREFIX}(\d{{10}})/{PART}=(\d+-of-\d+)", paths)
             if int(n) in complete]
    return {part: f"{version_path(base, n)}/{PART}={part}" for n, part in sorted(found)}


def current_version(spark: SparkSession, location: str) -> int | None:
    """Number of the latest complete version, or None."""
    return max((n for n, complete in versions(spark, location) if complete), default=None)


def version_path(location: str, number: int, prefix: str = VERSION_PREFIX) -> str:
    return f"{location.rstrip('/')}/{prefix}{number:010d}"


# The inventory columns with their comments, all nullable, for reading and writing
# versions (the key's not-null declaration belongs to the created table).
_READ_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata)
                             for f in INVENTORY_SCHEMA.fields])
# Rows of an update also say which write they come from.
_UPDATE_SCHEMA = T.StructType([*_READ_SCHEMA.fields, T.StructField("_write", T.LongType())])


def conform(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the 13 inventory columns in table order and types."""
    return df.to(_READ_SCHEMA)


def read_inventory(spark: SparkSession, location: str, parts: list[str] | None = None,
                   ids: DataFrame | None = None) -> DataFrame:
    """The inventory at ``location`` with the fixed 13-column schema.

    ``parts`` may name the parts to read of a table stored in parts.  ``ids``, a
    column ``dashboard_id`` that may hold repeats, leaves only the rows of those dashboards.

    Reads the latest complete version of a versioned table and the updates since, else the location
    as plain parquet.  A name without a slash is looked up in the catalog
    first.  A location with nothing complete is an error.
    """
    def wanted(rows: DataFrame) -> DataFrame:
        return rows if ids is None else rows.join(ids, "dashboard_id", "left_semi")

    if is_named(spark, location):
        return wanted(conform(spark.table(location)))
    found = versions(spark, location)
    complete = [n for n, done in found if done]
    if not complete and (found or not exists(spark, location)):
        raise FileNotFoundError(f"no inventory table at {location}")
    table = read_table(spark, location, _READ_SCHEMA, parts)
    updates = [version_path(location, n, UPDATE_PREFIX) for n, done in versions(spark, location, UPDATE_PREFIX)
               if done and n > max(complete)]
    if not updates:
        return wanted(table)
    written = table.withColumn("_write", F.lit(-1).cast("long")).unionByName(
        spark.read.schema(_UPDATE_SCHEMA).parquet(*updates))
    newest = F.max("_write").over(Window.partitionBy("dashboard_id"))
    return wanted(written).withColumn("_newest", newest).where("_write = _newest").select(INVENTORY_COLUMNS)


def read_table(spark: SparkSession, location: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
    """The latest complete version of any versioned table, or the location as plain parquet."""
    folders = part_folders(spark, location)
    if folders:
        paths = [path for part, path in folders.items() if parts is None or part in parts]
    else:
        number = current_version(spark, location)
        paths = [location if number is None else version_path(location, number)]
    # Parquet resolves columns by name; the fixed schema spares footer inference.
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _changes_folder(base: str) -> str:
    return f"{base}/_changes"


def _next_number(spark: SparkSession, base: str) -> int:
    """The number of the next write, after every folder present, complete or not."""
    taken = versions(spark, base) + versions(spark, base, UPDATE_PREFIX) + versions(spark, _changes_folder(base))
    return max((n for n, _ in taken), default=0) + 1


def write_update(df: DataFrame, location: str) -> str:
    """Write ``df``, all rows of the dashboards that changed, as an update of the inventory at ``location``.

    The location must be a path, and its latest version whole: other readers of a catalog table
    or of a table in parts would miss the update.
    """
    spark = df.sparkSession
    if is_named(spark, location) or current_version(spark, location) is None or part_folders(spark, location):
        raise ValueError(f"{location} can't take updates, only whole versions or parts")
    number = _next_number(spark, location)
    target = version_path(location, number, UPDATE_PREFIX)
    conform(df).withColumn("_write", F.lit(number).cast("long")).write.mode("errorifexists").parquet(target)
    return target


def write_version(df: DataFrame, location: str, *, columns: list[str] | None = None,
                  partition_by: list[str] | None = None, changes: DataFrame | None = None) -> str:
    """Write ``df`` as the next version at ``location`` and return its folder.

    The version number follows every folder present, complete or not, so a
    failed write is never reused or removed.  Inventory frames are conformed
    to the fixed schema; other tables pass ``columns`` to keep their own, and
    may be partitioned (``partition_by``) if few tasks hold rows of the same value.
    ``changes``, the write's change feed, is stored with the version number as
    ``commit_version``.
    """
    spark = df.sparkSession
    base = folder(spark, location)
    number = _next_number(spark, base)
    target = version_path(base, number)
    if changes is not None:
        changes.withColumn("commit_version", F.lit(number).cast("long")).write.mode("errorifexists") \
            .parquet(version_path(_changes_folder(base), number))
    out = df.select(columns) if columns is not None else conform(df)
    out.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(target)
    if is_named(spark, location):
        spark.sql(f"ALTER TABLE {location} SET LOCATION '{target}'")
    return target


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """The stored row changes of every complete write to the inventory at ``location``.

    Columns: the 13 inventory columns, ``change_type``, ``commit_version`` and ``commit_ts``.
    """
    base = folder(spark, location)
    written = {n for n, complete in versions(spark, base) if complete}
    schema = T.StructType([*_READ_SCHEMA.fields, T.StructField("change_type", T.StringType()),
                           T.StructField("commit_version", T.LongType()),
                           T.StructField("commit_ts", T.TimestampType())])
    paths = [version_path(_changes_folder(base), n)
             for n, complete in versions(spark, _changes_folder(base)) if complete and n in written]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Create an empty inventory at ``location`` unless something is there.

    A new table gets the 13 columns with their comments and ``dashboard_id``
    declared not null, with no partitioning.  A location without a slash
    names a catalog table, which also gets a table comment; its files go to a
    new folder under ``spark.checkpoint.dir``.  An existing table, versioned or
    plain, is left exactly as it is; one whose creation was cut short gets a
    new first version.  Returns the table's rows after the call.
    """
    named = "/" not in location
    if named and is_named(spark, location):
        return read_inventory(spark, location)
    base = new_location(spark, location) if named else location
    found = versions(spark, base)
    if not any(complete for _, complete in found) and (found or not exists(spark, base)):
        first = version_path(base, max((n for n, _ in found), default=-1) + 1)
        spark.createDataFrame([], INVENTORY_SCHEMA).write.mode("errorifexists").parquet(first)
        if named:
            spark.catalog.createTable(location, path=first, source="parquet", schema=INVENTORY_SCHEMA,
                                      description=INVENTORY_COMMENT)
    return read_inventory(spark, location)
