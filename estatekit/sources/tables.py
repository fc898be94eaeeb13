"""Table helpers over plain Parquet folders and the session catalog.

Tables are Parquet folders addressed by path, so the library works the same
on a laptop and against a shared file system or object store. Replacing a
table writes the new version to a fresh folder and then adds a pointer file
with the next number. Readers follow the highest number, so they always find
one whole version, and a failed rebuild leaves the old one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file, whole or not at all (write, then rename).

    An existing file is never replaced: another writer was faster, and this
    one fails. Until it is whole, the file has a name that Spark's readers skip.
    """
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file at ``path`` was last written, in milliseconds."""
    fs, hpath, _ = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or the files of the folder there; hidden ones are left out."""
    fs, hpath, _ = _fs(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(hpath)
                  if f.isFile() and not f.getPath().getName().startswith(("_", ".")))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, none if it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()] if fs.exists(hpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a new place whose parent is made if need be; fails if something is there."""
    fs, hpath, jvm = _fs(spark, target)
    fs.mkdirs(hpath.getParent())
    if fs.exists(hpath) or not fs.rename(jvm.org.apache.hadoop.fs.Path(source), hpath):
        raise FileExistsError(target)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, empty for an empty file."""
    fs, hpath, jvm = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` if absent."""
    if not has_data(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    The rows go to a new version folder; a new pointer file then names it.
    Readers use :func:`read_table`.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:12]}"
    target = f"{path.rstrip('/')}/{version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    point_to(spark, path, version)
    return read_table(spark, path)


def point_to(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` what :func:`current_version` returns for the table at ``path``."""
    write_text(spark, f"{path.rstrip('/')}/{POINTER}{_last_pointer(spark, path) + 1}", version)


def _last_pointer(spark: SparkSession, path: str) -> int:
    """The highest pointer number of the table at ``path``, 0 without one."""
    fs, hpath, _ = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((int(n[len(POINTER):]) for n in names if n.startswith(POINTER) and n[len(POINTER):].isdigit()), default=0)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table's current rows, None before the first write."""
    last = _last_pointer(spark, path)
    return read_text(spark, f"{path.rstrip('/')}/{POINTER}{last}") if last else None


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    version = current_version(spark, path)
    target = f"{path.rstrip('/')}/{version}" if version else path
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register (or re-register) catalog table ``name`` over the Parquet files
    at ``path`` without copying them; dropping the table keeps the files."""
    location = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view; it stays a lazy plan, not stored rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_source(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan ``name`` in ``namespace``; the namespace may also be a folder path."""
    if namespace and ("/" in namespace or ":" in namespace):
        return spark.read.parquet(f"{namespace.rstrip('/')}/{name}")
    return spark.table(f"{namespace}.{name}" if namespace else name)


def staged(df: DataFrame) -> DataFrame:
    """Write a derived join side (an aggregate of a large input that is small
    in practice) to a staging table in the shared folder and read it back.

    The side is computed once, its lineage is cut, and the planner sizes it
    from the written files: it is broadcast when below
    ``spark.sql.autoBroadcastJoinThreshold`` and joined by sort-merge
    otherwise. Without this, the planner would estimate the side from its
    large input and shuffle both sides of the join.
    """
    from estatekit.session import run_dir

    path = f"{run_dir(df.sparkSession, 'staged')}/part"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
