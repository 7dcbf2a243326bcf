"""The hourly equipment archive writer.

Tasks write one file per (directory, hour, part) and give it its final name,
``<root>/EQUIPMENT/<bucket path>/equip-<yyyyMMddHHmm>-<part>.json``, when it is complete.
Names depend only on the data, so rerunning on the same input replaces the
same files (idempotent).  Ids are partition values, which Spark escapes, so
a '/' or '=' inside an id never creates another directory level.  An id too
long for a folder name is cut and closed by a hash; readers then take it from
the archived messages, which hold it whole.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..operators.messages import normalized_id
from ..session import stored

DEFAULT_CAP_BYTES = 512 * 1024 * 1024
# Bytes of archive files that are read and passed on at once.
READ_BYTES = 4 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def publish_files(spark: SparkSession, staging: str, root: str, name_of) -> int:
    """Move every data file under ``staging`` to ``root``.

    ``name_of(relative_dirs)`` maps the staging partition folders of a file to
    (target folder, file name).  Returns the number of files moved."""
    fs, jvm = _fs(spark, staging)
    base = jvm.org.apache.hadoop.fs.Path(staging)
    it = fs.listFiles(base, True)
    base_uri = fs.makeQualified(base).toString().rstrip("/") + "/"
    moved = 0
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        name = p.getName()
        if name.startswith("_") or name.startswith(".") or st.getLen() == 0 and not name.startswith("part-"):
            continue
        rel = p.getParent().toString()[len(base_uri):] if p.getParent().toString().startswith(base_uri) else ""
        folder, fname = name_of(rel.split("/") if rel else [])
        target_dir = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}")
        fs.mkdirs(target_dir)
        target = jvm.org.apache.hadoop.fs.Path(target_dir, fname)
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(p, target)
        moved += 1
    return moved


def full_address(spark: SparkSession, root: str) -> str:
    """``root`` with the file system it belongs to, as every executor must see it.

    A path without a scheme lies in the cluster's default file system, which
    is seldom an executor's own disk."""
    fs, jvm = _fs(spark, root)
    scheme, _, path = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(root)).toString().partition(":")
    host, path = ("", path) if not path.startswith("//") else path[2:].partition("/")[::2]
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/{quote(path.lstrip('/'))}"


def with_line_numbers(lines: DataFrame, order: list[str]) -> DataFrame:
    """Number lines 1, 2, ... within each (bucket_path, window_start) in ``order``."""
    w = Window.partitionBy("bucket_path", "window_start").orderBy(*order)
    return lines.withColumn("line_no", F.row_number().over(w).cast("int"))


def _escape(value: str) -> str:
    # Directory names escape what a path cannot hold as %XX, as Spark's partition folders do.
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\{[]^' or ord(ch) < 0x20 or ord(ch) == 0x7F:
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


# Most file systems take names of up to 255 bytes; what follows the mark is a hash, and escaped names don't hold the mark.
LONGEST_NAME, CUT_MARK = 200, "%~"


def folder_name(value: str) -> str:
    """``value`` as part of a folder's name."""
    name = _escape(value)
    if len(name.encode()) <= LONGEST_NAME:
        return name
    return name.encode()[:LONGEST_NAME - 50].decode(errors="ignore") + CUT_MARK + hashlib.sha256(value.encode()).hexdigest()[:32]


def _file_writer(root: str, cap_bytes: int):
    """Task-side writer: lines arrive in order, those of a directory and hour
    together.  Each file is written under a temporary name and moved to its final
    name when complete, so readers never see a partial file."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    def write(batches):
        fs, base = pafs.FileSystem.from_uri(root)
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("date", "zone_id", "equip_id", "hour", "line"))))
        made, n = None, 0
        for (date, zone, equip, hour), lines in itertools.groupby(rows, key=lambda row: row[:4]):
            folder = f"{base}/EQUIPMENT/date={date}/zone_id={folder_name(zone)}/equip_id={folder_name(equip)}"
            if folder != made:
                fs.create_dir(folder, recursive=True)
                made = folder
            before, current, out, name = 0, None, None, None
            for *_, line in lines:
                if before // cap_bytes != current:
                    if out is not None:
                        out.close()
                        fs.move(f"{folder}/.{name}.inprogress", f"{folder}/{name}")
                    current = before // cap_bytes
                    name = f"equip-{hour}-{current:04d}.json"
                    out = fs.open_output_stream(f"{folder}/.{name}.inprogress")
                    n += 1
                text = (line + "\n").encode("utf-8")
                out.write(text)
                before += len(text)
            out.close()
            fs.move(f"{folder}/.{name}.inprogress", f"{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"files": [n]})
    return write


def write_hourly_archive(spark: SparkSession, lines: DataFrame, root: str, order: list[str],
                         cap_bytes: int = DEFAULT_CAP_BYTES) -> int:
    """Write ``lines`` (date, zone_id, equip_id, window_start, line and the columns of
    ``order``) as one file per directory and hour, rolling to a new part at ``cap_bytes``.

    Tasks write their files directly (in parallel) after the lines are moved
    once, to the task of their directory and hour; returns the number of files."""
    keys = ["date", "zone_id", "equip_id", "hour"]
    dealt = (lines.select(*keys[:3], F.date_format("window_start", "yyyyMMddHHmm").alias("hour"), *order, "line")
             .repartition(*keys).sortWithinPartitions(*keys, *order))
    written = dealt.select(*keys, "line").mapInArrow(_file_writer(full_address(spark, root), cap_bytes), "files long")
    return int(written.agg(F.sum("files")).first()[0] or 0)


def write_files(lines: DataFrame, root: str) -> int:
    """Write ``lines`` (file_path, line_no, line) as the files they name under ``root``; returns how many.

    Each file is written by one task, line by line, and appears when it is complete."""
    address = full_address(lines.sparkSession, root)

    def write(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(address)
        texts = ((path, line) for b in batches for path, line in zip(b["file_path"].to_pylist(), b["line"].to_pylist()))
        count = 0
        for path, rows in itertools.groupby(texts, key=lambda x: x[0]):
            folder, name = f"{base}/{path}".rsplit("/", 1)
            fs.create_dir(folder, recursive=True)
            with fs.open_output_stream(f"{folder}/.{name}.inprogress") as out:
                for _, line in rows:
                    out.write((line + "\n").encode("utf-8"))
            fs.move(f"{folder}/.{name}.inprogress", f"{folder}/{name}")
            count += 1
        yield pa.RecordBatch.from_pydict({"files": [count]})

    dealt = lines.select("file_path", "line_no", "line").repartition("file_path").sortWithinPartitions("file_path", "line_no")
    return int(dealt.select("file_path", "line").mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0)


def _unescape(c: Column) -> Column:
    # Partition folder names escape special characters as %XX; '+' is literal.
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _tasks(spark: SparkSession) -> int:
    # Names are small but the files behind them aren't, so Spark can't choose the number by size.
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _archived_files(spark: SparkSession, root: str) -> DataFrame:
    """The places (file_path below ``root``) of the archive's files as they are now.

    Tasks list the folders side by side and store the names: an archive has a
    file for every equipment and hour, too many for one list in memory."""
    address = full_address(spark, root)

    def below(start: str, end: str = "", recursive: bool = False):
        def find(batches):
            import pyarrow as pa
            import pyarrow.fs as pafs
            fs, base = pafs.FileSystem.from_uri(address)
            for b in batches:
                for folder in b["file_path"].to_pylist():
                    found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=recursive))
                    paths = [f.path[len(base):].lstrip("/") for f in found if f.base_name.startswith(start) and f.base_name.endswith(end)]
                    yield pa.RecordBatch.from_pydict({"file_path": pa.array(paths, pa.string())})
        return find

    top = spark.range(1).select(F.lit("EQUIPMENT").alias("file_path"))
    dates = top.mapInArrow(below("date="), "file_path string").repartition(_tasks(spark))
    zones = dates.mapInArrow(below("zone_id="), "file_path string").repartition(_tasks(spark))
    return stored(zones.mapInArrow(below("equip-", ".json", recursive=True), "file_path string"), "archive_files")


def _lines_of(files: DataFrame, root: str) -> DataFrame:
    """Every line of ``files`` (file_path, ahead) with its number, counted on from ``ahead``.

    A task reads its files one after the other and in pieces, so none has to fit in memory."""
    address = full_address(files.sparkSession, root)

    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(address)

        def pieces(path):
            rest = b""
            with fs.open_input_stream(f"{base}/{path}") as file:
                while piece := file.read(READ_BYTES):
                    whole, end, rest = (rest + piece).rpartition(b"\n")
                    if end:
                        yield len(whole), whole.decode("utf-8", "replace").split("\n")
            if rest:
                yield len(rest), [rest.decode("utf-8", "replace")]

        def batch():
            return pa.RecordBatch.from_pydict({"file_path": pa.array(paths, pa.string()), "line_no": pa.array(numbers, pa.int32()),
                                               "line": pa.array(texts, pa.string())})

        paths, numbers, texts, size = [], [], [], 0
        for b in batches:
            for path, number in zip(b["file_path"].to_pylist(), b["ahead"].to_pylist()):
                for length, lines in pieces(path):
                    paths += [path] * len(lines)
                    numbers += range(number + 1, number + len(lines) + 1)
                    texts += lines
                    number += len(lines)
                    size += length
                    if size >= READ_BYTES:
                        yield batch()
                        paths, numbers, texts, size = [], [], [], 0
        yield batch()

    return files.select("file_path", "ahead").repartition(_tasks(files.sparkSession)).mapInArrow(read, "file_path string, line_no int, line string")


def _with_directory_values(lines: DataFrame) -> DataFrame:
    doc = F.try_parse_json("line")

    def value(name: str, key: str) -> Column:
        found = F.regexp_extract("file_path", f"/{name}=([^/]*)/", 1)
        return F.when(F.instr(found, CUT_MARK) > 0, normalized_id(J.as_text(J.field(doc, key)))).otherwise(_unescape(found))

    return lines.select("file_path", "line_no", F.regexp_extract("file_path", "/date=([^/]*)/", 1).alias("archive_date"),
                        value("zone_id", "zoneId").alias("zone_id"), value("equip_id", "equipId").alias("equip_id"), "line")


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the archive under ``root`` with its file, number and directory values as text.

    Columns: file_path (below ``root``), line_no, archive_date, zone_id, equip_id and line.
    """
    if not path_exists(spark, f"{root}/EQUIPMENT"):
        return spark.createDataFrame([], "file_path string, line_no int, archive_date string, zone_id string, equip_id string, line string")
    return _with_directory_values(_lines_of(_archived_files(spark, root).withColumn("ahead", F.lit(0)), root))


def read_hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read an archive written by :func:`write_hourly_archive` back into
    (bucket_path, window_start, line_no, line) rows."""
    if not path_exists(spark, f"{root}/EQUIPMENT"):
        return spark.createDataFrame([], "bucket_path string, window_start timestamp, line_no int, line string")
    # Only hours of several files need their lines counted before they can be numbered.
    hour = Window.partitionBy(F.regexp_replace("file_path", r"-\d+\.json$", ""))
    files = _archived_files(spark, root)
    several = files.withColumn("parts", F.count("*").over(hour)).where("parts > 1").select("file_path", F.lit(0).alias("ahead"))
    sizes = _lines_of(several, root).groupBy("file_path").agg(F.count("*").alias("n"))
    before = hour.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file_path", F.sum("n").over(before).alias("before"))
    files = files.join(sizes, "file_path", "left").select("file_path", F.coalesce("before", F.lit(0)).alias("ahead"))
    path = F.concat(F.lit("date="), F.col("archive_date"), F.lit("/zone_id="), F.col("zone_id"), F.lit("/equip_id="), F.col("equip_id"))
    start = F.to_timestamp(F.regexp_extract("file_path", r"/equip-(\d{12})-[^/]*$", 1), "yyyyMMddHHmm")
    return _with_directory_values(_lines_of(files, root)).select(path.alias("bucket_path"), start.alias("window_start"), "line_no", "line")


def new_staging(root: str) -> str:
    return f"{root}/_staging/{uuid.uuid4().hex}"
