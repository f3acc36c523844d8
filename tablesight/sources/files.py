"""Reading data files by suffix, and finding out which files changed.

Single tables are read by Spark's own readers. Many small text files of different columns are read whole,
one row each, so that a folder tree is profiled in one job rather than a job per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.sources.delimited import DELIMITERS, file_records
from tablesight.sources.file_datasets import profile_records, read_warning
from tablesight.sources.listing import extension, is_data_file, latest_listing

FORMATS = {
    ".csv": "csv", ".tsv": "csv", ".txt": "csv", ".jsonl": "json", ".ndjson": "json", ".parquet": "parquet",
    ".xlsx": "excel", ".xls": "excel",
}
#: The largest value that Spark can hold.
MAX_VALUE_BYTES = 2_147_000_000


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """The delimiter among , tab | ; that occurs most in the first line of a file."""
    first = spark.read.text(path).limit(1).collect()
    line = first[0][0] if first else ""
    counts = {d: line.count(d) for d in DELIMITERS}
    return max(DELIMITERS, key=lambda d: counts[d]) if any(counts.values()) else ","


def read_table_file(spark: SparkSession, path: str, fmt: str | None = None, **opts) -> DataFrame:
    """Read a file, folder or glob by suffix; text formats keep every cell as text."""
    suffix = "." + path.rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    fmt = fmt or FORMATS.get(suffix)
    if fmt == "csv":
        sep = opts.pop("sep", None) or ("\t" if suffix == ".tsv" else sniff_delimiter(spark, path))
        return (
            spark.read.option("header", True).option("sep", sep).option("multiLine", opts.pop("multiLine", False))
            .option("encoding", opts.pop("encoding", "UTF-8")).option("inferSchema", False).options(**opts).csv(path)
        )
    if fmt == "json":
        return spark.read.option("mode", "DROPMALFORMED").option("primitivesAsString", True).options(**opts).json(path)
    if fmt == "parquet":
        return spark.read.options(**opts).parquet(path)
    raise ValueError(f"unsupported file type: {path}")


def read_texts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_id, path, header_row, delimiter, content): each text file whole, known by its path; files may have 2 GB at most."""
    texts = spark.read.text(paths, wholetext=True, recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    return texts.select(F.col("path").alias("file_id"), "path", F.lit(0).alias("header_row"), F.lit(None).cast("string").alias("delimiter"), "content")


def dataset_name(root: F.Column, path: F.Column) -> F.Column:
    """``<root folder name>--<file stem>`` with anything but letters, digits, - and _ as _."""
    base = F.regexp_extract(root, r"([^/]+)/*$", 1)
    stem = F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.[^.]*$", "")
    return F.regexp_replace(F.concat(base, F.lit("--"), stem), r"[^A-Za-z0-9_\-]", "_")


def index_plan(listing: DataFrame) -> DataFrame:
    """The data files of each root's latest listing, of any size: the dataset each becomes, its reader and warnings."""
    files = latest_listing(listing).where(is_data_file(F.col("root"), F.col("path"))).withColumn("dataset", dataset_name(F.col("root"), F.col("path")))
    fmt = F.create_map(*[x for k, v in FORMATS.items() for x in (F.lit(k), F.lit(v))])
    shared = files.groupBy("root", "dataset").agg(F.count("*").alias("files")).where("files > 1")
    files = files.join(shared, ["root", "dataset"], "left").withColumn("reader", fmt[extension(F.col("path"))])
    warnings = F.array_compact(
        F.array(
            F.when(F.col("reader") == "excel", F.lit("spreadsheet: convert to Parquet or CSV first")),
            F.when(F.col("sha256").isNull(), F.lit("no content hash: change detection by size and time")),
            F.when(F.col("files") > 1, F.lit("dataset name shared with another file")),
        )
    )
    return files.select("root", "path", "dataset", "reader", "size_bytes", warnings.alias("warnings"))


def index_files(listing: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per data file of the latest listings, with the profile of its text where there is one.

    ``texts`` (file_id, path, header_row, delimiter, content) are read and profiled together. Columns: those of
    :func:`index_plan`, ``status`` (indexed or not read), ``row_count`` and ``columns`` (name, type, null_pct, cardinality).
    """
    plan = index_plan(listing)
    known = texts.join(plan.select("path").distinct(), "path", "left_semi")
    read = known.select("file_id", "path", "content").join(profile_records(file_records(known)), "file_id", "left")
    read = read.select("path", "row_count", "columns", read_warning(F.col("content"), F.col("row_count")).alias("problem"), F.lit(True).alias("held"))
    found = plan.join(read, "path", "left")
    missing = F.when(F.col("held").isNull() & (F.col("reader") != "excel"), F.lit("no text to read"))
    return found.select(
        "root", "path", "dataset", "reader", "size_bytes", F.when(F.col("row_count").isNotNull(), "indexed").otherwise("not read").alias("status"),
        F.array_compact(F.concat("warnings", F.array(F.coalesce("problem", missing)))).alias("warnings"), "row_count", "columns",
    )


def profile_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, row_count, columns) of delimited and JSON-lines files below ``paths``, each with its own columns."""
    return profile_records(file_records(read_texts(spark, paths))).withColumnRenamed("file_id", "path")


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every file below ``root`` (recursively) with size and modification time; the file
    bytes are not read (the content column is pruned from the scan)."""
    df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(root)
    )
    return df.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def hash_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """path, size_bytes, modified_at and the SHA-256 of each file's content.

    Only files above 2 GB, which don't fit one value, get no hash: they are compared by size and time.
    """
    listed = list_files(spark, root, pattern)
    small = listed.where(F.col("size_bytes") < MAX_VALUE_BYTES).select("path")
    content = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(root)
        .where(F.col("length") < MAX_VALUE_BYTES).join(small, "path", "left_semi")
        .select("path", F.sha2("content", 256).alias("sha256"))
    )
    return listed.join(content, "path", "left")


def changed_since(current: DataFrame, known: DataFrame) -> DataFrame:
    """Files of ``current`` (path, size_bytes, modified_at, sha256) that are new or whose
    content differs from ``known`` (same columns): a left-anti join on the content key."""
    key = F.coalesce(F.col("sha256"), F.concat_ws(":", F.col("size_bytes").cast("string"), F.col("modified_at").cast("string")))
    cur = current.withColumn("__key", key)
    old = known.withColumn("__key", key).select("path", "__key")
    return cur.join(old, ["path", "__key"], "left_anti").drop("__key")
