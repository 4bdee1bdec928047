"""Reading and writing the workload's tables.

Every table is a Parquet dataset named ``<root>/<name>.parquet``. Readers
select and cast the declared columns by name, so column order in the files does
not matter and projections prune unused columns at the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwarden import schemas
from runwarden.session import new_output_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as stored."""
    return spark.read.parquet(table_path(root, name))


def strict_cast(column: str, dtype: T.DataType) -> Column:
    """Cast a column, failing the job when a non-null value does not fit the type."""
    value = F.col(column)
    cast = value.try_cast(dtype)
    return F.when(value.isNotNull() & cast.isNull(), F.raise_error(
        F.concat(F.lit(f"value of {column} does not fit {dtype.simpleString()}: "),
                 value.cast("string")))
    ).otherwise(cast).alias(column)


def apply_schema(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Select the schema's columns by name with their declared types.

    A missing column raises ``ValueError``. With ``strict`` a value that does
    not fit its type fails the job; otherwise it is cast as Spark would.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        elif strict:
            cols.append(strict_cast(field.name, field.dataType))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return apply_schema(read_table(spark, root, name), schema)


def read_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a fact table with its fixed schema; an absent table reads as empty.

    A table whose files lack a required column fails with ``ValueError``; an
    optional column the files lack reads as null.
    """
    schema = schemas.FACT_SCHEMAS[name]
    try:
        df = read_table(spark, root, name)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise
    required = set(schemas.REQUIRED_COLUMNS[name])
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    lacking = [c for c in missing if c in required]
    if lacking:
        raise ValueError(f"{name} lacks required columns: {', '.join(lacking)}")
    for column in missing:
        df = df.withColumn(column, F.lit(None).cast(schema[column].dataType))
    return apply_schema(df, schema)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_fact(spark, root, "capture_registry")


def invocations(spark: SparkSession, root: str) -> DataFrame:
    return read_fact(spark, root, "invocation_facts")


def node_results(spark: SparkSession, root: str) -> DataFrame:
    return read_fact(spark, root, "node_result_facts")


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "job_runs", schemas.JOB_RUNS)


def job_timeline(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "job_timeline", schemas.JOB_TIMELINE)


def task_timeline(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "task_timeline", schemas.TASK_TIMELINE)


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "staged_files", schemas.STAGED_FILES)


def archive_store(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "archive_store", schemas.ARCHIVE_STORE)


def cleanup_results(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "cleanup_results", schemas.CLEANUP_RESULTS)


def comparison_phases(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "comparison_phases", schemas.COMPARISON_PHASES)


def write_version(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write one table version to ``path`` and return it read back from there.

    Reading the written files back cuts the lineage, so later steps and a
    restarted job start from durable data instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_new_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under the work root."""
    return write_version(df, new_output_dir(df.sparkSession, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A file-stream source path for table ``name``: its folder, or a glob on a single file."""
    path = table_path(root, name)
    return path if is_directory(spark, path) else path + "*"


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish a model as a fully rebuilt table (written to ``path``) or as a view.

    Both register ``name`` in the session catalog as a temporary view, so SQL
    over the session sees the model under its name.
    """
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path to be written to")
        df = write_version(df, path, "overwrite")
    elif kind != "view":
        raise ValueError(f"unknown materialization: {kind}")
    df.createOrReplaceTempView(name)
    return df


def write_facts(facts: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write fact tables under ``root`` with their fixed schemas, in the order given.

    Each table is checked against its schema first (required columns must
    exist) and written as ``<root>/<name>.parquet``; the written tables are
    returned read back.
    """
    written = {}
    for name, df in facts.items():
        schema = schemas.FACT_SCHEMAS[name]
        written[name] = write_version(apply_schema(df, schema), table_path(root, name))
    return written
