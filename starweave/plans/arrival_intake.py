"""Taking in arrival records: files with the wrong columns are refused whole,
records that can't be used are set apart with the reasons.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.columns import code_text
from starweave.operators.lookups import bounded_broadcast
from starweave.schemas import ARRIVALS
from starweave.session import input_tag, job_dir
from starweave.sinks.files import write_parquet
from starweave.sources.code_lists import label_code_lists, port_code_list
from starweave.sources.tables import read_parquet, read_table

REASONS = ("port", "citizenship", "arrival", "departure", "copy")
HASH_SLOTS = 1 << 20


# Files --------------------------------------------------------------------------

def column_faults(found: T.StructType, expected: T.StructType) -> tuple[str, str]:
    """Names of the expected columns that are missing, and of those with another type, comma-separated."""
    types = {f.name: f.dataType for f in found}
    missing = [f.name for f in expected if f.name not in types]
    wrong = [f.name for f in expected if f.name in types and types[f.name] != f.dataType]
    return ",".join(missing), ",".join(wrong)


def land_files(spark: SparkSession, folder: str, target: str, expected: T.StructType = ARRIVALS) -> DataFrame:
    """Land the rows of all Parquet files under ``folder`` that have the expected
    columns and types; the order of columns doesn't matter.

    Replaces ``target``. Returns per file: path, rows, missing, wrong_type and
    landed, its rows in the landed table. Only the files' footers reach the
    driver, a few at a time; a delivery has a file a day or an hour.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    paths = [r["path"] for r in listed.where("path LIKE '%.parquet'").collect()]
    with ThreadPoolExecutor(8) as pool:
        faults = list(pool.map(lambda p: column_faults(spark.read.parquet(p).schema, expected), paths))
    checked = spark.createDataFrame([(p, *f) for p, f in zip(paths, faults)], "path string, missing string, wrong_type string")
    good = [p for p, f in zip(paths, faults) if not any(f)]
    from_file = F.col("_metadata.file_path").alias("path")
    rows = (spark.read.schema(expected).parquet(*good).select("*", from_file) if good
            else spark.createDataFrame([], T.StructType([*expected, T.StructField("path", T.StringType())])))
    write_parquet(rows, f"{target.rstrip('/')}/rows")
    landed = read_parquet(spark, f"{target.rstrip('/')}/rows").groupBy("path").agg(F.count(F.lit(1)).alias("landed"))
    # No column is read here, so files of any columns can be counted together.
    counts = (spark.read.schema(expected).option("recursiveFileLookup", "true").parquet(folder)
              .select(from_file).groupBy("path").agg(F.count(F.lit(1)).alias("rows")))
    return checked.join(counts, "path", "left").join(landed, "path", "left").select(
        "path", F.coalesce("rows", F.lit(0)).alias("rows"), "missing", "wrong_type",
        F.coalesce("landed", F.lit(0)).alias("landed"))


# Records --------------------------------------------------------------------------

def with_copies(rows: DataFrame) -> DataFrame:
    """The different rows of ``rows``, each with the number of its ``_copies``.

    Few rows share their hash with another one, and only those are grouped by all
    columns; the others are single and stay where they are. The shared hashes are
    marked in at most ``HASH_SLOTS`` words of 64 bits, whatever the number of rows.
    A row that hits the mark of another hash is merely grouped as well.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    count, bit = F.count(F.lit(1)).alias("_copies"), F.expr("cast(_hash & 63 as int)")
    slot = F.pmod(F.shiftright("_hash", 6), F.lit(HASH_SLOTS)).alias("_slot")
    hashed = rows.select(*columns, F.xxhash64(*columns).alias("_hash"))
    shared = (hashed.groupBy("_hash").agg(count).where("_copies > 1")
              .groupBy(slot).agg(F.bit_or(F.expr("shiftleft(1L, cast(_hash & 63 as int))")).alias("_bits")))
    marked = (hashed.withColumn("_slot", slot).join(F.broadcast(shared), "_slot", "left")
              .withColumn("_shared", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))))
    single = marked.where(~F.col("_shared")).select(*columns, F.lit(1).cast("long").alias("_copies"))
    return single.unionAll(marked.where("_shared").groupBy(*columns).agg(count))


def with_reasons(arrivals: DataFrame, ports: DataFrame, codes: DataFrame) -> DataFrame:
    """Arrivals with ``reasons``: what speaks against each, in the order of ``REASONS``, or ''.

    Of equal records all but one are copies. They are counted first and then laid
    out again.
    """
    columns = [F.col(f"`{c}`") for c in arrivals.columns]
    listed = bounded_broadcast(ports.select(F.col("code").alias("_port")).distinct())
    countries = codes.where("format = 'i94cntyl' AND is_valid").select(F.col("code").alias("_country")).distinct()
    known = (with_copies(arrivals).join(listed, F.col("i94port") == F.col("_port"), "left")
             .join(bounded_broadcast(countries), code_text("i94cit") == F.col("_country"), "left"))
    came, left = F.col("arrdate"), F.col("depdate")
    against = {
        "port": F.col("_port").isNull(),
        "citizenship": F.col("_country").isNull(),
        "arrival": came.isNull() | F.isnan(came) | (came == 0),
        "departure": came.isNotNull() & left.isNotNull() & ~F.isnan(came) & ~F.isnan(left) & (left < came),
        "copy": F.col("_copy") > 1,
    }
    each = known.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return each.select(*columns, F.concat_ws(",", *[F.when(against[r], F.lit(r)) for r in REASONS]).alias("reasons"))


def quarantine_arrivals(spark: SparkSession, arrivals: DataFrame, label_lines: DataFrame, target: str) -> DataFrame:
    """Write usable records to ``<target>/accepted`` and the others, with their
    reasons, to ``<target>/quarantined``, replacing both; returns the latter."""
    root = target.rstrip("/")
    judged = with_reasons(arrivals, port_code_list(label_lines), label_code_lists(label_lines))
    write_parquet(judged.where("reasons = ''").drop("reasons"), f"{root}/accepted")
    write_parquet(judged.where("reasons <> ''"), f"{root}/quarantined")
    return read_parquet(spark, f"{root}/quarantined")


def arrivals_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "immigration", "quarantine", input_tag(root))
    return quarantine_arrivals(spark, read_table(spark, root, "arrivals"), read_table(spark, root, "label_lines"),
                               target).select("cicid", "reasons")
