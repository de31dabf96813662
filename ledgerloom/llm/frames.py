"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.settings import new_run_dir
from ledgerloom.sources.tables import read_table

# ASCII white space as a character class, the word separator of most operators.
BLANKS = r"\x20\x09-\x0D"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


# Folders that ``store`` wrote since the innermost ``store_result`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)
# The folder that ``store`` made for each table it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


# Lets Spark remove the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind.

    Otherwise those stay until the driver happens to collect its garbage, and the
    shuffles of many steps lie on disk together.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the written copy.

    Cuts the lineage: the frame is computed once, and losing an executor later costs
    a re-read.  Its shuffle files are removed once it is written.
    """
    folder = new_run_dir(df.sparkSession, name)
    written = _written.get()
    if written is not None:
        written.append(folder)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(f"{folder}/rows")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _folders[stored] = folder
    return stored


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(stored: DataFrame) -> None:
    """Remove a table that ``store`` returned, once nothing reads it any more."""
    _remove(stored.sparkSession, _folders.pop(stored))


def store_result(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, then remove the tables that ``build`` stored on its way.

    Nothing else may still read those tables: ``build`` must not hand them out.
    """
    written: list[str] = []
    outer = _written.set(written)
    try:
        made = build()
    finally:
        _written.reset(outer)
    result = store(made, name)
    for folder in written:
        _remove(result.sparkSession, folder)
    return result


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


_FILTER_WORDS = 1 << 16


def flag_members(df: DataFrame, key: Column, members: DataFrame, name: str = "maybe") -> DataFrame:
    """Add a boolean: whether the long ``key`` may be in ``members``, a table of one long column.

    True for all members and for some other rows.  The members are folded into a bitmap
    of 65,536 longs, so what is broadcast has one size for any input.  Rows without the
    flag need no join with the members; the others still need the exact one.
    """
    place = lambda h: F.pmod(h, F.lit(_FILTER_WORDS)).cast("int")
    bit = lambda h: F.pmod(F.shiftright(h, 16), F.lit(64)).cast("int")
    member, hashed = F.xxhash64(members.columns[0]), F.col("hash")
    bitmap = members.groupBy(place(member).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(member))).alias("bits")
    )
    return (
        df.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash"))
        .withColumn("place", place(hashed))
        .join(F.broadcast(bitmap), "place", "left")
        .select("row.*", F.coalesce(F.call_function("bit_get", "bits", bit(hashed)) == 1, F.lit(False)).alias(name))
    )
