"""Helpers shared by the text operators.

Words are runs of anything but ASCII white space, as `bytes.split()` has them.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body reads it.

    Inside higher-order functions a plain reference would be computed anew for every
    element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words in order; none for null.

    Splitting at one plain character is several times faster than at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def small_side(side: DataFrame, most_rows: int) -> DataFrame:
    """Marks a join side for broadcast if a count proves it small; otherwise Spark shuffles it.

    Pass something cheap to count, such as a checkpointed table.
    """
    return F.broadcast(side) if side.count() <= most_rows else side


def map_batches(docs: DataFrame, rows: Callable[[Iterable], Iterable], schema: str, as_bytes: bool = False) -> DataFrame:
    """Runs `rows` over (doc_id, text) pairs of each Arrow batch; it yields result tuples.

    Text arrives as str, or as UTF-8 bytes; null arrives as None.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(rows(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())))
            columns = list(zip(*found)) or [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    text = F.col("text").cast("binary") if as_bytes else F.col("text")
    return docs.select("doc_id", text.alias("text")).mapInArrow(run, schema)
