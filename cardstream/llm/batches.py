"""Run a function over whole texts in Arrow batches, and keep intermediate results safely."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def add_text_columns(
    docs: DataFrame,
    text: str,
    added: str,
    measure: Callable[[pa.Array], list],
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns of the schema ``added``, which ``measure`` derives from a batch of texts.

    ``measure`` gets the texts of a batch and returns one array for each added column. Other
    columns pass through; those named like an added one are replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    names = {f.name for f in fields}
    source = docs.select(*(c for c in docs.columns if c not in names or c == text))
    kept = [f for f in source.schema.fields if f.name not in names and (keep_text or f.name != text)]
    schema = to_arrow_schema(T.StructType(kept + fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept]
            made = [
                x if isinstance(x, pa.Array) else pa.array(x, type=schema.field(f.name).type)
                for f, x in zip(fields, measure(batch.column(text)), strict=True)
            ]
            names = [f.name for f in kept + fields]
            yield pa.RecordBatch.from_arrays(columns + made, names=names)

    return source.mapInArrow(run, T.StructType(kept + fields))


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Use the shared folder that the session names; make one only for a local session without."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
    context.setCheckpointDir(folder)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder and read from there."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
