"""Small helpers that several operators use."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.storage import new_output_dir

#: Distinct words whose hashes a task keeps before it starts afresh.
KNOWN_WORDS = 300_000


class WordHashes(dict):
    """Word to 64-bit hash, filled as words turn up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point checkpoints at ``spark.checkpoint.dir``; where it is unset, at the warehouse."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(shared or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and written to shared storage."""
    use_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and read back from a table in shared storage.

    Spark knows the size of such a table when it plans a join, so a small one
    is broadcast and the large side of the join stays where it is; a
    checkpoint would hide the size.
    """
    path = new_output_dir(df.sparkSession, "small-tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema given as ``name type, ...``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_bytes(text_col: str) -> Column:
    """UTF-8 bytes of a text; a NULL text counts as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches that arrive sorted by ``key`` into tables that split no key.

    A table holds at least ``least_rows`` rows (but for the last), so the
    memory needed is that of one table plus the largest key.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= least_rows:
            last = held[-1][key][-1]
            same = pc.sum(pc.equal(batch[key], last)).as_py() or 0  # sorted: equal keys lead the batch
            if same < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, rows, batch = [], 0, batch.slice(same)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def other_columns(df: DataFrame, *used: str) -> Sequence[str]:
    return [c for c in df.columns if c not in used]
