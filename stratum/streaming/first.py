"""The first row of each key in a stream, for good.

Spark's own ``dropDuplicates`` keeps whichever row of a micro-batch it meets first. Here the
earliest row of the batch stays, and later batches add nothing to a key once seen. The seen keys are
state of the stream, which never expires: a batch looks up its own keys only, however many rows
earlier ones had, and a restart carries on from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Keeps the seen keys on the executors' disks instead of in their memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: Times as text without loss.
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    earliest = min(row for frame in frames for row in frame[["place", "row"]].itertuples(index=False, name=None))
    if not state.exists:
        state.update((True,))
        yield pd.DataFrame({"row": [earliest[1]]})


def first_per_key(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The rows of a stream whose ``key`` no earlier batch had, the least by ``order`` (compared as text, NULL first) of each key.

    To be written in append mode. Rows pass through Python as JSON text, so any column types are kept.
    """
    place = F.concat_ws("\u0001", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in order])
    packed = stream.select(F.col(key).alias("_key"), place.alias("place"), F.to_json(F.struct("*"), _TIMES).alias("row"))
    firsts = packed.groupBy("_key").applyInPandasWithState(_first, "row string", "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return firsts.select(F.from_json("row", stream.schema, _TIMES).alias("row")).select("row.*")
