"""Adding up one fixed-size vector per task, such as counts or changes to a model's weights."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_partition_vectors(
    rows: DataFrame,
    vector_of: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """The sum of ``vector_of`` over all partitions.

    An aggregation adds the vectors, so at most ``size`` numbers are gathered from any number of
    tasks.
    """

    def non_zero_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = vector_of(batches)
        places = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": places, "value": vector[places].astype(np.float64)}
        )

    entries = rows.mapInArrow(non_zero_entries, "place bigint, value double")
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
