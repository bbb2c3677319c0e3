"""Find frequent values in one scan using mergeable Misra-Gries summaries.

See Agarwal et al., "Mergeable summaries" (PODS 2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], num_counters: int
) -> DataFrame:
    """Estimate the counts of frequent non-null values in integer columns.

    Returns `column_name`, `key_value` and `estimated_rows`. With n non-null values in a column, an estimate never
    overcounts and undercounts by at most n / (num_counters + 1); an omitted value has an estimate of 0. Each column
    also has a row with a null `key_value` that holds n. Shuffles at most `num_counters` values per task and column.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        summaries = dict.fromkeys(columns, (empty, empty, 0))
        for batch in batches:
            for name, (values, counts, total_count) in summaries.items():
                batch_values = batch[name].drop_null().to_numpy()
                merged_values, merged_counts = np.unique(
                    np.concatenate([values, batch_values]), return_counts=True
                )
                merged_counts[np.searchsorted(merged_values, values)] += counts - 1
                if len(merged_values) > num_counters:
                    merged_counts -= np.partition(merged_counts, -num_counters - 1)[
                        -num_counters - 1
                    ]
                keep_mask = merged_counts > 0
                summaries[name] = (
                    merged_values[keep_mask],
                    merged_counts[keep_mask],
                    total_count + len(batch_values),
                )
        for name, (values, counts, total_count) in summaries.items():
            yield pa.record_batch(
                {
                    "column_name": pa.repeat(name, len(values) + 1),
                    "key_value": pa.array([*values, None], pa.int64()),
                    "rows": pa.array([*counts, total_count], pa.int64()),
                }
            )

    return (
        df.select(*(col(name).cast("bigint") for name in columns))
        .mapInArrow(
            summarise_partition, "column_name string, key_value bigint, rows bigint"
        )
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
    )
