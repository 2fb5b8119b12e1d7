"""Table sinks and views."""

from cinelake.sinks.tables import (
    append_partitions,
    delete_stored_rows,
    materialize,
    overwrite_table,
    partition_counts,
    read_partition,
    read_table,
    replace_partitions,
    update_stored_rows,
)

__all__ = [
    "append_partitions",
    "delete_stored_rows",
    "materialize",
    "overwrite_table",
    "partition_counts",
    "read_partition",
    "read_table",
    "replace_partitions",
    "update_stored_rows",
]
