"""Results for the rows of one stored partition, kept where its task can look them up.

A stored table of texts carries the number of the partition that each row was
written by (``group``). What later steps find out about the rows of a group is
written to a folder of its own, so a task that reads the texts again loads just
that folder, and the texts need no shuffle to meet the results.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame

from snaptally.llm.tables import file_system, new_table_dir


def by_group(rows: DataFrame, name: str) -> str:
    """Write ``rows`` with one folder for each value of ``group``; returns the path."""
    path = new_table_dir(rows.sparkSession, name)
    rows.repartition("group").write.partitionBy("group").option("compression", "zstd").parquet(path)
    return path


@lru_cache(maxsize=3)
def for_group(folder: str, group: int) -> dict[str, np.ndarray]:
    """The columns that :func:`by_group` wrote for ``group``, sorted by the first; empty if none."""
    files, root = file_system(folder)
    path = f"{root}/group={group}"
    if files.get_file_info(path).type != pyarrow.fs.FileType.Directory:
        return {}
    table = pyarrow.dataset.dataset(path, filesystem=files, format="parquet").to_table()
    table = table.sort_by(table.column_names[0])
    return {name: table.column(name).to_numpy() for name in table.column_names}


def is_in(sorted_values: np.ndarray | None, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are among ``sorted_values``."""
    if sorted_values is None or not len(sorted_values):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted


@lru_cache(maxsize=3)
def _marks(folder: str, group: int) -> np.ndarray:
    """Where the last bits of the first column's values lead, eight places or more for each value."""
    values = next(iter(for_group(folder, group).values()))
    marks = np.zeros(8 << len(values).bit_length(), bool)
    marks[values & (len(marks) - 1)] = True
    return marks


def is_known(folder: str, group: int, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted``, hashes all, are in the first column that :func:`for_group` returns.

    Most are not, and a look at one mark tells.
    """
    known = for_group(folder, group)
    if not known:
        return np.zeros(len(wanted), bool)
    marks = _marks(folder, group)
    found = marks[wanted & (len(marks) - 1)]
    at = np.flatnonzero(found)
    found[at] = is_in(next(iter(known.values())), wanted[at])
    return found
