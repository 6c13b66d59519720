"""Compare rows that fall into the same cell of a grid, whatever the size of the cells.

Rows are dealt out so that one group holds many small cells, or a bounded part of a large
one: a cell with more than CELL_ROWS rows is cut into chunks, and every pair of chunks
meets in a group of its own. No pair is lost and no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.storage import stored

#: Rows of a cell that are compared as one.
CELL_ROWS = 2048

#: Rows for one group of cells, about.
GROUP_ROWS = 20_000


def compare_in_cells(rows: DataFrame, expected: int, compare: Callable[[pa.Table, np.ndarray], pa.Table],
                     schema: str) -> DataFrame:
    """Call compare on groups of whole cells and return what it returns.

    rows has columns cell long, node long and others, and about as many rows as expected. It is
    read twice, so it should be cheap to make from a stored table. compare gets a table sorted by cell,
    with a column side, and the bounds of its cells. Where a cell was cut, two chunks meet
    as sides 1 and 2, and only rows of different sides are new to each other; elsewhere side
    is 0 and all rows of a cell are to be compared.
    """
    sizes = stored(rows.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
                   .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("_chunks")), "large-cells")
    groups = max(1, -(-expected // GROUP_ROWS))
    dealt = rows.join(sizes, "cell", "left").withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
    dealt = (dealt.withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_chunks")).cast("int"))
             .withColumn("_other", F.explode(F.expr("sequence(0, _chunks - 1)")))
             .withColumn("_part", F.when(F.col("_chunks") > 1, F.struct(F.least("_own", "_other"), F.greatest("_own", "_other"))))
             .withColumn("side", F.when(F.col("_own") == F.col("_other"), 0)
                         .when(F.col("_own") < F.col("_other"), 1).otherwise(2)))
    # A part (i, j) holds chunk i as side 1 and chunk j as side 2; part (i, i) has side 0 alone.
    dealt = (dealt.withColumn("cell", F.when(F.col("_chunks") > 1, F.xxhash64("cell", "_part")).otherwise(F.col("cell")))
             .withColumn("_group", F.pmod(F.xxhash64("cell"), F.lit(groups)))
             .drop("_chunks", "_own", "_other", "_part"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cells = table["cell"].to_numpy()
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        return compare(table, np.append(starts, len(cells)))

    return dealt.groupBy("_group").applyInArrow(run, schema)


def roots(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each row's component among size rows.

    near(i, others) says which of the others row i is linked to. Each row is asked once,
    about the rows that are not yet in any component.
    """
    root = np.full(size, -1)
    left = np.arange(size)
    for first in range(size):
        if root[first] >= 0:
            continue
        root[first] = first
        todo = [first]
        left = left[left != first]
        while todo and len(left):
            linked = near(todo.pop(), left)
            root[left[linked]] = first
            todo.extend(left[linked])
            left = left[~linked]
    return root
