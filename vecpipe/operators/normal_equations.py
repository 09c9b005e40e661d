"""Distributed sufficient statistics of least squares: A^T A, A^T B and n.

Map side: each task featurizes its rows a few at a time and folds them into one
partial ``A^T A`` (upper triangle), ``A^T B`` and row count per group. It emits
the partials packed by matrix row, ``(grp, m, i, vals)``: row ``i`` of the upper
triangle carries ``A^T A[i, i:]``, row ``i`` of ``A^T B`` carries its K values.
That is 2p + 1 rows and about p^2 / 2 doubles per task and group, whatever the
number of rows the task read.

Reduce side: the packed rows are hash-partitioned on ``(grp, m, i)`` and each
reducer keeps one running sum per key as batches stream in, so no key's rows
are ever held together. Keys are spread evenly (every key gets one row per
map task), so a skewed group cannot overload a reducer. The summed statistics
have a fixed size set by the model width, which is what lets the solve run on
the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecpipe.functions.arrays import as_array, to_matrix

CELL_SCHEMA = "grp bigint, matrix string, i int, j int, value double"
PACKED_SCHEMA = "grp bigint, m tinyint, i int, vals array<double>"
# Matrix codes of the packed rows: 0 is A^T A, 1 is A^T B, 2 is the row count.
MATRIX_NAMES = ("ata", "atb", "n")
ROWS_AT_ONCE = 1024  # rows whose features a task holds


def packed_batch(keys: list[tuple[int, int, int]], rows: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0)
    grp, m, i = (np.array(c) for c in zip(*keys)) if keys else (np.zeros(0),) * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(grp, pa.int64()), pa.array(m, pa.int8()), pa.array(i, pa.int32()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float64()))],
        names=["grp", "m", "i", "vals"],
    )


def _pack(groups: dict) -> pa.RecordBatch:
    keys, rows = [], []
    for g, (ata, atb, n) in groups.items():
        p = atb.shape[0]
        if ata is not None:
            for i in range(p):
                keys.append((g, 0, i))
                rows.append(ata[i, i:])
        for i in range(p):
            keys.append((g, 1, i))
            rows.append(atb[i])
        keys.append((g, 2, 0))
        rows.append(np.array([float(n)]))
    return packed_batch(keys, rows)


def _sum_by_key(batches):
    """Reducer: one running elementwise sum per ``(grp, m, i)`` key of packed rows.

    Each batch is sorted by key and every key's rows are added with one 2-D
    gather, so Python work grows with keys, not rows.
    """
    sums: dict[tuple[int, int, int], np.ndarray] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        grp = as_array(batch.column(0)).to_numpy(zero_copy_only=False)
        m = as_array(batch.column(1)).to_numpy(zero_copy_only=False)
        i = as_array(batch.column(2)).to_numpy(zero_copy_only=False)
        vals = as_array(batch.column(3))
        offsets = vals.offsets.to_numpy()
        flat = vals.flatten().to_numpy(zero_copy_only=False)
        starts = offsets[:-1] - offsets[0]
        lengths = np.diff(offsets)
        order = np.lexsort((i, m, grp))
        g, mm, ii = grp[order], m[order], i[order]
        new_key = np.ones(len(order), dtype=bool)
        new_key[1:] = (g[1:] != g[:-1]) | (mm[1:] != mm[:-1]) | (ii[1:] != ii[:-1])
        bounds = np.append(np.flatnonzero(new_key), len(order))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            rows = order[lo:hi]
            width = int(lengths[rows[0]])
            if (lengths[rows] != width).any():
                raise ValueError("normal_equations: rows of different widths in one table")
            total = flat[starts[rows][:, None] + np.arange(width)[None, :]].sum(axis=0)
            key = (int(g[lo]), int(mm[lo]), int(ii[lo]))
            acc = sums.get(key)
            if acc is None:
                sums[key] = total
            elif len(acc) != width:
                raise ValueError("normal_equations: rows of different widths in one table")
            else:
                acc += total
    if sums:
        keys = list(sums)
        yield packed_batch(keys, [sums[k] for k in keys])


def normal_equation_rows(
    df: DataFrame,
    features: str,
    target: str,
    featurizer=None,
    input_width: int | None = None,
    group: str | None = None,
    gram: bool = True,
) -> DataFrame:
    """Summed statistics as packed rows ``(grp, m, i, vals)`` (see the module doc).

    ``features`` holds raw rows when ``featurizer`` (a NumPy ``matrix -> matrix``
    kernel) is given, otherwise the features themselves. ``target`` is a vector
    column, B. ``group`` (a bigint column) splits the statistics; without it all
    rows form group 0. A featurizer may instead return an iterator of matrices,
    one per variant of the features, consumed one at a time: every row then
    feeds every variant, and the variant index is the group. Without ``gram``, A^T A is
    neither computed nor shuffled, which leaves p + 1 rows of K values per task. Row order
    and partitioning change only rounding.
    """
    cols = [F.col(features).alias("a"), F.col(target).alias("b")]
    cols.append((F.col(group) if group else F.lit(0)).cast("bigint").alias("g"))
    prepared = df.select(*cols)

    def partials(batches):
        groups: dict = {}
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            a_raw = to_matrix(batch.column(0), input_width, "normal_equations")
            a = featurizer(a_raw) if featurizer is not None else a_raw
            b = to_matrix(batch.column(1), None, "normal_equations target")
            if not isinstance(a, np.ndarray):
                parts = ((v, m, b) for v, m in enumerate(a))
            else:
                g = as_array(batch.column(2)).to_numpy(zero_copy_only=False)
                keys = np.unique(g)
                parts = [(k, a[g == k], b[g == k]) if len(keys) > 1 else (k, a, b) for k in keys]
            for key, ak, bk in parts:
                acc = groups.get(int(key))
                if acc is None:
                    acc = groups[int(key)] = [np.zeros((ak.shape[1], ak.shape[1])) if gram else None,
                                              np.zeros((ak.shape[1], bk.shape[1])), 0]
                if acc[1].shape != (ak.shape[1], bk.shape[1]):
                    raise ValueError("normal_equations: rows of different widths in one table")
                if gram:
                    acc[0] += ak.T @ ak
                acc[1] += ak.T @ bk
                acc[2] += ak.shape[0]
        if groups:
            yield _pack(groups)

    return sum_packed_rows(prepared.mapInArrow(partials, PACKED_SCHEMA))


def sum_packed_rows(rows: DataFrame) -> DataFrame:
    """Elementwise sums of the ``vals`` arrays of packed rows with equal ``(grp, m, i)``.

    Rows are hash-partitioned on the key and each reducer streams its batches
    into one running sum per key, so memory is one array per key.
    """
    return rows.repartition("grp", "m", "i").mapInArrow(_sum_by_key, PACKED_SCHEMA)


def cells_of(rows: DataFrame) -> DataFrame:
    """Long-form ``(grp, matrix, i, j, value)`` cells of packed rows (upper triangle of A^T A)."""
    exploded = rows.select("grp", "m", "i", F.posexplode("vals").alias("pos", "value"))
    j = F.when(F.col("m") == 0, F.col("i") + F.col("pos")).when(F.col("m") == 1, F.col("pos")).otherwise(0)
    name = F.element_at(F.array(*[F.lit(n) for n in MATRIX_NAMES]), F.col("m").cast("int") + 1)
    return exploded.select("grp", name.alias("matrix"), "i", j.cast("int").alias("j"), "value")


def normal_equation_cells(df: DataFrame, features: str, target: str, featurizer=None,
                          input_width: int | None = None, group: str | None = None) -> DataFrame:
    """Summed cells ``(grp, matrix, i, j, value)``: A^T A upper triangle (i <= j), A^T B, and n."""
    return cells_of(normal_equation_rows(df, features, target, featurizer, input_width, group))


def collect_statistics(stats: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """Dense ``(A^T A, A^T B, n)`` per group on the Spark driver.

    Takes packed rows or long-form cells. Either holds a fixed number of values
    per group set by the model shape, whatever the row count, so this transfer
    is bounded.
    """
    if "vals" in stats.columns:
        return _dense_from_packed(stats.toArrow())
    table = stats.toArrow()
    grp = table.column("grp").to_numpy()
    mat = np.asarray(table.column("matrix").to_pylist(), dtype=object)
    i = table.column("i").to_numpy()
    j = table.column("j").to_numpy()
    v = table.column("value").to_numpy()
    out = {}
    for key in np.unique(grp):
        sel = grp == key
        m, ii, jj, vv = mat[sel], i[sel], j[sel], v[sel]
        is_ata, is_atb = m == "ata", m == "atb"
        p = int(ii[is_ata].max()) + 1 if is_ata.any() else 0
        k = int(jj[is_atb].max()) + 1 if is_atb.any() else 0
        ata = np.zeros((p, p))
        ata[ii[is_ata], jj[is_ata]] = vv[is_ata]
        ata[jj[is_ata], ii[is_ata]] = vv[is_ata]
        atb = np.zeros((p, k))
        atb[ii[is_atb], jj[is_atb]] = vv[is_atb]
        n = int(round(vv[m == "n"].sum()))
        out[int(key)] = (ata, atb, n)
    return out


def _dense_from_packed(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    grp = table.column("grp").to_numpy()
    m = table.column("m").to_numpy()
    i = table.column("i").to_numpy()
    vals = table.column("vals").to_pylist()
    out = {}
    for key in np.unique(grp):
        sel = np.flatnonzero(grp == key)
        p = int(max((i[r] for r in sel if m[r] == 0), default=-1)) + 1
        k = max((len(vals[r]) for r in sel if m[r] == 1), default=0)
        ata, atb, n = np.zeros((p, p)), np.zeros((p, k)), 0
        for r in sel:
            if m[r] == 0:
                ata[i[r], i[r]:] = vals[r]
                ata[i[r]:, i[r]] = vals[r]
            elif m[r] == 1:
                atb[i[r]] = vals[r]
            else:
                n = int(round(vals[r][0]))
        out[int(key)] = (ata, atb, n)
    return out
