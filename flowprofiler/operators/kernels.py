"""NumPy kernels that run inside Spark tasks (``mapInPandas``).

The k-means and covariance kernels turn a task's rows into a few
partial rows per model or group, which Spark shuffles and reduces; the
scoring kernel returns one narrow row per input row (its profile, distance
and projection).  Points arrive as scalar columns, one block copy per
batch.  Batches are processed one at a time, so a task's memory does not
grow with its share of the data.  The module depends only on NumPy and
pandas and is pickled by value, so executors need no copy of this package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

def _matrix(pdf: pd.DataFrame, point: str | list) -> np.ndarray:
    """The rows' points as an n x d matrix.

    ``point`` names either d scalar columns (one block copy) or one array
    column (one NumPy array per row, stacked).
    """
    if isinstance(point, list):
        return pdf[point].to_numpy(dtype=np.float64)
    return np.vstack(pdf[point].to_numpy()) if len(pdf) else np.empty((0, 0))


def _points(pdf: pd.DataFrame) -> np.ndarray:
    cols = [c for c in pdf.columns if c.startswith("_x")]
    return _matrix(pdf, cols) if cols else _matrix(pdf, "_p")


def _sq_dists(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """n x k squared distances, computed by differences (no cancellation)."""
    return ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)


def _by_group(models: dict) -> dict:
    out: dict = {}
    for key in models:
        out.setdefault(key[0], []).append(key)
    return out


# Margins (how much farther a row's second centre is than its first) are counted in bins that double.
MARGIN_BINS = 64
LEAST_MARGIN = 2.0**-40


def lloyd_kernel(models: dict, reach: dict | None = None):
    """Per task, partial (count, squared error, sums) per (model, nearest centre), and rows near a border.

    ``reach`` holds, per model, how far its centres may move before the next
    pass.  Rows that this could give another centre are not in the count and the
    sums, but listed in ``_e``.  The row ``_j`` = -1 of a model counts its rows
    per bin of their margins in ``_s``.
    """
    groups, reach = _by_group(models), reach or {}

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby("_g", sort=False):
                keys = groups.get(g)
                if not keys:
                    continue
                x = _points(sub)
                for key in keys:
                    d2 = _sq_dists(x, models[key])
                    j = d2.argmin(axis=1)
                    err = d2[np.arange(len(j)), j]
                    edge = np.zeros(len(j), bool)
                    if d2.shape[1] > 1:
                        margin = np.sqrt(np.partition(d2, 1, axis=1)[:, 1]) - np.sqrt(err)
                        edge = margin < 2 * reach.get(key, 0.0)
                        bins = np.ceil(np.log2(np.maximum(margin, LEAST_MARGIN) / LEAST_MARGIN)).astype(np.int64)
                        slot = acc.setdefault((key, -1), [0, 0.0, np.zeros(MARGIN_BINS), []])
                        slot[2] += np.bincount(np.minimum(bins, MARGIN_BINS - 1), minlength=MARGIN_BINS)
                    for jj in np.unique(j):
                        m = j == jj
                        slot = acc.setdefault((key, int(jj)), [0, 0.0, np.zeros(x.shape[1]), []])
                        slot[1] += float(err[m].sum())
                        slot[3] += x[m & edge].tolist()
                        m &= ~edge
                        slot[0] += int(m.sum())
                        slot[2] += x[m].sum(axis=0)
        yield pd.DataFrame(
            {
                "_g": pd.Series([k[0][0] for k in acc], dtype=object),
                "_k": pd.Series([int(k[0][1]) for k in acc], dtype="int32"),
                "_j": pd.Series([k[1] for k in acc], dtype="int32"),
                "_n": pd.Series([v[0] for v in acc.values()], dtype="int64"),
                "_sse": pd.Series([v[1] for v in acc.values()], dtype="float64"),
                "_s": pd.Series([v[2].tolist() for v in acc.values()], dtype=object),
                "_e": pd.Series([v[3] for v in acc.values()], dtype=object),
            }
        )

    return run


def gram_kernel():
    """Per task and group: row count, coordinate sums and the flattened X'X."""

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby("_g", sort=False):
                x = _points(sub)
                slot = acc.get(g)
                part = [len(x), x.sum(axis=0), x.T @ x]
                if slot is None:
                    acc[g] = part
                else:
                    slot[0] += part[0]
                    slot[1] = slot[1] + part[1]
                    slot[2] = slot[2] + part[2]
        yield pd.DataFrame(
            {
                "_g": pd.Series(list(acc), dtype=object),
                "_n": pd.Series([v[0] for v in acc.values()], dtype="int64"),
                "_s": pd.Series([v[1].tolist() for v in acc.values()], dtype=object),
                "_q": pd.Series([v[2].ravel().tolist() for v in acc.values()], dtype=object),
            }
        )

    return run


def score_kernel(groups: dict, group_col: str, point_col, project: bool, drop_point: bool = False):
    """Per row: the nearest centre of its group and, with ``project``, its projection on the group's axes.

    ``groups`` maps a group value to a dict with ``ids`` and ``centres``
    (k x d, ordered by id) and ``axes`` (one a row).
    ``point_col`` is an array column or a list of scalar columns; with
    ``drop_point`` those columns are left out of the output.  Rows of other
    groups are dropped.  Ties go to the first, lowest id.
    """

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            keep = np.zeros(n, dtype=bool)
            pid = np.zeros(n, dtype=np.int32)
            dist = np.zeros(n)
            pc1 = np.full(n, np.nan)
            pc2 = np.full(n, np.nan)
            has2 = np.zeros(n, dtype=bool)
            labels = pdf[group_col].to_numpy()
            for g, pos in pd.Series(np.arange(n)).groupby(labels, sort=False).groups.items():
                spec = groups.get(g)
                if spec is None:
                    continue
                rows = np.asarray(pos)
                x = _matrix(pdf.iloc[rows], point_col)
                keep[rows] = True
                d2 = _sq_dists(x, spec["centres"])
                j = d2.argmin(axis=1)
                pid[rows] = spec["ids"][j]
                dist[rows] = np.sqrt(d2[np.arange(len(j)), j])
                if project and spec.get("axes") is not None:
                    axes = spec["axes"]
                    pc1[rows] = x @ axes[0]
                    if len(axes) > 1:
                        pc2[rows] = x @ axes[1]
                        has2[rows] = True
            dropped = (point_col if isinstance(point_col, list) else [point_col]) if drop_point else []
            out = pdf.loc[keep, [c for c in pdf.columns if c not in dropped]].copy()
            out["profile_id"] = pid[keep]
            out["distance"] = dist[keep]
            if project:
                out["pc1"] = pc1[keep]
                # NaN reaches Spark as NULL: no second axis.
                out["pc2"] = np.where(has2[keep], pc2[keep], np.nan)
            yield out

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
