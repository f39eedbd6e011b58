"""Fingerprint documents with closed syncmers.

A k-mer of characters is a closed syncmer if the smallest of its s-mers (by
hash) lies at either end.  That depends on the k-mer alone, so two texts that
share a passage choose the same anchors in it, whatever surrounds it.  The
fingerprint lists the anchors with the distances between them, which lets
matching passages be located and chance matches be told apart.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrecon.llm.staging import prepare_python


K, S = 40, 8
# The start of each text has anchors of this length too, which lie closer
# together, so that short texts have enough of them.
START_K, START = 16, 128
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes per anchor: hash, then distance from the anchor before.
HASH_BYTES, STEP_BYTES = 4, 2
FARTHEST = (1 << 8 * STEP_BYTES) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _joined(x: np.ndarray, width: int, times: int) -> np.ndarray:
    """Hashes of runs of ``times`` * ``width`` characters from those of
    ``width``, doubling the run each time (``times`` is a power of two)."""
    while times > 1:
        x = _mixed(x[:-width] * _MIX + x[width:])
        width, times = 2 * width, times // 2
    return x


def _window_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def _closed_syncmers(small: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-mers whose smallest s-mer lies at an edge,
    from the hashes of all s-mers; ``k`` is a multiple of ``S``."""
    if len(small) <= k - S:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _window_min(small, k - S + 1)
    at = np.flatnonzero((small[:len(least)] == least) | (small[k - S:] == least))
    parts = small[at[:, None] + np.arange(0, k, S)]
    hashes = parts[:, 0]
    for part in parts.T[1:]:
        hashes = _mixed(hashes * _MIX + part)
    return at, hashes


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the text's anchors, in order.

    Closed syncmers of ``K`` characters, and shorter ones within the first
    ``START`` characters.  A text of under 24 characters may have neither; then
    every s-mer is an anchor, or its whole if it is shorter than ``S``.  Only an
    empty text has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(chars) < S:
        weights = np.cumprod(np.full(len(chars), _MIX))
        at, hashes = np.zeros(1, np.int64), _mixed((_mixed(chars + np.uint64(1)) * weights).sum(keepdims=True))
        return at[:len(chars)], (hashes >> np.uint64(32)).astype(np.uint32)[:len(chars)]
    small = _joined(_mixed(chars + np.uint64(1)), 1, S)
    found = [_closed_syncmers(small[:START - S + 1], START_K), _closed_syncmers(small, K)]
    at, hashes = (np.concatenate(x) for x in zip(*found))
    if not len(at):
        at, hashes = np.arange(len(small)), small
    order = np.argsort(at, kind="stable")
    return at[order], (hashes[order] >> np.uint64(32)).astype(np.uint32)


def write_fingerprint(at: np.ndarray, hashes: np.ndarray) -> str:
    out = np.zeros(len(at), [("hash", "<u4"), ("step", "<u2")])
    out["hash"], out["step"] = hashes, np.minimum(np.diff(at, prepend=0), FARTHEST)
    return base64.b64encode(out.tobytes()).decode()


def read_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes; positions after a gap of over 65,535 characters
    are too small by what the gap exceeds that."""
    rows = np.frombuffer(base64.b64decode(fingerprint), [("hash", "<u4"), ("step", "<u2")])
    return np.cumsum(rows["step"], dtype=np.int64), rows["hash"]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Share of anchors that two texts have in common, at matching positions.

    Each distinct anchor counts once per text.  A common anchor counts only if
    the next or the previous common one is shifted by the same distance, unless
    it is the only one; two empty texts are alike (1), an empty and another
    text are not (0).
    """
    if not len(a[1]) or not len(b[1]):
        return float(len(a[1]) == len(b[1]))
    (ha, ia), (hb, ib) = (np.unique(x[1], return_index=True) for x in (a, b))
    _, ka, kb = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    pa_, pb = a[0][ia[ka]], b[0][ib[kb]]
    order = np.argsort(pa_, kind="stable")
    same = np.diff((pb - pa_)[order]) == 0
    if len(order) > 1:
        common = int((np.append(same, False) | np.append(False, same)).sum())
    else:
        common = len(order)
    return 2 * common / (len(ha) + len(hb))


def fingerprints(texts: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprint text columns and compare them row by row.

    ``columns`` names the fingerprint column to add for a text column (null
    texts count as empty); ``alike`` names a column and the two text columns
    whose likeness it holds.  ``keep`` lists columns to pass on.
    """
    prepare_python(texts.sparkSession)
    used = sorted({*columns, *(c for pair in alike.values() for c in pair)})
    kinds = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep]
    names = [*keep, *columns.values(), *alike]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written: dict[str, list[str]] = {c: [] for c in columns}
            compared: dict[str, list[float]] = {c: [] for c in alike}
            for row in range(batch.num_rows):
                found = {c: anchors(batch[c][row].as_py() or "") for c in used}
                for c in columns:
                    written[c].append(write_fingerprint(*found[c]))
                for c, (one, other) in alike.items():
                    compared[c].append(likeness(found[one], found[other]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), *(pa.array(written[c], pa.string()) for c in columns),
                 *(pa.array(compared[c], pa.float64()) for c in alike)], names)

    schema = ", ".join([*kinds, *(f"`{c}` string" for c in columns.values()), *(f"`{c}` double" for c in alike)])
    return texts.select(*keep, *[c for c in used if c not in keep]).mapInArrow(run, schema)
