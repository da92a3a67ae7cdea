"""Small lookup tables inlined into expressions behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Lookup tables up to this many rows are inlined as literals into the plan
# (the filter then reaches the Parquet scan); larger ones are joined.
MAX_INLINE_ROWS = 1000

# Collected lookups, keyed by the plan and the status of the files it reads,
# so a session that runs many jobs over the same tables reads them once.
_MEMO: dict = {}
_MEMO_ENTRIES = 256


def _file_status_key(df: DataFrame) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    status = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        status.append((f, st.getLen(), st.getModificationTime()))
    return tuple(status)


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> list[Row] | None:
    """The rows of ``df`` if there are at most ``limit`` of them, else None.

    Reads at most ``limit + 1`` rows, so the check itself is bounded.
    """
    files = _file_status_key(df)
    key = None if files is None else (df.semanticHash(), files, limit)
    if key is not None and key in _MEMO:
        return _MEMO[key]
    rows = df.limit(limit + 1).collect()
    result = None if len(rows) > limit else rows
    if key is not None:
        if len(_MEMO) >= _MEMO_ENTRIES:
            _MEMO.clear()
        _MEMO[key] = result
    return result
