"""UDTFs for SQL scripts. Each consumes an ordered partition as Arrow batches and returns any number of rows."""

import runpy
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.udtf import UserDefinedTableFunction

from foresift.functions import quoted


def make_sessionize_udtf(key_col: str, key_type: str) -> UserDefinedTableFunction:
    """Create a UDTF that sessionizes each key's dates and returns one row per session.

    Call it as ``f(gap_days, TABLE(SELECT key, day ...) PARTITION BY key ORDER BY day)``. Each row has a 1-based
    session number (``spell_no``) and the session's ``days``. A gap of more than ``gap_days`` starts a new session.
    """

    class SessionizeUDTF:
        def __init__(self) -> None:
            self.owner = None
            self.n_closed = 0
            self.open_days = np.zeros(0, "datetime64[D]")

        def eval(self, gap_days: pa.Array, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            days = np.concatenate(
                [
                    self.open_days,
                    rows.column(1).drop_null().to_numpy(zero_copy_only=False),
                ]
            )
            offsets = [
                0,
                *np.flatnonzero(np.diff(days).astype(int) > gap_days[0].as_py()) + 1,
            ]
            self.owner, self.open_days = rows.column(0)[0], days[offsets[-1] :]
            if len(offsets) > 1:
                yield self.close(days, offsets)

        def terminate(self) -> Iterator[pa.Table]:
            if len(self.open_days):
                yield self.close(self.open_days, [0, len(self.open_days)])

        def close(self, days: np.ndarray, offsets: list[int]) -> pa.Table:
            sessions = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), days[: offsets[-1]]
            )
            session_ids = (
                np.arange(1, len(sessions) + 1, dtype=np.int32) + self.n_closed
            )
            self.n_closed += len(sessions)
            return pa.table(
                {
                    key_col: pa.repeat(self.owner, len(sessions)),
                    "spell_no": session_ids,
                    "days": sessions,
                }
            )

    schema = f"{quoted(key_col)} {key_type}, spell_no int, days array<date>"
    return arrow_udtf(SessionizeUDTF, returnType=schema).asDeterministic()


def load_table_functions(path: Path | str) -> dict[str, UserDefinedTableFunction]:
    """Execute a user's Python file and return the UDTFs it defines, keyed by name."""
    namespace = runpy.run_path(str(path))
    return {
        name: value
        for name, value in namespace.items()
        if isinstance(value, UserDefinedTableFunction)
    }
