"""DataFrame-in, DataFrame-out operators.

Beside the modules (here and in ``crease.streaming``) lie ``<job>.sql`` files: standard SQL over the input
tables registered as views under their table names (deliveries, matches,
...), stating what the job of that name returns. Tests run them in DuckDB and
compare the answers with the Spark jobs as multisets of rows.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# folders whose .sql files state what the jobs of the same name return
_SQL_FOLDERS = ("operators", "streaming")


def checking_sql() -> dict[str, str]:
    """The checking statements by job name."""
    out = {}
    for folder in _SQL_FOLDERS:
        here = os.path.join(_PACKAGE, folder)
        for name in sorted(os.listdir(here)):
            if name.endswith(".sql"):
                with open(os.path.join(here, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    return out
