"""crease: match reports and statistics from ball-by-ball cricket records on Spark.

Every public function takes and returns Spark DataFrames (or writes them), built
from Spark's own column expressions so that the same code runs on a laptop and
on a cluster. The modules are grouped as:

- ``crease.sources``: typed readers for raw text exports, validation, CSV sink.
- ``crease.functions``: column expressions (wicket flags, score and margin text).
- ``crease.operators``: innings totals, pairing, outcome rules, statistics.
- ``crease.plans``: end-to-end jobs that read, compute and write.
- ``crease.streaming``: Structured Streaming versions of the live jobs.
- ``crease.tables`` and ``crease.session``: table loading, the shared
  checkpoint folder, size-checked broadcasts and cluster settings.
"""

__version__ = "0.1.0"
