"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Plans never modify the input directory: those that run a job use a new scratch workspace. Each
module has a matching ``_sql`` module with an independent DuckDB SQL implementation, which the
tests use as the reference for expected results.
"""

import datetime

# Default as-of date for plan inputs. Plans never read the system clock, so the same inputs
# always produce the same result.
SNAPSHOT_DATE = datetime.date(2026, 6, 16)
