"""pagefold: Spark jobs for wiki XML dumps and the data around them.

The package reads dump records as a table of pages, enriches titles with
views, categories and edit counts, finds trending pages, classifies titles by
topic and keeps derived tables up to date from streams. Every job is a function
from DataFrames (or table paths) to a DataFrame, so Catalyst plans the work and
the cluster runs it; nothing is gathered on the driver.

Layout:

* ``sources``   -- reading the raw tables, dump files and title files.
* ``functions`` -- column expressions (XML fields, URL coding, JSON bodies,
  the keyword scorer) that stay inside the JVM.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- complete reports over a folder of tables.
* ``streaming`` -- incremental jobs with checkpoints and idempotent upserts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
